"""Cluster cases into typical profiles with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, lit, log1p

from docketry.operators import judges
from docketry.sources.scratch import materialize

FEATURE_COLUMNS = ("duration_days", "num_entries", "num_parties", "num_judges")


def cluster_cases(
    cases: DataFrame, mentions: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the cases with a known duration by duration and by entry, party and judge counts.

    The features are long-tailed, so each is transformed with ln(1 + x) and then standardised.
    `squared_distance` is measured from a case to its cluster centroid; lower means more typical.
    """
    case_judges = judges.case_judges(judges.get_first_mentions(mentions))
    case_features = materialize(
        cases.filter("duration_days IS NOT NULL")
        .join(case_judges, "ucid", "left")
        .fillna(0, ["num_judges"])
        .select("ucid", *FEATURE_COLUMNS)
    )
    feature_stats = case_features.selectExpr(
        *(
            f"struct(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return case_features.selectExpr(
            "*", "0L AS cluster_id", "0D AS squared_distance"
        )

    scaled_features = [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    points = case_features.withColumn("point", array(*scaled_features))
    vectors = points.withColumn("features", array_to_vector(col("point")))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    )
    clustered = model.fit(vectors).transform(vectors)

    axes = range(len(FEATURE_COLUMNS))
    centroids = clustered.groupBy("cluster_id").agg(
        *(expr(f"avg(point[{axis}]) AS mean_{axis}") for axis in axes)
    )
    distance_sql = " + ".join(f"power(point[{axis}] - mean_{axis}, 2)" for axis in axes)
    # There is one centroid per cluster, so the broadcast size is independent of the case count.
    return clustered.join(broadcast(centroids), "cluster_id").selectExpr(
        "ucid",
        *FEATURE_COLUMNS,
        "bigint(cluster_id) AS cluster_id",
        f"{distance_sql} AS squared_distance",
    )
