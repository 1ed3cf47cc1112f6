"""Exact deduplication using deterministic block IDs (Karp-Miller-Rosenberg naming).

Texts are split into fixed-size blocks, and sorting assigns the same integer ID to equal blocks.
Adjacent IDs are paired and the pairs are assigned IDs in the same way, until each text has one ID.
Hashes are only used for partitioning. IDs come from comparing the values themselves, so hash
collisions never give different texts the same identity.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from docketry.llm.corpus import prepare_texts
from docketry.llm.staging import Stage, staging, store
from docketry.operators.joins import skew_join
from docketry.operators.rows import get_task_count

# Number of hash buckets to sort values in. Also bounds the broadcast table of skewed buckets.
_BUCKETS = 1 << 20
# Segment size, in blocks, for each successive splitting pass.
_BLOCKS_PER_SPLIT = (128 * 128, 128, 1)


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = 1024, slice_rows: int = 1000
) -> DataFrame:
    """Return `doc_id`, `identity`, `keep_id`, `group_size` and `kept` for every document.

    Texts are compared byte for byte, and the document with the largest ID in each duplicate group
    is kept. `identity` identifies the text and is only comparable within one result. A block or
    pair that occurs more than `slice_rows` times is spread across tasks.

    Null text is treated as empty. Long texts are compared in full and need one extra pass each
    time their length doubles. Null and duplicate IDs are handled by `deduplicate_by_id`, other
    columns are ignored, and empty input returns no rows.
    """
    with staging(documents.sparkSession) as stage:
        content_ids = _compute_content_ids(
            prepare_texts(documents), block_bytes, slice_rows, stage
        )
        groups = content_ids.groupBy("identity").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        duplicates = stage(groups.filter("group_size > 1"))
        return store(
            skew_join(
                content_ids, duplicates, ["identity"], "left", spread_by="doc_id"
            ).selectExpr(
                "doc_id",
                "identity",
                "coalesce(keep_id, doc_id) AS keep_id",
                "coalesce(group_size, 1) AS group_size",
                "coalesce(keep_id = doc_id, true) AS kept",
            )
        )


def _compute_content_ids(
    texts: DataFrame, block_bytes: int, slice_rows: int, stage: Stage
) -> DataFrame:
    """Return `doc_id` and `identity`, which encodes the text's final ID and that ID's level."""
    items = _split_into_blocks(texts, block_bytes)
    level_results = []
    while not level_results or not items.isEmpty():
        pairs = stage(
            _assign_value_ids(items, slice_rows)
            .groupBy("doc_id", "width", expr("place DIV 2").alias("place"))
            .agg(
                expr("max(if(place % 2 = 0, name, -1)) AS first"),
                expr("max(if(place % 2 = 1, name, -1)) AS second"),
            )
        )
        identity_expr = f"first * 32 + {len(level_results)} AS identity"
        level_results.append(
            pairs.filter("width = 1").selectExpr("doc_id", identity_expr)
        )
        items = pairs.filter("width > 1").selectExpr(
            "doc_id",
            "(width + 1) DIV 2 AS width",
            "place",
            "struct(first, second) AS value",
        )
    return functools.reduce(DataFrame.union, level_results)


def _split_into_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Split texts into one row per block, with its bytes in `value` and its index in `place`.

    `width` is the number of blocks in the text, at least 1. Spark copies a value for every
    substring taken from it, so splitting a long text directly into blocks would take quadratic
    time. Splitting in several passes keeps the number of substrings per value small.
    """
    width_expr = f"greatest(1, (octet_length(text) + {size - 1}L) DIV {size}) AS width"
    segments = texts.selectExpr(
        "doc_id", width_expr, "0 AS place", "binary(text) AS value"
    )
    for num_blocks in _BLOCKS_PER_SPLIT:
        step = min(num_blocks * size, 2**31 - 1)
        indexes_expr = f"sequence(0, greatest(length(value) - 1, 0) DIV {step})"
        parts_expr = (
            f"transform({indexes_expr}, i -> substr(value, i * {step} + 1, {step}))"
        )
        exploded = segments.selectExpr(
            "doc_id", "width", "place", f"posexplode({parts_expr}) AS (i, value)"
        )
        segments = exploded.selectExpr(
            "doc_id", "width", f"place + i * {num_blocks} AS place", "value"
        )
    return segments


def _assign_value_ids(items: DataFrame, slice_rows: int) -> DataFrame:
    """Replace each `value` with an ID (`name`) built from its bucket and its rank in that bucket.

    Most buckets are ranked directly. In skewed buckets, where a value has many duplicates, only
    the distinct values are ranked and their IDs are attached with a salted join.
    """
    spark = items.sparkSession
    columns = ("doc_id", "width", "place", "name")
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = rank.cast("long") * _BUCKETS + col("bucket")
    items = items.withColumn("bucket", pmod(xxhash64("value"), lit(_BUCKETS)))
    num_salts = least(ceil(F.max("count") / slice_rows), lit(get_task_count(spark)))
    skewed_buckets = (
        items.groupBy("bucket", xxhash64("value"))
        .count()
        .filter(col("count") > slice_rows)
        .groupBy("bucket")
        .agg(num_salts.alias("slices"))
        .toArrow()
    )
    if not skewed_buckets.num_rows:
        return items.withColumn("name", value_id).select(*columns)

    items = items.join(
        broadcast(spark.createDataFrame(skewed_buckets)), "bucket", "left"
    )
    skewed = items.filter("slices IS NOT NULL")
    id_lookup = (
        skewed.select("bucket", "slices", "value")
        .distinct()
        .withColumn("name", value_id)
        .selectExpr("value", "name", "explode(sequence(0, slices - 1)) AS slice")
    )
    salted = skewed.withColumn("slice", expr("pmod(xxhash64(doc_id, place), slices)"))
    unskewed = items.filter("slices IS NULL").withColumn("name", value_id)
    return unskewed.select(*columns).union(
        salted.join(id_lookup, ["value", "slice"]).select(*columns)
    )
