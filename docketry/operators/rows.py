"""General-purpose helpers for ranking, filtering and repartitioning rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

# Spark's minimum file split size under the default configuration.
MIN_SPLIT_BYTES = 4 << 20


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `rank_col`.

    Spark also applies a filter on `row_number` map-side (`WindowGroupLimit`), so even a heavily
    skewed key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(f"{rank_col} <= {n}")
        .withColumn(rank_col, expr(f"bigint({rank_col})"))
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key; safe for hot keys, like `top_n_per_key`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute, preventing predicate pushdown.

    Spark pushes a plain filter below the projection and inlines a column's whole expression at
    every reference. A generator is not pushed down, so each column is computed once.
    """
    return df.select(
        "*", explode(when(condition, expr("array(0)"))).alias("_kept")
    ).drop("_kept")


def share_within(count_col: str, *keys: str) -> Column:
    """Return `count_col` as a fraction of its total per key; intended for pre-aggregated rows."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the plan's leaf relations; very large if it is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input across all cores if it is too small to give each one a file split.

    Use this before expensive per-row work, such as processing full texts. Large inputs and streams
    are returned unchanged, so at most a few megabytes per core are shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_source_bytes(df) >= num_cores * MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_cores)


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for work that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
