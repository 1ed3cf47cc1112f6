"""Find runs of consecutive equal values in an ordered series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, struct

from docketry.sources.scratch import materialize


def collapse_runs(
    df: DataFrame, key: str, order_col: str, block: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols`, using null-safe comparison.

    `order_col` orders a key's rows and must be unique and non-null within the key. `block` buckets
    `order_col` and must be non-decreasing in it. Runs are found within each block and then merged
    using one summary row per block, so no task sorts the whole series of a hot key.

    Returns one row per run with the key, a 1-based `run_no`, the values, its `first` and `last`
    position, `next` (the start of the following run, null for the last) and its `length` in rows.
    """
    series = df.select(
        key, order_col, block.alias("block"), struct(*value_cols).alias("value")
    )
    partial_runs = materialize(_collapse_runs_within_blocks(series, key, order_col))
    return (
        partial_runs.join(_compute_block_boundaries(partial_runs, key), [key, "block"])
        .selectExpr("*", "runs_before + piece AS run_no", "value.*")
        .groupBy(key, "run_no", *value_cols)
        .agg(
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("max_by(coalesce(next_piece, next_block), first) AS next"),
            expr("sum(length) AS length"),
        )
    )


def _collapse_runs_within_blocks(df: DataFrame, key: str, order_col: str) -> DataFrame:
    block_window = Window.partitionBy(key, "block")
    ordered_window = block_window.orderBy(order_col)
    value_changed = ~lag("value").over(ordered_window).eqNullSafe(col("value"))
    return (
        df.withColumn("changes", value_changed)
        .withColumn("piece", count_if("changes").over(ordered_window))
        .groupBy(key, "block", "piece", "value")
        .agg(
            F.min(order_col).alias("first"),
            F.max(order_col).alias("last"),
            expr("count(*) AS length"),
        )
        .withColumn("next_piece", lead("first").over(block_window.orderBy("piece")))
    )


def _compute_block_boundaries(partial_runs: DataFrame, key: str) -> DataFrame:
    """Return, per block, the number of runs that end before it and where the next block starts."""
    blocks = partial_runs.groupBy(key, "block").agg(
        expr("max(piece) AS pieces"),
        expr("min_by(value, piece) AS opening"),
        expr("max_by(value, piece) AS closing"),
        expr("min(first) AS first"),
    )
    ordered_window = Window.partitionBy(key).orderBy("block")
    continues_previous_run = (
        lag("closing").over(ordered_window).eqNullSafe(col("opening"))
    )
    cumulative_runs = F.sum(expr("pieces - int(continues)")).over(ordered_window)
    return blocks.withColumn("continues", continues_previous_run).select(
        key,
        "block",
        (cumulative_runs - col("pieces")).alias("runs_before"),
        lead("first").over(ordered_window).alias("next_block"),
    )
