"""Skew-tolerant helpers for partitioning rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    expr,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from docketry.llm.staging import Stage
from docketry.operators.joins import skew_join
from docketry.operators.rows import get_task_count

# Size, in 64-bit words, of the filter broadcast by `split_by_bloom_filter`.
_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    documents: DataFrame, doc_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose `doc_id` may be in `doc_ids` and those definitely not in it.

    A subsequent join with `doc_ids`, which should be materialized, only shuffles the first group.
    The ID table grows with the corpus and should not be broadcast, but a fixed-size Bloom filter
    can be. As the filter saturates, results stay correct but more rows are shuffled.
    """
    hash_expr = "xxhash64(bigint(doc_id))"
    word_index = expr(f"pmod({hash_expr}, {_FILTER_WORDS}) AS word")
    bit_mask = expr(
        f"shiftleft(1L, int({hash_expr} >> 40)) | shiftleft(1L, int({hash_expr} >> 50))"
    )
    bloom_filter = doc_ids.groupBy(word_index).agg(bit_or(bit_mask).alias("all_bits"))
    probed = (
        documents.select(struct("*").alias("row"), word_index, bit_mask.alias("bits"))
        .join(broadcast(bloom_filter), "word", "left")
        .withColumn("passes", expr("coalesce(all_bits & bits, 0) = bits"))
    )
    return probed.filter("passes").select("row.*"), probed.filter("NOT passes").select(
        "row.*"
    )


def assign_row_numbers(
    rows: DataFrame, tier: Column, keys: Sequence[str], name: str
) -> DataFrame:
    """Number materialized rows consecutively from 0, ordered by tier and then by unique key hash.

    At most 64 tiers are supported. Each tier is partitioned into hash ranges that are numbered
    independently, so only one offset per tier and range is broadcast. The row numbers do not
    depend on this partitioning.
    """
    range_bits = get_task_count(rows.sparkSession).bit_length()
    key_hash = xxhash64(*keys)
    rows = rows.withColumns(
        {"_tier": tier, "_range": shiftright(key_hash, 62 - range_bits)}
    )
    offset = F.sum("count").over(Window.orderBy("_tier", "_range")) - col("count")
    offsets = (
        rows.groupBy("_tier", "_range")
        .count()
        .select("_tier", "_range", offset.alias(name))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_tier", "_range").orderBy(key_hash, *keys)
    )
    return (
        rows.join(broadcast(offsets), ["_tier", "_range"])
        .withColumn(name, col(name) + row_number - 1)
        .drop("_tier", "_range")
    )


def tiles(rows: DataFrame, key: str, load: Column, stage: Stage) -> GroupedData:
    """Group rows so that each pair of `left` and non-`left` rows in a `cell` is in exactly one tile.

    Both sides of a cell are hash-partitioned on `key` into blocks whose `load` sums to about 1.
    Each tile pairs one block from each side, so groups stay small regardless of cell size.
    """
    load = least(load, lit(1))
    block_counts = rows.groupBy("cell").agg(
        ceil(F.sum(when(col("left"), load))).alias("_lefts"),
        ceil(F.sum(when(~col("left"), load))).alias("_rights"),
    )
    two_sided_cells = stage(block_counts.filter("_lefts > 0 AND _rights > 0"))
    return (
        skew_join(rows, two_sided_cells, ["cell"], "inner", spread_by=key)
        .withColumn("_own", expr(f"pmod(xxhash64({key}), if(left, _lefts, _rights))"))
        .withColumn(
            "_other", expr("explode(sequence(0, if(left, _rights, _lefts) - 1))")
        )
        .withColumn(
            "tile", expr("if(left, _own * _rights + _other, _other * _rights + _own)")
        )
        .select(*rows.columns, "tile")
        .repartition(get_task_count(rows.sparkSession), "cell", "tile")
        .groupBy("cell", "tile")
    )
