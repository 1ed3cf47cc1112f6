"""Join helpers that broadcast small tables after a size check and otherwise handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from docketry.operators.rows import estimate_source_bytes, get_task_count
from docketry.sources.scratch import materialize

LOOKUP_BYTES = 16 << 20
SLICE_ROWS = 10_000

# Any key outside the 1,000 most frequent has under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_SALT = 100
_PUSHED_KEYS = 1_000
# Maximum number of 64-bit words in a Bloom filter.
_FILTER_CELLS = 1 << 20


def lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table, such as courts or judges, broadcasting it if its sources are small.

    Above `LOOKUP_BYTES` this falls back to a shuffle join and relies on adaptive query
    execution to handle skew.
    """
    can_broadcast = estimate_source_bytes(lookup) <= LOOKUP_BYTES
    return df.join(broadcast(lookup) if can_broadcast else lookup, key, "left")


def skew_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    slice_rows: int | None = None,
    tasks: int | None = None,
    eager: bool = False,
) -> DataFrame:
    """Run an `inner`, `left`, `left_semi` or `left_anti` join where `df` may have skewed keys.

    `other` is broadcast if its sources fit the session's broadcast threshold. Otherwise each hot
    key is salted into buckets of about `slice_rows` rows by hashing `spread_by`, a column that
    varies within a key, and that key's rows in `other` are replicated to every bucket.
    Spark's built-in skew handling is not enough here: it does not apply next to an aggregate or a
    window on the join key, which is how these joins are typically used.

    `tasks` sets the partition count of a shuffle join. Otherwise Spark sizes partitions by
    compressed bytes, which can leave one task sorting many millions of highly compressible rows.

    `eager` collects the small list of hot keys up front. Use it when `df` is cached, as Spark would
    otherwise scan it for hot keys once for each side of the join.
    """
    spark, keys = df.sparkSession, list(keys)
    if estimate_source_bytes(other) <= spark._jconf.autoBroadcastJoinThreshold():
        return df.join(broadcast(other), keys, how)

    max_salts = 4 * max(get_task_count(spark), tasks or 0)
    hot_keys = _find_hot_keys(df, keys, spread_by, slice_rows or SLICE_ROWS, max_salts)
    hot_keys = broadcast(
        spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
        if eager
        else hot_keys
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    row_salt_sql = f"pmod(hash({spread_by}), if({has_null_key}, {max_salts}, coalesce(_slices, 1)))"
    all_salts_sql = "explode(sequence(0, coalesce(_slices, 1) - 1))"

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        side = (
            side.join(hot_keys, keys, "left")
            .withColumn("_slice", expr(salt_sql))
            .drop("_slices")
        )
        return side.repartition(tasks, *keys, "_slice") if tasks else side

    joined = add_salt(df, row_salt_sql).join(
        add_salt(other, all_salts_sql), [*keys, "_slice"], how
    )
    return joined.drop("_slice")


def semi_join_by_keys(
    df: DataFrame, other: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Semi-join the stored rows in `df` against the keys of the batch in `other`.

    A small key set is pushed down as an `IN` filter, so a scan of files sorted by key skips most
    pages. If `df` has no stored data there is nothing to skip, and the keys are not collected.
    """
    distinct_keys = other.select(key).distinct()
    if (
        estimate_source_bytes(df) > 0
        and len(key_rows := distinct_keys.take(_PUSHED_KEYS + 1)) <= _PUSHED_KEYS
    ):
        return df.filter(col(key).isin([value for (value,) in key_rows]))
    return skew_join(df, distinct_keys, [key], "left_semi", spread_by=spread_by)


def split_by_key_membership(
    df: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may occur in `other` and rows whose key definitely does not.

    The split uses a broadcast Bloom filter of bounded size, so that only the first part needs to
    be shuffled for a join. The false positive rate grows with the number of keys in `other`.
    """
    word_index = expr(f"pmod(xxhash64({key}), {_FILTER_CELLS})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = materialize(
        other.groupBy(word_index.alias("_cell")).agg(
            expr(f"bit_or({mask_sql}) AS _bits")
        )
    )
    joined = df.withColumn("_cell", word_index).join(
        broadcast(bloom_filter), "_cell", "left"
    )
    might_contain = expr(f"(({mask_sql}) & ~zeroifnull(_bits)) = 0")
    return joined.filter(might_contain).select(*df.columns), joined.filter(
        ~might_contain
    ).select(*df.columns)


def _find_hot_keys(
    df: DataFrame, keys: list[str], spread_by: str, slice_rows: int, max_salts: int
) -> DataFrame:
    """Return up to `_MAX_HOT_KEYS` hot keys with the number of salts (`_slices`) that each needs.

    Key frequencies are estimates and affect only load balancing. They come from a deterministic
    hash-based sample, so both sides of the join, and any retry, see the same values.
    """
    sample_interval = max(1, slice_rows // _SAMPLES_PER_SALT)
    num_salts_sql = f"int(least(ceil(count(*) * {sample_interval} / {slice_rows}), {max_salts})) AS _slices"
    return (
        df.filter(f"pmod(xxhash64({spread_by}), {sample_interval}) = 0")
        .groupBy(*keys)
        .agg(expr(num_salts_sql))
        .filter("_slices > 1")
        .orderBy(desc("_slices"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
