"""Shared helpers for reading and normalizing the operators' input tables."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    length,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
    translate,
    when,
)

from docketry.operators.rows import first_row_per_key, repartition_if_small
from docketry.sources.filesystem import escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from a folder."""
    return spark.read.parquet(f"{escape_glob(str(folder).rstrip('/'))}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null ID, since results reference rows by ID.

    Rows with a null ID are dropped. Among duplicates, the row with the greatest `content` value is
    kept, with ties broken by the greatest remaining values. Only IDs are shuffled unless there are
    duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return first_row_per_key(df, [key], [desc(content), to_json(struct("*")).desc()])


def prepare_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, deduplicate by ID and make null text empty."""
    df = deduplicate_by_id(documents.select("doc_id", "text", *extra_cols))
    text = coalesce(col("text").cast("string"), lit(""))
    return repartition_if_small(
        df.withColumns({"doc_id": col("doc_id").cast("long"), "text": text})
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of `num_folds` held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
