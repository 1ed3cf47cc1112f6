"""Cross-document line deduplication using only SQL expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    posexplode,
    split,
)

from docketry.llm.corpus import ascii_lower, prepare_texts
from docketry.llm.layout import split_by_bloom_filter
from docketry.llm.staging import staging, store
from docketry.operators.joins import skew_join

_WHITESPACE = " \t\n\v\f\r"


def drop_duplicate_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original line count `n_lines` and `n_dropped`.

    A line's deduplication key is the line with whitespace trimmed and A-Z lowercased. If a key has
    at least `min_length` code points and appears in at least `min_documents` documents, its lines
    are dropped from all but the document with the smallest ID. Keys are compared by 128-bit hash.

    A null or empty text counts as one empty line, and long texts are not truncated. Lines repeated
    within a document count once and are kept or dropped together. Null and duplicate IDs are
    handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    texts = prepare_texts(documents)
    with staging(documents.sparkSession) as stage:
        line_hashes = stage(_hash_lines(texts, min_length))
        duplicate_keys = stage(
            line_hashes.groupBy("high", "low")
            .agg(
                count_distinct("doc_id").alias("holders"),
                F.min("doc_id").alias("owner"),
            )
            .filter(col("holders") >= min_documents)
        )
        lines_to_drop = store(
            skew_join(
                line_hashes,
                duplicate_keys,
                ["high", "low"],
                "inner",
                spread_by="doc_id",
            )
            .filter("doc_id != owner")
            .groupBy("doc_id")
            .agg(collect_list("place").alias("dropped"))
        )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place])"
    candidates, unaffected = split_by_bloom_filter(texts, lines_to_drop)
    return (
        candidates.join(lines_to_drop.hint("merge"), "doc_id", "left")
        .unionByName(unaffected, allowMissingColumns=True)
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            "doc_id",
            f"if(dropped IS NULL, text, array_join({kept_lines_expr}, '\n')) AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
        )
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return `doc_id`, line index (`place`) and key hash (`high`, `low`) per long-enough line."""
    return (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("place", "line"))
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", ascii_lower(col("line")))
        .selectExpr(
            "doc_id", "place", "xxhash64(1, key) AS high", "xxhash64(2, key) AS low"
        )
    )
