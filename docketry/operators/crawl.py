"""Parse raw crawl files (`file_path`, `file_text`) into documents and index rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, expr, from_json, lit, when
from pyspark.sql.types import StructType

from docketry.functions.cases import flags_to_array, has_closed_flag
from docketry.functions.json_text import is_json_object, extract_unknown_fields
from docketry.operators.case_index import build_index_rows
from docketry.operators.rows import repartition_if_small
from docketry.sources.schemas import (
    CASE_JSON_SCHEMA,
    CRAWLER_FIELDS,
    INDEXED_CASE_JSON_SCHEMA,
)


def is_case_path() -> Column:
    """Return whether `file_path` matches `*/json/*/*.json`; other files are not cases."""
    return expr(r"file_path RLIKE r'^[^/]+/json/[^/]+/[^/]*\.json\z'")


def decode_files(
    files: DataFrame,
    schema: StructType = CASE_JSON_SCHEMA,
    drop_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse each file on a case path into a document, preserving the other input columns.

    `is_malformed` flags files that are not a single JSON object; their fields are null. Top-level
    fields missing from the schema go in the `extra_fields` map, unless listed in `drop_fields`.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    validated = files.filter(is_case_path()).withColumn(
        "is_malformed", ~is_json_object("file_text")
    )
    decoded = validated.withColumn(
        "file_text", expr("if(is_malformed, '{}', file_text)")
    ).select(
        *passthrough_cols,
        "is_malformed",
        from_json("file_text", schema).alias("document"),
        extract_unknown_fields(
            "file_text", ["file_path", *schema.names, *drop_fields]
        ).alias("extra_fields"),
    )
    return decoded.select(
        *passthrough_cols, "is_malformed", "document.*", "extra_fields"
    )


def with_flags_as_array(documents: DataFrame) -> DataFrame:
    """Normalise `case_flags` in decoded documents to an array, matching the archive schema.

    A flags string marks a case as closed if it contains the substring `CLOSED`, in which case
    `CLOSED` is added to the array.
    """
    flags_type = documents.schema["case_flags"].dataType
    flags = flags_to_array("case_flags", flags_type)
    flags_with_closed = array_union(flags, lit(["CLOSED"]))
    is_closed = has_closed_flag("case_flags", flags_type)
    return documents.withColumn(
        "case_flags", when(is_closed, flags_with_closed).otherwise(flags)
    )


def index_files(
    files: DataFrame, drop_fields: Sequence[str] = tuple(CRAWLER_FIELDS)
) -> DataFrame:
    """Build an index row per document from `decode_files`, omitting the crawler's `drop_fields`."""
    return build_index_rows(decode_files(files, INDEXED_CASE_JSON_SCHEMA, drop_fields))


def index_and_deduplicate_files(
    files: DataFrame, drop_fields: Sequence[str] = tuple(CRAWLER_FIELDS)
) -> DataFrame:
    """Apply `index_files` and deduplicate the result by `file_path`.

    Duplicates are dropped after decoding, so that flat rows are shuffled instead of whole files.
    """
    return index_files(repartition_if_small(files), drop_fields).dropDuplicates(
        ["file_path"]
    )


def filter_accepted(indexed: DataFrame) -> DataFrame:
    """Return the decoded or indexed files that are not malformed."""
    return indexed.filter("NOT is_malformed").drop("is_malformed")


def filter_rejected(indexed: DataFrame, *, require_ucid: bool = False) -> DataFrame:
    """Return the `file_path` and `reason` of each rejected file."""
    rejected = indexed.filter(
        "is_malformed OR ucid IS NULL" if require_ucid else "is_malformed"
    )
    return rejected.selectExpr(
        "file_path", "if(is_malformed, 'malformed', 'no_ucid') AS reason"
    )
