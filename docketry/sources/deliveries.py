"""Readers for the judge and court CSV files supplied by data publishers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import LongType, StructType

from docketry.operators.joins import skew_join
from docketry.operators.rows import (
    MIN_SPLIT_BYTES,
    estimate_source_bytes,
    get_task_count,
)
from docketry.session import session_setting
from docketry.sources import schemas
from docketry.sources.csv_files import read_csv, cast_to_schema, read_raw_csv
from docketry.sources.scratch import materialize
from docketry.sources.tables import MAX_OPEN_FILES

_MENTION_FIELDS = (
    "ucid",
    "judge_label",
    "_entity_extraction_method",
    "docket_source",
    "sjid",
)


def read_mentions_csv(
    spark: SparkSession, path: str, *, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read the mention export, adding `mention_seq` as a 1-based row number in file-name order.

    The export has no sequence column, but its row order determines each case's assigned judge.
    `docket_index` is kept if present; other extra columns are dropped. The export is often one very
    large file, which is split across tasks unless `quoted_line_breaks` is enabled.
    """
    raw_df = read_raw_csv(spark, path, quoted_line_breaks=quoted_line_breaks)
    headers = {header.lower(): header for header in raw_df.columns}
    field_names = [*_MENTION_FIELDS, *({"docket_index"} & headers.keys())]
    source_columns = [headers[name] for name in field_names if name in headers]
    numbered_df = _add_row_numbers(raw_df, source_columns, "mention_seq")
    return cast_to_schema(
        numbered_df,
        StructType([schemas.JUDGE_MENTIONS_SCHEMA[name] for name in field_names]),
    )


def read_crosswalk_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the crosswalk of judge (`sjid`) to biography (`nid`) ids; `judge_name` is optional."""
    raw_df = read_raw_csv(spark, path)
    if "judge_name" not in map(str.lower, raw_df.columns):
        raw_df = raw_df.withColumn("judge_name", expr("string(null)"))
    return cast_to_schema(raw_df, schemas.JUDGE_CROSSWALK_SCHEMA).select(
        *schemas.JUDGE_CROSSWALK_SCHEMA.names
    )


def read_bios_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide-format biography file, renaming each column with `biography_column`."""
    bios_df = read_csv(spark, path, schemas.make_struct_type(nid=LongType()))
    return bios_df.toDF(*map(schemas.biography_column, bios_df.columns))


def read_courts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of courts."""
    return read_csv(spark, path, schemas.COURTS_SCHEMA).select(
        *schemas.COURTS_SCHEMA.names
    )


def read_caseload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the caseload file as numbered lines, since it has a preamble before its header."""
    return _add_row_numbers(spark.read.text(path), ["value"], "line_no").toDF(
        "line_no", "line_text"
    )


def read_scopes_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of scopes, each with a `cohort_name` and any of the six settings.

    Unknown keys raise an error, because a misspelt setting would silently widen its cohort.
    """
    reader = spark.read.options(multiLine=True, mode="FAILFAST")
    if unknown_keys := set(reader.json(path).columns) - set(
        schemas.COHORT_SCOPES_SCHEMA.names
    ):
        raise ValueError(f"{path} has the unknown settings {sorted(unknown_keys)}")
    return reader.schema(schemas.COHORT_SCOPES_SCHEMA).json(path)


def _add_row_numbers(
    scan_df: DataFrame, columns: list[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers to a file scan without sorting its rows.

    A task assigns consecutive ids within each file split, so one offset per split converts the ids
    to global row numbers. Only the one-row summaries of the splits are sorted. The scan is
    materialized first, so that a task retry cannot assign different ids.

    Each split is written as a partition, so Spark computes its summary from the Parquet footer
    without reading its rows. If the input has many small files, it is instead written unpartitioned
    and scanned to compute the summaries.
    """
    spark = scan_df.sparkSession
    paths = scan_df.inputFiles()
    split_keys = ["_file", "_start"]
    tagged_df = scan_df.selectExpr(
        *columns,
        "monotonically_increasing_id() AS _id",
        # Hash the path, which may be too long for a partition directory name.
        "xxhash64(input_file_name()) AS _file",
        "_metadata.file_block_start AS _start",
    )
    files_df = spark.createDataFrame(
        pa.table({"path": paths}), "path string"
    ).selectExpr(
        "xxhash64(path) AS _file", "url_decode(replace(path, '+', '%2B')) AS file_name"
    )
    has_many_small_files = len(paths) > max(
        get_task_count(spark), estimate_source_bytes(scan_df) // MIN_SPLIT_BYTES
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("file_name", "_start"))
    with (
        # Below this number of open files, a task does not need to sort its rows by partition.
        session_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES + 1
        ),
        # Only Spark's V2 reader supports aggregate pushdown to Parquet footers.
        session_setting(spark, "spark.sql.sources.useV1SourceList", "csv,text"),
        session_setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
    ):
        materialized_df = materialize(
            tagged_df, partition_by=None if has_many_small_files else split_keys
        )
        offsets_df = materialize(
            materialized_df.groupBy(*split_keys)
            .agg(count("*").alias("rows"), F.max("_id").alias("last_id"))
            .join(files_df, "_file")
            .select(*split_keys, (cumulative_rows - col("last_id")).alias("_offset"))
        )
    joined_df = skew_join(
        materialized_df, offsets_df, split_keys, "inner", spread_by="_id"
    )
    return joined_df.selectExpr(f"_id + _offset AS {output_col}", *columns)
