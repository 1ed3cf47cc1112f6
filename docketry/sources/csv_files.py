"""CSV I/O in the spreadsheet and pandas dialect: a header, doubled quotes, no backslash escapes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from docketry.functions.dates import lenient_date, lenient_timestamp
from docketry.functions.text import is_blank, literal, quoted, whole_number
from docketry.sources import filesystem

# The strings that pandas parses as missing values by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_NESTED_TYPES = (ArrayType, MapType, StructType)
_PARSERS_BY_TYPE = {
    DateType: lenient_date,
    TimestampNTZType: lenient_timestamp,
    LongType: whole_number,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder `path` with the rows as CSV, serializing nested columns to JSON."""
    filesystem.check_safe_to_overwrite(rows.sparkSession, path, "part-*.csv")
    _serialize_nested_columns(rows).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )


def append_csv(rows: DataFrame, path: str) -> None:
    """Append rows to a CSV folder, creating it if needed. Columns are matched to the header by name.

    Missing columns are left empty. New columns raise an error, because they cannot be added to
    existing files.
    """
    spark, output_df = rows.sparkSession, _serialize_nested_columns(rows)
    if filesystem.exists(spark, path):
        existing_df = read_raw_csv(spark, path)
        existing_columns = {name.lower() for name in existing_df.columns}
        if new_columns := [
            name for name in output_df.columns if name.lower() not in existing_columns
        ]:
            raise ValueError(f"the CSV table {path} has no columns {new_columns}")
        input_columns = {name.lower() for name in output_df.columns}
        output_df = output_df.selectExpr(
            *(
                f"{quoted(name) if name.lower() in input_columns else 'string(null)'} AS {quoted(name)}"
                for name in existing_df.columns
            )
        )
    output_df.write.options(**_CSV_OPTIONS).csv(path, mode="append")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder, matching columns by header name; see `cast_to_schema`."""
    return cast_to_schema(read_raw_csv(spark, path), schema)


def read_raw_csv(
    spark: SparkSession, path: str, *, quoted_line_breaks: bool = True
) -> DataFrame:
    """Read all columns as strings, named by the header. LF and CRLF may be mixed within a file.

    Mismatched headers across files, or records with the wrong number of fields, fail the read.
    `quoted_line_breaks` prevents Spark from splitting a file across tasks, so disable it for a very
    large single file; blank lines are then skipped, and a multiline record fails with too few fields.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, columnPruning=False
    )
    if not quoted_line_breaks:
        return reader.csv(path)
    # The multiline parser supports only one line separator, so CRLF leaves a CR on the last field.
    # Files from `write_csv` use LF, so a trailing CR in those is part of the value.
    raw_df = reader.csv(path, multiLine=True, lineSep="\n")
    *leading_cols, last_col = map(quoted, raw_df.columns)
    has_cr = rf"endswith({last_col}, '\r') AND _metadata.file_name NOT LIKE 'part-%-c___.csv'"
    last_value = expr(
        f"if({has_cr}, nullif(left({last_col}, length({last_col}) - 1), ''), {last_col})"
    )
    return raw_df.select(
        *leading_cols, last_value.alias(raw_df.columns[-1].removesuffix("\r"))
    )


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match `schema`, resolving names case-insensitively.

    `MISSING_TOKENS` become null, and any other value that cannot be cast fails the job. Columns
    not in the schema come last, with their types unchanged.
    """
    source_fields = {field.name.lower(): field for field in raw_df.schema}
    target_fields = {field.name.lower(): field for field in schema}
    if missing_columns := [
        field.name for name, field in target_fields.items() if name not in source_fields
    ]:
        raise ValueError(f"the CSV header lacks the columns {missing_columns}")
    null_tokens_sql = ", ".join(map(literal, MISSING_TOKENS))
    select_exprs = []
    for name in target_fields | source_fields:
        value_sql = quoted(source_fields[name].name)
        if source_fields[name].dataType == StringType():
            value_sql = f"if({value_sql} IN ({null_tokens_sql}), null, {value_sql})"
        select_exprs.append(
            f"{value_sql} AS {quoted(target_fields.get(name, source_fields[name]).name)}"
        )
    return raw_df.selectExpr(*select_exprs).withColumns(
        {
            f.name: _cast_column(f.name, f.dataType)
            for f in schema
            if f.dataType != StringType()
        }
    )


def _cast_column(name: str, data_type: DataType) -> Column:
    quoted_name = quoted(name)
    if type(data_type) in _PARSERS_BY_TYPE:
        parsed = _PARSERS_BY_TYPE[type(data_type)](quoted_name)
    elif isinstance(data_type, _NESTED_TYPES):
        parsed = from_json(quoted_name, data_type)
    else:
        parsed = col(quoted_name).try_cast(data_type)
    error_message = concat(
        lit(f"unreadable {data_type.simpleString()} in column {name}: "), quoted_name
    )
    return coalesce(parsed, when(~is_blank(quoted_name), raise_error(error_message)))


def _serialize_nested_columns(rows: DataFrame) -> DataFrame:
    nested_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    return rows.withColumns({name: to_json(quoted(name)) for name in nested_columns})
