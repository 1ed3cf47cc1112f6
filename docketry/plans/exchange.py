"""Export stored tables as CSV for other tools, and load such files back with their schemas.

The readers also accept legacy exports, which wrote nullable integer columns as floats (`123.0`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, from_json
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from docketry.functions.cases import flags_to_array
from docketry.operators.judges import COUNT_PREFIX
from docketry.plans.projects import TABLES
from docketry.plans.warehouse import Warehouse
from docketry.sources.csv_files import cast_to_schema, read_raw_csv, write_csv
from docketry.sources.schemas import CASE_INDEX_SCHEMA, make_struct_type

_NESTED_INDEX_SCHEMA = make_struct_type(related_cases=ArrayType(StringType()))
_JUDGE_FIELD_TYPES = {
    "mention_seq": LongType(),
    "fjc_nid": LongType(),
    "fjc_position_used": LongType(),
    "fjc_commission_date": DateType(),
}


def export_project(warehouse: Warehouse, project: str, output_dir: str) -> None:
    """Overwrite `<output_dir>/<table>.csv` for each of the project's three tables."""
    for table_name in TABLES:
        write_csv(warehouse.read(project, table_name), f"{output_dir}/{table_name}.csv")


def read_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a global or cohort index from CSV. An unparseable date fails the load.

    Legacy files have no `file_path` and may store `case_flags` as plain text instead of a JSON array.
    """
    raw_df = read_raw_csv(spark, path)
    headers = {header.lower() for header in raw_df.columns}
    if "file_path" not in headers:
        raw_df = raw_df.withColumn("file_path", expr("string(null)"))
    nested_fields = [field for field in _NESTED_INDEX_SCHEMA if field.name in headers]
    index = cast_to_schema(raw_df, StructType([*CASE_INDEX_SCHEMA, *nested_fields]))
    if "case_flags" not in headers:
        return index
    parsed_flags = from_json("case_flags", "array<string>")
    return index.withColumn(
        "case_flags", coalesce(parsed_flags, flags_to_array("case_flags", StringType()))
    )


def read_judges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a project's `judges` or `processed_judges` table from CSV, with any set of count columns.

    Legacy files contain `fjc_nid` twice; the second copy is set only for judges with an appointment.
    """
    raw_df = (
        read_raw_csv(spark, path)
        .withColumnRenamed("fjc_nid_x", "fjc_nid")
        .drop("fjc_nid_y")
    )

    def make_field(name: str) -> StructField:
        default_type = LongType() if name.startswith(COUNT_PREFIX) else StringType()
        return StructField(name, _JUDGE_FIELD_TYPES.get(name, default_type))

    return cast_to_schema(
        raw_df, StructType([make_field(header.lower()) for header in raw_df.columns])
    )
