"""The court dimension table used to enrich cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_csv

from docketry.functions.text import strip_whitespace, whole_number
from docketry.operators.joins import lookup_join
from docketry.operators.rows import first_row_per_key

PREAMBLE_LINES = 4


def parse_pending_caseloads(
    lines: DataFrame, preamble_lines: int = PREAMBLE_LINES
) -> DataFrame:
    """Parse pending civil and criminal case counts per court from numbered caseload CSV lines.

    The file is maintained manually: abbreviations may be padded, counts may be `#N/A`, and unnamed
    columns follow the named ones. If a court is duplicated, its first line is kept.
    """
    fields = from_csv(
        "line_text", "court string, civil string, criminal string", {"escape": '"'}
    )
    data_lines = (
        lines.orderBy("line_no").offset(preamble_lines + 1).withColumn("fields", fields)
    )
    caseloads = data_lines.select(
        "line_no",
        strip_whitespace("fields.court").alias("court"),
        whole_number("fields.civil").alias("pending_cases_civil"),
        whole_number("fields.criminal").alias("pending_cases_criminal"),
    )
    return first_row_per_key(caseloads, ["court"], ["line_no"]).drop("line_no")


def rename_court_columns(courts: DataFrame) -> DataFrame:
    """Select the court columns and rename them to match the index schema."""
    return courts.selectExpr(
        "abbreviation AS court", "name AS court_name", "circuit", "cardinal AS district"
    )


def build_court_dimension(courts: DataFrame, caseload_lines: DataFrame) -> DataFrame:
    """Build one row per listed court, with its pending caseloads where available."""
    return lookup_join(
        rename_court_columns(courts), parse_pending_caseloads(caseload_lines), "court"
    )
