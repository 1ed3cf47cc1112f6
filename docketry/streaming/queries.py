"""Entry points that run each stream on a folder of input tables until all input is processed.

Each function writes its table to a temporary warehouse and returns it as a DataFrame. To keep the
table and its checkpoint, or to run a stream continuously, use your own `Warehouse` or the CLI.
"""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.case_index import build_index_rows
from docketry.operators.cohorts import SETTLEMENT
from docketry.plans.queries import court_dimension_build
from docketry.plans.warehouse import Warehouse
from docketry.sources.inputs import Inputs
from docketry.sources.schemas import CASE_INDEX_SCHEMA
from docketry.streaming import crawl, mentions


def stream_global_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the global index incrementally from crawled case files."""
    warehouse = Warehouse.temporary(spark)
    crawl.start_index_stream(
        Inputs(spark, folder).stream("case_files"),
        court_dimension_build(spark, folder),
        warehouse.global_index,
        warehouse.table("malformed_files"),
        warehouse.checkpoint("global_index"),
    )
    return warehouse.global_index.read().select(*CASE_INDEX_SCHEMA.names)


def stream_current_suit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running counts of the crawled settlement cohort cases by nature-of-suit code."""
    warehouse = Warehouse.temporary(spark)
    files_df = Inputs(spark, folder).stream("case_files")
    counts_table = warehouse.table("suit_counts")
    crawl.start_suit_counts_stream(
        files_df, SETTLEMENT, counts_table, warehouse.checkpoint("suit_counts")
    )
    return counts_table.read()


def stream_daily_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Count crawled files, docket entries and late arrivals per court and day."""
    warehouse = Warehouse.temporary(spark)
    files_df = Inputs(spark, folder).stream("case_files")
    daily_table = warehouse.table("daily_downloads")
    crawl.start_daily_downloads_stream(
        files_df, daily_table, warehouse.checkpoint("daily_downloads")
    )
    return daily_table.read()


def stream_files_with_judges(spark: SparkSession, folder: str) -> DataFrame:
    """Join incoming case files to the header mentions of their assigned judges."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    matches_table = warehouse.table("files_with_judges")
    crawl.start_file_judge_join_stream(
        inputs.stream("case_files"),
        inputs.stream("judge_mentions"),
        matches_table,
        warehouse.checkpoint("files_with_judges"),
    )
    return matches_table.read()


def stream_cohort_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pathways project's `judges` table incrementally from the mention export."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    project = warehouse.project("pathways")
    project.select_cases(build_index_rows(inputs.whole_documents()))
    mentions.start_project_mentions_stream(
        inputs.stream("judge_mentions"),
        inputs["judge_crosswalk"],
        project,
        warehouse.checkpoint("pathways_mentions"),
    )
    return project.read("judges")


def stream_case_judges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each case's judge counts and assigned judge incrementally as mentions arrive."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    cases_table = warehouse.table("case_judges")
    mentions.start_case_judges_stream(
        inputs.stream("judge_mentions"),
        inputs["judge_crosswalk"],
        cases_table,
        warehouse.checkpoint("case_judges"),
    )
    return cases_table.read()
