"""End-to-end batch jobs that run on a directory of input tables.

Each function writes its tables to a temporary warehouse and returns the job's main result. To
keep the tables, use your own `Warehouse` or the CLI.
"""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import case_index, judges
from docketry.operators.appointments import APPOINTMENT_COLUMNS
from docketry.operators.cohorts import load_scopes
from docketry.operators.courts import build_court_dimension
from docketry.operators.extra_fields import get_extra_field
from docketry.plans import global_index
from docketry.plans.exchange import read_index_csv
from docketry.plans.projects import Project
from docketry.plans.warehouse import Warehouse
from docketry.sources.csv_files import write_csv
from docketry.sources.inputs import Inputs
from docketry.sources.schemas import CASE_INDEX_SCHEMA
from docketry.sources.scratch import materialize, create_scratch_folder

PROCESSED_COLUMNS = (
    "ucid",
    *judges.DEFAULT_COUNT_COLUMNS,
    "judge_label",
    "sjid",
    "fjc_nid",
    *APPOINTMENT_COLUMNS,
)


def court_dimension_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every court with its name, circuit, district and published pending caseloads."""
    inputs = Inputs(spark, input_dir)
    return build_court_dimension(inputs["courts"], inputs["caseload_lines"])


def case_dates_lenient(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the five dates of each document, returning null for unparseable values."""
    date_columns = [
        column.alias(name) for name, column in case_index.parse_case_dates().items()
    ]
    return Inputs(spark, input_dir)["case_documents"].select("file_path", *date_columns)


def case_dates_strict_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date strings that indexing would silently convert to null."""
    return case_index.find_unreadable_dates(Inputs(spark, input_dir)["case_documents"])


def global_index_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the global index: one row of features and court data per archived document."""
    return (
        build_indexed_warehouse(spark, input_dir)
        .global_index.read()
        .select(*CASE_INDEX_SCHEMA.names)
    )


def current_case_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest download of each case, so statistics count each case once."""
    documents = Inputs(spark, input_dir)["case_documents"]
    current_cases = case_index.get_current_cases(case_index.build_index_rows(documents))
    return case_index.with_document_counts(current_cases, documents).select(
        "ucid",
        "file_path",
        "court",
        "case_type",
        "filing_date",
        "terminating_date",
        "download_timestamp",
        "last_entry_date",
        "num_entries",
        "has_pro_se_party",
        "nature_suit_code",
        "is_closed",
        "duration_days",
        "num_documents",
    )


def global_index_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the crawl into the current index and return each case with its merge action."""
    warehouse = Warehouse.temporary(spark)
    global_index.write_current_index(
        _build_archive_index(spark, input_dir), warehouse.current_index
    )
    non_key_columns = [name for name in CASE_INDEX_SCHEMA.names if name != "ucid"]
    return _merge_crawl(warehouse, input_dir).select(
        "ucid", *non_key_columns, "merge_action"
    )


def index_batches_append(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append the archive and the crawl's monthly batches to one table, with schema evolution."""
    inputs = Inputs(spark, input_dir)
    index = Warehouse.temporary(spark).global_index
    global_index.append_batch(
        case_index.build_index_rows(inputs.whole_documents()), "archive", index
    )
    global_index.append_monthly_batches(inputs["case_files"], index)
    index_df = index.read()
    columns = ("batch", "file_path", "ucid", "filing_date", "num_entries", "is_closed")
    return index_df.select(*columns, get_extra_field(index_df, "jurisdiction"))


def case_index_csv_exchange(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round-trip the global index through CSV, restoring its column types."""
    path = f"{create_scratch_folder(spark)}/global_index.csv"
    write_csv(_build_archive_index(spark, input_dir), path)
    return read_index_csv(spark, path).select(*CASE_INDEX_SCHEMA.names)


def pathways_case_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the pathways cohort: ordinary civil suits filed in 2016 and 2017."""
    return (
        build_project_cohort(spark, input_dir, "pathways")
        .read("case_index")
        .select(*CASE_INDEX_SCHEMA.names)
    )


def settlement_case_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the settlement cohort: closed pathways cases, excluding foreclosures."""
    project = build_project_cohort(spark, input_dir, "settlement")
    return project.read("case_index").select(*CASE_INDEX_SCHEMA.names)


def cohort_judge_mentions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the settlement cohort's judge mentions table, with biography ids."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.temporary(spark)
    project = warehouse.project("settlement")
    project.select_cases(case_index.build_index_rows(inputs.whole_documents()))
    project.extract_mentions(inputs["judge_mentions"], inputs["judge_crosswalk"])
    return project.read("judges")


def settlement_project_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build all settlement project tables and return the per-case judge table."""
    warehouse = build_indexed_warehouse(spark, input_dir)
    project = warehouse.project("settlement")
    project.build(warehouse.global_index, Inputs(spark, input_dir))
    return project.read("processed_judges").select(*PROCESSED_COLUMNS)


def processed_judges_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the settlement project, merge the crawl and return the refreshed `processed_judges`."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.temporary(spark)
    global_index.write_current_index(
        _build_archive_index(spark, input_dir), warehouse.current_index
    )
    project = warehouse.project("settlement")
    project.build(warehouse.current_index, inputs)
    _merge_crawl(warehouse, input_dir)
    project.refresh(warehouse.current_index, inputs)
    return project.read("processed_judges").select(*PROCESSED_COLUMNS)


def registered_cohort_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the case index for every user-defined cohort in `cohort_scopes`."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.temporary(spark, load_scopes(inputs["cohort_scopes"]))
    projects = warehouse.defined_projects()
    projects.select_cases(case_index.build_index_rows(inputs.whole_documents()))
    return projects.read("case_index").select(
        "cohort_name",
        "file_path",
        "ucid",
        "court",
        "filing_date",
        "nature_suit_code",
        "is_closed",
    )


def registered_projects_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the per-case judge tables of all user-defined projects in one run."""
    inputs = Inputs(spark, input_dir)
    warehouse = build_indexed_warehouse(spark, input_dir)
    warehouse.scopes.update(load_scopes(inputs["cohort_scopes"]))
    projects = warehouse.defined_projects()
    projects.build(warehouse.global_index, inputs)
    return projects.read("processed_judges").select("cohort_name", *PROCESSED_COLUMNS)


def judge_counts_by_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct judges per case and label."""
    return judges.count_judges_by_label(
        judges.get_first_mentions(Inputs(spark, input_dir)["judge_mentions"])
    )


def judge_counts_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write judge counts pivoted to one column per observed label, and return them unpivoted."""
    table = Warehouse.temporary(spark).table("judge_counts")
    first_mentions = materialize(
        judges.get_first_mentions(Inputs(spark, input_dir)["judge_mentions"])
    )
    table.replace(judges.pivot_judge_counts(first_mentions))
    return judges.unpivot_judge_counts(table.read())


def assigned_judge_appointment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each case's assigned judge and their appointment as of the last docket entry."""
    inputs = Inputs(spark, input_dir)
    return judges.get_assigned_appointments(
        case_index.build_index_rows(inputs["case_documents"]),
        inputs["judge_mentions"],
        inputs["judge_crosswalk"],
        inputs["judge_bios"],
    )


def build_indexed_warehouse(spark: SparkSession, input_dir: str) -> Warehouse:
    """Create a temporary warehouse containing the global index of the archive in `input_dir`."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.temporary(spark)
    courts = court_dimension_build(spark, input_dir)
    global_index.index_archive(inputs.whole_documents(), courts, warehouse.global_index)
    return warehouse


def build_project_cohort(
    spark: SparkSession, input_dir: str, project_name: str
) -> Project:
    """Create a preset project in a temporary warehouse and build only its `case_index`."""
    warehouse = build_indexed_warehouse(spark, input_dir)
    project = warehouse.project(project_name)
    project.select_cases(warehouse.global_index.read(), warehouse.global_index.version)
    return project


def _build_archive_index(spark: SparkSession, input_dir: str) -> DataFrame:
    index_df = case_index.build_index_rows(Inputs(spark, input_dir).whole_documents())
    return case_index.with_courts(index_df, court_dimension_build(spark, input_dir))


def _merge_crawl(warehouse: Warehouse, input_dir: str) -> DataFrame:
    return global_index.merge_crawl(
        Inputs(warehouse.spark, input_dir)["case_files"],
        "case_files",
        court_dimension_build(warehouse.spark, input_dir),
        warehouse.current_index,
        warehouse.table("unmerged_files"),
    )
