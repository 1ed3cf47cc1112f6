"""Reports on case changes between downloads; `archived_df` and `crawled_df` hold index rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, lit, rank

from docketry.functions.dates import lenient_date
from docketry.operators import crawl
from docketry.operators.case_index import (
    build_index_rows,
    get_latest_downloads,
    get_newer_downloads,
)
from docketry.operators.cohorts import Scope
from docketry.operators.rows import first_row_per_key, filter_without_pushdown
from docketry.operators.runs import collapse_runs
from docketry.sources.scratch import materialize

_STATUS_COLUMNS = ("is_closed", "terminating_date", "nature_suit_code")


def diff_cohort_membership(
    archived_df: DataFrame, crawled_df: DataFrame, scope: Scope
) -> DataFrame:
    """Return the cases that would enter or leave a cohort if a crawl were merged, and why."""
    is_member = scope.predicate().eqNullSafe(True)
    changes_df = get_newer_downloads(
        get_latest_downloads(archived_df).withColumn("is_member", is_member),
        crawled_df.withColumn("is_member", is_member),
        "is_member",
        "is_closed",
        "nature_suit_code",
    )
    return changes_df.filter(
        "is_member != coalesce(previous.is_member, false)"
    ).selectExpr(
        "ucid",
        "if(is_member, 'entered', 'left') AS movement",
        """CASE
            WHEN previous IS NULL THEN 'new_case'
            WHEN is_closed AND NOT previous.is_closed THEN 'closed'
            WHEN previous.is_closed AND NOT is_closed THEN 'reopened'
            WHEN nature_suit_code IS DISTINCT FROM previous.nature_suit_code THEN 'recoded'
            ELSE 'other'
        END AS reason""",
        "previous.nature_suit_code AS old_code",
        "nature_suit_code AS new_code",
    )


def build_status_history(archived_df: DataFrame, crawled_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each case's status, without gaps or overlaps.

    A status consists of the closed flag, terminating date and suit code. Downloads with the same
    timestamp are deduplicated by preferring the crawl, then the greatest file path.
    """
    columns = ["ucid", "download_timestamp", "file_path", *_STATUS_COLUMNS]
    downloads = archived_df.selectExpr(*columns, "false AS is_crawled").union(
        crawled_df.selectExpr(*columns, "true")
    )
    versions = first_row_per_key(
        filter_without_pushdown(
            downloads, expr("ucid IS NOT NULL AND download_timestamp IS NOT NULL")
        ),
        ["ucid", "download_timestamp"],
        [desc("is_crawled"), desc("file_path")],
    )
    hour_bucket = expr(
        "unix_date(date(download_timestamp)) * 24 + hour(download_timestamp)"
    )
    return collapse_runs(
        versions, "ucid", "download_timestamp", hour_bucket, _STATUS_COLUMNS
    ).selectExpr(
        "ucid",
        "run_no AS period_no",
        *_STATUS_COLUMNS,
        "first AS valid_from",
        "next AS valid_to",
        "length AS versions",
    )


def diff_docket_entries(documents: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Return the docket entries that merging a crawl would add to or remove from each case.

    Entries are matched on parsed date and text, so reordering them or reformatting their dates
    is not a change. Among duplicates, the nth old entry matches the nth new one. The downloads to
    compare are selected on a narrow projection first, so only changed cases' dockets are shuffled.
    """
    archived_df = get_latest_downloads(build_index_rows(documents))
    crawled_df = crawl.filter_accepted(crawl.index_and_deduplicate_files(raw_files))
    changed_paths = materialize(
        get_newer_downloads(archived_df, crawled_df, "file_path").selectExpr(
            "file_path AS new", "previous.file_path AS old"
        )
    )

    def filter_changed_files(files: DataFrame, path_column: str) -> DataFrame:
        paths = changed_paths.selectExpr(f"{path_column} AS file_path").dropna()
        return files.join(paths, "file_path", "left_semi")

    def explode_entries(cases: DataFrame, change_type: str) -> DataFrame:
        return cases.selectExpr("ucid", "posexplode(docket) AS (place, entry)").select(
            "ucid",
            lit(change_type).alias("change"),
            expr("bigint(place) AS docket_index"),
            lenient_date("entry.date_filed").alias("entry_date"),
            "entry.docket_text",
        )

    new_files = filter_changed_files(raw_files.dropDuplicates(["file_path"]), "new")
    match_keys = ["ucid", "entry_date", "docket_text"]
    side_window = Window.partitionBy(*match_keys, "change")
    other_side_count = count("*").over(Window.partitionBy(*match_keys)) - count(
        "*"
    ).over(side_window)
    return (
        explode_entries(filter_changed_files(documents, "old"), "removed")
        .union(explode_entries(crawl.decode_files(new_files), "added"))
        .repartition(*match_keys)
        .withColumn(
            "surplus",
            rank().over(side_window.orderBy("docket_index")) - other_side_count,
        )
        .filter("surplus > 0")
        .drop("surplus")
    )
