"""Jobs that build and incrementally update the global index.

`courts` is always the output of `build_court_dimension`. Every job is safe to rerun if interrupted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from docketry.operators import crawl
from docketry.operators.case_index import (
    build_index_rows,
    get_latest_downloads,
    get_newer_downloads,
    require_readable_dates,
    with_courts,
)
from docketry.operators.extra_fields import CrawlFields, with_extra_columns
from docketry.sources import filesystem
from docketry.sources.case_tree import read_case_tree
from docketry.sources.scratch import materialize
from docketry.sources.tables import IdempotencyKey, Table


class MalformedCaseFileError(ValueError):
    """Raised in strict mode when a case file is not a single JSON object."""


def write_index(df: DataFrame, index: Table) -> None:
    """Overwrite `index`, sorting each file so cohort filters can skip pages using statistics."""
    index.replace(df.sortWithinPartitions("case_type", "filing_date"))


def index_archive(
    documents: DataFrame,
    courts: DataFrame,
    index: Table,
    *,
    strict_dates: bool = False,
    fields: CrawlFields = CrawlFields(),
) -> None:
    """Overwrite `index` with one row per document, in a single stage without a shuffle.

    With `strict_dates`, unparseable dates fail the job instead of becoming null.
    """
    if strict_dates:
        require_readable_dates(documents)
    write_index(with_courts(build_index_rows(documents, fields.dropped), courts), index)


def index_case_tree(
    root: str,
    courts: DataFrame,
    index: Table,
    rejects: Table,
    *,
    strict: bool = False,
    fields: CrawlFields = CrawlFields(),
) -> None:
    """Overwrite `index` with one row per JSON case file under `root`, reading each file once.

    Malformed files are recorded in `rejects`. With `strict`, any malformed file fails the job
    before the index is modified. Unknown fields become typed columns; see `with_extra_columns`.
    """
    indexed_df = crawl.index_files(read_case_tree(index.spark, root), fields.dropped)
    valid_df = with_extra_columns(
        _quarantine_malformed_files(indexed_df, rejects, strict), fields
    )
    write_index(with_courts(valid_df, courts), index)


def convert_case_tree_to_parquet(
    root: str, archive_path: str, rejects: Table, *, strict: bool = False
) -> None:
    """Convert the files under `root` to `case_documents` Parquet, overwriting `archive_path`.

    Opening millions of small files is the bottleneck of any job on a case tree, so convert first
    if the tree will be read more than once. See `index_case_tree` for `rejects` and `strict`.
    """
    spark = rejects.spark
    filesystem.check_safe_to_overwrite(spark, archive_path, "part-*.parquet")
    documents = crawl.with_flags_as_array(
        crawl.decode_files(read_case_tree(spark, root))
    )
    valid_df = with_extra_columns(
        _quarantine_malformed_files(documents, rejects, strict)
    )
    valid_df.write.parquet(archive_path, mode="overwrite")


def append_batch(df: DataFrame, batch_name: str, index: Table) -> None:
    """Append index rows with a `batch` column, skipping batches that are already in the table."""
    index.append(
        df.withColumn("batch", lit(batch_name)),
        delivery=IdempotencyKey(f"batch {batch_name}"),
    )


def append_monthly_batches(
    raw_files: DataFrame, index: Table, fields: CrawlFields = CrawlFields()
) -> None:
    """Append a crawl as one batch per `received_at` month, each with its own extra columns."""
    month = expr("substr(string(received_at), 1, 7)")
    valid_df = crawl.filter_accepted(
        crawl.index_and_deduplicate_files(raw_files, fields.dropped)
    )
    staged_df = materialize(valid_df.withColumn("batch", month), partition_by="batch")
    for (batch_name,) in sorted(staged_df.select("batch").distinct().collect()):
        batch_df = staged_df.filter(col("batch") == batch_name)
        append_batch(
            with_extra_columns(batch_df, fields, index.schema), batch_name, index
        )


def write_current_index(index: DataFrame, current_index: Table) -> None:
    """Overwrite `current_index` with each case's latest download, as the base for crawl merges."""
    audit_columns = {"crawl": expr("string(null)"), "merge_action": lit("kept")}
    write_index(get_latest_downloads(index).withColumns(audit_columns), current_index)


def merge_crawl(
    raw_files: DataFrame,
    crawl_name: str,
    courts: DataFrame,
    current_index: Table,
    rejects: Table,
    fields: CrawlFields = CrawlFields(),
) -> DataFrame:
    """Upsert a crawl into `current_index`, writing only new and updated cases.

    Returns the full table, with `merge_action` set to this crawl's effect on each case:
    `inserted`, `updated` or `kept`. Malformed files and files without a case id are appended to
    `rejects`. The merge is idempotent: reusing a `crawl_name` is a no-op.
    """
    idempotency_key = IdempotencyKey(f"crawl {crawl_name}")
    crawl_name_lit = lit(crawl_name)
    raw_files = raw_files.select("file_path", "file_text")
    indexed_df = materialize(
        crawl.index_and_deduplicate_files(raw_files, fields.dropped)
    )
    rejected_df = crawl.filter_rejected(indexed_df, require_ucid=True).withColumn(
        "crawl", crawl_name_lit
    )
    rejects.append(rejected_df, delivery=idempotency_key)

    crawled_df = with_extra_columns(
        crawl.filter_accepted(indexed_df), fields, current_index.schema
    )
    # A small crawl's keys can be broadcast, so the semi join avoids shuffling the table.
    matched_df = current_index.read().join(
        crawled_df.select("ucid").distinct(), "ucid", "left_semi"
    )
    action = expr("if(previous IS NULL, 'inserted', 'updated')")
    changes_df = (
        get_newer_downloads(matched_df, crawled_df)
        .withColumns({"crawl": crawl_name_lit, "merge_action": action})
        .drop("previous")
    )
    current_index.upsert(
        with_courts(changes_df, courts), ["ucid"], delivery=idempotency_key
    )
    reported_action = when(
        col("crawl") == crawl_name_lit, col("merge_action")
    ).otherwise("kept")
    return current_index.read().withColumn("merge_action", reported_action)


def _quarantine_malformed_files(
    decoded_df: DataFrame, rejects: Table, strict: bool
) -> DataFrame:
    """Materialize the input, write malformed files to `rejects` and return the valid rows."""
    staged_df = materialize(decoded_df)
    malformed_df = crawl.filter_rejected(staged_df)
    if strict and (first_malformed := malformed_df.first()):
        raise MalformedCaseFileError(
            f"{first_malformed.file_path} is not one JSON object"
        )
    rejects.replace(malformed_df)
    return crawl.filter_accepted(staged_df)
