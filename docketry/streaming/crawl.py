"""Streaming jobs over crawled case files. See `run_stream` for `checkpoint` and `every`.

Duplicate and late files can arrive months or years later and must still be handled correctly, so
these jobs use no watermarks. State is kept small instead: one flat row per file, case or
assignment, and never the file contents.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from docketry.operators import crawl
from docketry.operators.case_index import get_latest_downloads, with_courts
from docketry.operators.cohorts import Scope
from docketry.operators.extra_fields import CrawlFields, with_extra_columns
from docketry.operators.joins import semi_join_by_keys, skew_join
from docketry.operators.judges import is_assignment
from docketry.operators.rows import filter_without_pushdown
from docketry.sources.scratch import cached
from docketry.sources.tables import IdempotencyKey, Table
from docketry.streaming.runner import (
    prepare_state_table,
    initialize_sink_table,
    run_stream,
)

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def start_index_stream(
    deliveries: DataFrame,
    courts: DataFrame,
    index: Table,
    rejects_table: Table,
    checkpoint: str,
    every: str | None = None,
    fields: CrawlFields = CrawlFields(),
) -> StreamingQuery:
    """Append one row per new case file to `index`, and send malformed files to `rejects_table`."""
    files_df = deliveries.select("file_path", "file_text")
    indexed_df = _deduplicate_deliveries(crawl.index_files(files_df, fields.dropped))
    template_df = with_courts(crawl.filter_accepted(indexed_df), courts).drop(
        "extra_fields"
    )
    initialize_sink_table(index, template_df, checkpoint)
    initialize_sink_table(rejects_table, crawl.filter_rejected(indexed_df), checkpoint)

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df) as incoming_df:
            rejects_table.append(
                crawl.filter_rejected(incoming_df), delivery=idempotency_key
            )
            accepted_df = with_extra_columns(
                crawl.filter_accepted(incoming_df), fields, index.schema
            )
            index.append(with_courts(accepted_df, courts), delivery=idempotency_key)

    return run_stream(indexed_df, "update", write_batch, index, checkpoint, every)


def start_daily_downloads_stream(
    deliveries: DataFrame, daily_table: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of files, docket entries and late arrivals per court and download day.

    Late files are counted under their download day. Each batch upserts only the affected days.
    """
    key = ["court", "download_day"]
    file_metrics_df = _index_valid_files(deliveries, "download_timestamp").selectExpr(
        "file_path",
        "court",
        "date(download_timestamp) AS download_day",
        "1L AS files",
        "num_entries AS entries",
        f"if(received_at > download_timestamp + {LATE_ARRIVAL_THRESHOLD}, 1L, 0L) AS late_files",
        "received_at AS last_received",
    )
    deduplicated_df = _deduplicate_deliveries(file_metrics_df).drop("file_path")
    initialize_sink_table(daily_table, deduplicated_df, checkpoint)

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        sums = (F.sum(name).alias(name) for name in ("files", "entries", "late_files"))
        totals_df = (
            batch_df.withColumn("is_new", lit(True))
            .unionByName(daily_table.read(), allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                *sums,
                expr("max(last_received) last_received"),
                expr("any(is_new) is_new"),
            )
        )
        daily_table.upsert(
            totals_df.filter("is_new").drop("is_new"), key, delivery=idempotency_key
        )

    return run_stream(
        deduplicated_df, "update", write_batch, daily_table, checkpoint, every
    )


def start_suit_counts_stream(
    deliveries: DataFrame,
    scope: Scope,
    counts_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a cohort's `cases` and `pro_se_cases` counts per suit code.

    Each case is counted by its latest download, which is kept in a state table. A batch retracts
    the previous contributions of its cases and adds those of their latest downloads.
    """
    downloads_df = _index_valid_files(deliveries, "ucid").select(
        "ucid",
        "download_timestamp",
        "file_path",
        when(scope.predicate(), col("nature_suit_code")).alias("nature_suit_code"),
        "has_pro_se_party",
    )

    def compute_deltas(cases_df: DataFrame, sign: int) -> DataFrame:
        pro_se_expr = f"{sign} * bigint(has_pro_se_party) AS pro_se_cases"
        return cases_df.selectExpr(
            "nature_suit_code", f"{sign}L AS cases", pro_se_expr
        ).dropna()

    initialize_sink_table(counts_table, compute_deltas(downloads_df, 1), checkpoint)
    state_table = prepare_state_table(
        downloads_df, checkpoint, "latest_downloads", "ucid"
    )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(get_latest_downloads(batch_df)) as incoming_df:
            previous_df = semi_join_by_keys(
                state_table.read(), incoming_df, "ucid", spread_by="file_path"
            )
            latest_df = get_latest_downloads(incoming_df.unionByName(previous_df))
            totals_df = (
                counts_table.read()
                .union(
                    compute_deltas(latest_df, 1).union(compute_deltas(previous_df, -1))
                )
                .groupBy("nature_suit_code")
                .agg(
                    expr("sum(cases) AS cases"),
                    expr("sum(pro_se_cases) AS pro_se_cases"),
                )
            )
            counts_table.replace(
                totals_df.filter("cases > 0"), delivery=idempotency_key
            )
            state_table.upsert(latest_df, ["ucid"], delivery=idempotency_key)

    return run_stream(
        downloads_df, "append", write_batch, state_table, checkpoint, every
    )


def start_file_judge_join_stream(
    deliveries: DataFrame,
    mentions_df: DataFrame,
    matches_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join case files to header mentions of their case's assigned judges and append the matches.

    Either side can arrive first, with unbounded delay. Each file and assignment is therefore
    stored once in a state table, and each batch is joined against the state for its cases.
    """
    files_df = _index_valid_files(deliveries, "ucid").select(
        "file_path", "ucid", "court", "filing_date"
    )
    assignments_df = mentions_df.filter(is_assignment() & isnotnull("ucid")).select(
        "mention_seq", "ucid", "sjid", "judge_label"
    )
    combined_df = files_df.unionByName(assignments_df, allowMissingColumns=True).select(
        "file_path",
        "mention_seq",
        "ucid",
        "court",
        "filing_date",
        "sjid",
        "judge_label",
    )
    initialize_sink_table(matches_table, combined_df, checkpoint)
    files_state = prepare_state_table(files_df, checkpoint, "files", "ucid")
    assignments_state = prepare_state_table(
        assignments_df, checkpoint, "assignments", "ucid"
    )

    def join_on_case(judges_df: DataFrame, cases_df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            judges_df, cases_df, ["ucid"], "inner", spread_by="mention_seq", eager=True
        )
        return joined_df.select(*combined_df.columns)

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        is_first_batch = not any(
            table.read().inputFiles() for table in (files_state, assignments_state)
        )
        # Cache the lookups because they are reused, except in the first batch, which has no state.
        maybe_cached = nullcontext if is_first_batch else cached

        def lookup_state(
            state_table: Table, cases_df: DataFrame, spread_by: str
        ) -> DataFrame:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate the joins.
            state_df = (
                state_table.read().limit(0) if is_first_batch else state_table.read()
            )
            return semi_join_by_keys(state_df, cases_df, "ucid", spread_by=spread_by)

        with cached(batch_df.distinct()) as incoming_df:
            batch_files_df = incoming_df.filter("file_path IS NOT NULL").select(
                *files_df.columns
            )
            new_assignments_df = incoming_df.filter("file_path IS NULL").select(
                *assignments_df.columns
            )
            with (
                maybe_cached(
                    lookup_state(files_state, incoming_df, "file_path")
                ) as old_files_df,
                maybe_cached(
                    batch_files_df.join(old_files_df, "file_path", "left_anti")
                ) as new_files_df,
                maybe_cached(
                    lookup_state(assignments_state, batch_files_df, "mention_seq")
                ) as old_assignments_df,
            ):
                matches_df = join_on_case(
                    new_assignments_df.unionByName(old_assignments_df), new_files_df
                )
                if not is_first_batch:
                    matches_df = matches_df.union(
                        join_on_case(new_assignments_df, old_files_df)
                    )
                matches_table.append(matches_df, delivery=idempotency_key)
                files_state.append(new_files_df, delivery=idempotency_key)
            assignments_state.append(new_assignments_df, delivery=idempotency_key)

    return run_stream(
        combined_df, "append", write_batch, assignments_state, checkpoint, every
    )


def _index_valid_files(deliveries: DataFrame, required: str) -> DataFrame:
    """Return index rows for well-formed case files whose `required` column is not null."""
    is_valid = expr(f"NOT is_malformed AND {required} IS NOT NULL")
    return filter_without_pushdown(crawl.index_files(deliveries), is_valid)


def _deduplicate_deliveries(files_df: DataFrame) -> DataFrame:
    """Deduplicate by `file_path` across all batches of a stream running in update mode.

    Streaming `dropDuplicates` would shuffle every copy of a heavily duplicated file to one task,
    whereas an aggregate combines them map-side. `current_timestamp` is fixed per batch, even on
    replay, so a file is new if all its copies have the same timestamp.
    """
    batch_timestamp = current_timestamp()
    value_columns = files_df.drop("file_path").columns
    return (
        files_df.select(
            "file_path",
            struct(*value_columns).alias("file"),
            batch_timestamp.alias("batch"),
        )
        .groupBy("file_path")
        .agg(expr("first(file) AS file"), expr("min(batch) = max(batch) AS is_new"))
        .filter("is_new")
        .select("file_path", "file.*")
    )
