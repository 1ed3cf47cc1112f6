"""Streaming jobs over exported judge mentions. See `run_stream` for `checkpoint` and `every`."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from docketry.operators import judges
from docketry.operators.joins import semi_join_by_keys
from docketry.plans.projects import Project
from docketry.sources.scratch import cached
from docketry.sources.tables import IdempotencyKey, Table
from docketry.streaming.runner import (
    prepare_state_table,
    initialize_sink_table,
    run_stream,
)

# A batch's sequence numbers are covered by at most 2 ** _RANGE_BITS + 1 ranges.
_RANGE_BITS = 5


def start_project_mentions_stream(
    mentions_df: DataFrame,
    crosswalk_df: DataFrame,
    project: Project,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append new mentions of the project's cases to its `judges` table. The stream is stateless.

    Mentions already written by a build or refresh are skipped. After an append, `processed_judges`
    is stale until `Project.refresh` recomputes the affected cases.
    """
    cases_df = project.read("case_index")
    template_df = judges.with_biography_ids(mentions_df, crosswalk_df).select(
        *judges.STORED_MENTION_COLUMNS
    )
    initialize_sink_table(
        project.judges, template_df, checkpoint, made_from=project.case_index.version
    )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        existing_df = project.read("judges").filter(in_sequence_ranges(batch_df))
        cohort_df = judges.get_cohort_mentions(batch_df, cases_df, crosswalk_df)
        project.judges.append(
            cohort_df.join(existing_df, "mention_seq", "left_anti"),
            delivery=idempotency_key,
        )

    pruned_df = mentions_df.select(*judges.MENTION_COLUMNS)
    return run_stream(
        pruned_df, "append", write_batch, project.judges, checkpoint, every
    )


def in_sequence_ranges(batch_df: DataFrame) -> Column:
    """Build a predicate of a few narrow ranges that cover the batch's `mention_seq` values.

    This lets scans skip files outside the ranges. A late mention gets its own range, which avoids
    scanning all the history between it and the recent mentions.
    """
    min_expr = F.min("mention_seq")
    max_expr = F.max("mention_seq")
    min_seq, max_seq = batch_df.select(
        zeroifnull(min_expr), zeroifnull(max_expr)
    ).first()
    bucket = shiftright(
        "mention_seq", max(0, (max_seq - min_seq).bit_length() - _RANGE_BITS)
    )
    bounds = batch_df.groupBy(bucket).agg(min_expr, max_expr).collect()
    predicates = (
        col("mention_seq").between(lower, upper) for _, lower, upper in bounds
    )
    return functools.reduce(operator.or_, predicates, lit(False))


def start_case_judges_stream(
    mentions_df: DataFrame,
    crosswalk_df: DataFrame,
    cases_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the judge counts and assigned judge per case, regardless of mention arrival order.

    The streaming state holds the earliest mentions per case and judge, so a hot case's mentions
    are aggregated map-side. Each batch upserts its changed rows into a state table, then
    recomputes the affected cases from the stored rows of all their judges.
    """
    first_mentions_df = judges.get_first_mentions(mentions_df)
    key = ["ucid", "sjid"]

    def summarize_cases(df: DataFrame) -> DataFrame:
        aggregated_df = judges.case_judges(df).filter("num_judges > 0")
        return judges.with_biography_ids(aggregated_df, crosswalk_df).select(
            "ucid", *judges.DEFAULT_COUNT_COLUMNS, "judge_label", "sjid", "fjc_nid"
        )

    initialize_sink_table(cases_table, summarize_cases(first_mentions_df), checkpoint)
    state_table = prepare_state_table(
        first_mentions_df, checkpoint, "first_mentions", *key
    )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df) as changed_df:
            state_table.upsert(changed_df, key, delivery=idempotency_key)
            affected_df = semi_join_by_keys(
                state_table.read(), changed_df, "ucid", spread_by="sjid"
            )
            cases_table.upsert(
                summarize_cases(affected_df),
                ["ucid"],
                removed=changed_df,
                delivery=idempotency_key,
            )

    return run_stream(
        first_mentions_df, "update", write_batch, cases_table, checkpoint, every
    )
