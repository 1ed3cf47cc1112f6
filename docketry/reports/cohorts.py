"""Cohort reports: composition, attrition, overlap, analysis tables and samples.

`index` has one row per document; `cases` has one row per case, as returned by `get_current_cases`.
"""

import itertools
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sha2,
    when,
)

from docketry.operators import judges
from docketry.operators.appointments import with_appointment
from docketry.operators.cohorts import SCOPE_SETTINGS, Scope, matching_cohort_names
from docketry.operators.rows import top_n_per_key
from docketry.sources.scratch import materialize

_ATTRITION_STEPS = ("all", *SCOPE_SETTINGS)


def suit_counts(index: DataFrame) -> DataFrame:
    """Return the row `count` for each non-null suit code."""
    return (
        index.filter("nature_suit_code IS NOT NULL").groupBy("nature_suit_code").count()
    )


def rank_suit_codes(index: DataFrame) -> DataFrame:
    """Add `suit_rank` to `suit_counts`, most frequent first; ties go to the lower code."""
    # The unpartitioned window sees only one row per code, regardless of the number of cases.
    rank = row_number().over(Window.orderBy(desc("count"), "nature_suit_code"))
    return suit_counts(index).withColumn("suit_rank", rank.cast("bigint"))


def get_top_suit_codes(index: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each court's most frequent suit codes, with their court and national shares."""
    counts = materialize(
        index.groupBy("court", "nature_suit_code").agg(expr("count(*) AS cases"))
    ).dropna()
    national_count = F.sum("cases").over(Window.partitionBy("nature_suit_code"))
    shares = counts.withColumn(
        "national_share", national_count / counts.agg(F.sum("cases")).scalar()
    ).withColumn("court_share", expr("cases / sum(cases) OVER (PARTITION BY court)"))
    order_by = [desc("cases"), "nature_suit_code"]
    return top_n_per_key(shares, ["court"], order_by, top_n, "suit_rank").select(
        "court",
        "suit_rank",
        "nature_suit_code",
        "cases",
        "court_share",
        "national_share",
    )


def compute_attrition(index: DataFrame, scopes: Mapping[str, Scope]) -> DataFrame:
    """Compute an attrition table: rows remaining and removed per cohort and scope filter.

    `removed_only_here` counts the rows that fail no other filter. A single scan counts the rows
    per combination of failed filters, and all metrics are derived from that small aggregate.
    """
    failure_masks = array(*map(_failed_filters_bitmask, scopes.values())).cast(
        "array<int>"
    )
    mask_counts = index.groupBy(failure_masks.alias("failures")).agg(
        expr("count(*) AS rows")
    )
    # A zero-count row keeps every cohort in the output even if the index is empty.
    placeholder_df = index.sparkSession.sql(
        f"SELECT array_repeat(0, {len(scopes)}), 0L"
    )
    cohort_names = lit(list(scopes)).cast("array<string>")
    cumulative_mask = "failed & (shiftleft(2, step_no) - 1)"
    return (
        mask_counts.union(placeholder_df)
        .select(
            "rows",
            explode(map_from_arrays(cohort_names, "failures")).alias("name", "failed"),
        )
        .select("*", posexplode(lit(list(_ATTRITION_STEPS))).alias("step_no", "step"))
        .groupBy(expr("name AS cohort_name"), "step_no", "step")
        .agg(
            expr(f"sum(if({cumulative_mask} = 0, rows, 0)) AS remaining"),
            expr(
                f"sum(if({cumulative_mask} = shiftleft(1, step_no), rows, 0)) AS removed"
            ),
            expr(
                "sum(if(failed = shiftleft(1, step_no), rows, 0)) AS removed_only_here"
            ),
        )
        .withColumn("step_no", expr("bigint(step_no)"))
    )


def compute_cohort_overlap(index: DataFrame, scopes: Mapping[str, Scope]) -> DataFrame:
    """Compute shared and exclusive case counts and Jaccard similarity for each pair of cohorts.

    Cases are pre-aggregated by the set of cohorts they belong to, so pairs are generated per
    distinct set rather than per case.
    """
    membership_counts = (
        index.filter("ucid IS NOT NULL")
        .groupBy("ucid")
        .agg(collect_set(matching_cohort_names(scopes)).alias("passed"))
        .groupBy(expr("sort_array(array_distinct(flatten(passed))) AS cohorts"))
        .agg(expr("count(*) AS cases"))
    )
    # A cohort's overlap with itself is its size.
    overlap_counts = materialize(
        membership_counts.selectExpr("*", "explode(cohorts) AS cohort_a")
        .selectExpr("cases", "cohort_a", "explode(cohorts) AS cohort_b")
        .groupBy("cohort_a", "cohort_b")
        .agg(expr("sum(cases) AS in_both"))
    )
    cohort_sizes = overlap_counts.filter("cohort_a = cohort_b").drop("cohort_b")
    pairs = list(itertools.combinations(sorted(scopes), 2))
    pairs_table = pa.table(
        [pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)],
        names=["cohort_a", "cohort_b"],
    )
    return (
        index.sparkSession.createDataFrame(pairs_table)
        .join(overlap_counts, ["cohort_a", "cohort_b"], "left")
        .join(cohort_sizes.toDF("cohort_a", "size_a"), "cohort_a", "left")
        .join(cohort_sizes.toDF("cohort_b", "size_b"), "cohort_b", "left")
        .fillna(0)
        .selectExpr(
            "cohort_a",
            "cohort_b",
            "in_both",
            "size_a - in_both AS only_a",
            "size_b - in_both AS only_b",
            "try_divide(in_both, size_a + size_b - in_both) AS jaccard",
        )
    )


def build_analysis_table(
    cases: DataFrame, mentions: DataFrame, crosswalk: DataFrame, bios: DataFrame
) -> DataFrame:
    """Enrich each case with its judge counts, assigned judge and that judge's appointment.

    Unlike a project's `processed_judges`, this retains cases with no counted judges.
    """
    case_judges = judges.case_judges(judges.get_first_mentions(mentions))
    joined_df = cases.join(case_judges, "ucid", "left").fillna(
        0, judges.DEFAULT_COUNT_COLUMNS
    )
    return with_appointment(
        judges.with_biography_ids(joined_df, crosswalk), bios, "last_entry_date"
    )


def sample_uncoded_cases(
    cases: DataFrame, codings: DataFrame, cases_per_court: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample of uncoded cases, stratified by court, with sampling weights.

    Cases are ordered by a seeded hash of their id, so the sample is deterministic for a given
    seed regardless of input partitioning or task retries.
    """
    coded_ids = codings.filter("settled IS NOT NULL").select("ucid").distinct()
    uncoded_df = materialize(
        cases.select("ucid", "court").join(coded_ids, "ucid", "left_anti")
    )
    seeded_hash = sha2(concat(lit(f"{seed}:"), "ucid"), 256)
    sample_df = top_n_per_key(
        uncoded_df, ["court"], [seeded_hash, "ucid"], cases_per_court, "draw_no"
    )
    stratum_sizes = uncoded_df.groupBy(expr("court AS stratum")).agg(
        expr("count(*) AS stratum_size")
    )
    return sample_df.join(stratum_sizes, expr("court <=> stratum")).selectExpr(
        "court",
        "draw_no",
        "ucid",
        "stratum_size",
        f"stratum_size / least(stratum_size, {cases_per_court}) AS weight",
    )


def _failed_filters_bitmask(scope: Scope) -> Column:
    """Return a bitmask of the scope filters a row fails; bit n corresponds to attrition step n."""
    bits = (
        when(predicate, 0).otherwise(1 << _ATTRITION_STEPS.index(name))
        for name, predicate in scope.checks().items()
    )
    return sum(bits, lit(0))
