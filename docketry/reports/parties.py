"""Reports on parties and their lawyers.

Names are heavily skewed: a few occur in a large share of all cases. Appearances are therefore
always aggregated map-side before any shuffle by name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    col,
    datediff,
    expr,
    flatten,
    lag,
    lit,
    size,
    struct,
    transform,
)

from docketry.functions.cases import is_pro_se
from docketry.functions.text import normalize_name
from docketry.operators.case_index import with_case_features, get_current_cases
from docketry.operators.cohorts import Scope
from docketry.operators.joins import lookup_join, skew_join
from docketry.operators.judges import with_assigned_judge
from docketry.operators.similarity import find_similar_names
from docketry.sources.scratch import materialize

SIDES = ("plaintiff", "defendant")

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_SKETCHES_PER_MERGE = 1_000


def summarize_representation(documents: DataFrame, scope: Scope) -> DataFrame:
    """Count self-represented, unrepresented and represented parties by suit code and side."""

    def count_parties(side: str) -> Column:
        parties = expr(f"filter(parties, party -> party.party_type = '{side}')")
        return struct(
            lit(side).alias("party_type"),
            size(parties).alias("listed"),
            size(F.filter(parties, is_pro_se)).alias("pro_se"),
            size(F.filter(parties, lambda party: size(party["counsel"]) > 0)).alias(
                "advised"
            ),
        )

    cases = get_current_cases(
        with_case_features(documents), scope, sides=array(*map(count_parties, SIDES))
    )
    return (
        cases.selectExpr("nature_suit_code", "inline(sides)")
        .filter("listed > 0")
        .groupBy("nature_suit_code", "party_type")
        .agg(
            expr("sum(pro_se) AS pro_se_parties"),
            expr("sum(listed - advised) AS no_counsel_parties"),
            expr("sum(advised - pro_se) AS represented_parties"),
            expr("count(*) AS cases"),
            expr("count_if(pro_se > 0) AS pro_se_cases"),
        )
        .selectExpr("*", "pro_se_cases / cases AS pro_se_rate")
    )


def find_frequent_litigants(documents: DataFrame, min_cases: int = 3) -> DataFrame:
    """Return normalised party names that appear in at least `min_cases` cases.

    Each row includes case counts per side, the number of courts and the filing date range.
    """
    normalized_parties = transform(
        "parties",
        lambda party: struct(
            normalize_name(party["name"]).alias("litigant"),
            party["party_type"].alias("side"),
        ),
    )
    case_litigants = (
        get_current_cases(with_case_features(documents), named=normalized_parties)
        .selectExpr("ucid", "court", "filing_date", "inline(named)")
        .filter("litigant != ''")
        .groupBy("ucid", "court", "filing_date", "litigant")
        .agg(*(expr(f"any(side = '{side}') AS is_{side}") for side in SIDES))
    )
    return (
        case_litigants.groupBy("litigant")
        .agg(
            expr("count(*) AS cases"),
            *(expr(f"count_if(is_{side}) AS {side}_cases") for side in SIDES),
            expr("count(DISTINCT court) AS num_courts"),
            expr("min(filing_date) AS first_filed"),
            expr("max(filing_date) AS last_filed"),
        )
        .filter(f"cases >= {min_cases}")
    )


def compute_lawyer_experience(documents: DataFrame, mentions: DataFrame) -> DataFrame:
    """For each lawyer in each case, count their prior cases overall and before the same judge.

    Cases are pre-aggregated by filing date before the running sum, so even the busiest lawyer's
    window partition has at most one row per day.
    """

    def get_counsel_names(party: Column) -> Column:
        names = transform(
            party["counsel"], lambda lawyer: normalize_name(lawyer["name"])
        )
        return array_except(names, array(normalize_name(party["name"]), lit("")))

    lawyers = array_distinct(
        flatten(array_compact(transform("parties", get_counsel_names)))
    )
    cases = get_current_cases(
        with_case_features(documents), lawyers=array_compact(lawyers)
    )
    appearances = materialize(
        with_assigned_judge(
            cases.filter("filing_date IS NOT NULL"), mentions, "left"
        ).selectExpr("ucid", "explode(lawyers) AS lawyer", "sjid", "filing_date")
    )

    def compute_history(*keys: str) -> DataFrame:
        day_window = Window.partitionBy(*keys).orderBy("filing_date")
        daily_counts = (
            appearances.dropna(subset=keys).groupBy(*keys, "filing_date").count()
        )
        return daily_counts.select(
            *keys,
            "filing_date",
            (F.sum("count").over(day_window) - col("count")).alias("prior"),
            datediff("filing_date", lag("filing_date").over(day_window)).alias(
                "days_since"
            ),
        )

    overall_history = compute_history("lawyer").selectExpr(
        "lawyer", "filing_date", "prior AS prior_cases"
    )
    experience = skew_join(
        appearances,
        overall_history,
        ["lawyer", "filing_date"],
        "left",
        spread_by="ucid",
    )
    experience = skew_join(
        experience,
        compute_history("lawyer", "sjid"),
        ["lawyer", "sjid", "filing_date"],
        "left",
        spread_by="ucid",
    )
    return experience.selectExpr(
        "ucid",
        "lawyer",
        "sjid",
        "prior_cases",
        "prior AS prior_with_judge",
        "bigint(days_since) AS days_since_judge",
    )


def estimate_distinct_names(documents: DataFrame, courts: DataFrame) -> DataFrame:
    """Estimate the number of distinct party names per court, per circuit and overall.

    `courts` has `court` and `circuit` columns. One HyperLogLog sketch is built per court and
    merged for the rollup levels, so names are read once and never shuffled.
    """
    court_sketches = (
        documents.selectExpr("court", "explode(array_compact(parties.name)) AS name")
        .groupBy("court")
        .agg(
            expr("count(*) AS appearances"),
            # Hash the name first, because the sketch would otherwise skip empty strings.
            expr(f"hll_sketch_agg(xxhash64(name), {_HLL_LG_CONFIG_K}) AS sketch"),
        )
    )
    return (
        lookup_join(court_sketches, courts.select("court", "circuit"), "court")
        .rollup("circuit", "court")
        .agg(
            expr("decode(grouping_id(), 0, 'court', 1, 'circuit', 'total') AS level"),
            expr("sum(appearances) AS appearances"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_names"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def estimate_frequent_counsel(documents: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return counsel names that account for at least 1/`one_in` of appearances, with estimated counts.

    Each task keeps one fixed-size frequent-items sketch, so the long tail of rare names is never
    shuffled. The count error is less than a quarter of the threshold, so a cutoff at three quarters
    of the threshold includes every frequent name and no name below half of it.
    """
    max_items_tracked = 12 * one_in
    names = documents.selectExpr("explode(parties.counsel) AS counsel").selectExpr(
        "explode(array_compact(counsel.name)) AS name"
    )
    # Merge sketches in two stages so that no single task receives every partition's sketch.
    partial_sketches = names.groupBy(
        expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    ).agg(
        expr("count(*) AS appearances"),
        expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * one_in})"
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(expr("sum(appearances) AS total_appearances"), expr(f"{top_k_sql} AS top"))
        .selectExpr("inline(top) AS (counsel_name, appearances)", "total_appearances")
        .filter(f"4 * {one_in} * appearances >= 3 * total_appearances")
    )


def find_similar_defendant_names(documents: DataFrame) -> DataFrame:
    """Return all pairs of normalised defendant names matched by `find_similar_names`, with counts."""
    defendant_names_sql = (
        "filter(parties, party -> party.party_type = 'defendant').name"
    )
    name_counts = materialize(
        documents.selectExpr(f"explode({defendant_names_sql}) AS name")
        .groupBy(normalize_name("name").alias("name"))
        .agg(expr("count(*) AS appearances"))
    )
    return find_similar_names(name_counts).selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "distance",
        "a.appearances AS appearances_a",
        "b.appearances AS appearances_b",
    )
