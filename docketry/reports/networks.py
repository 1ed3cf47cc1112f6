"""Graph reports on linked cases and judge co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docketry.operators.graphs import (
    resolve_chain_roots,
    connected_components,
    page_rank,
)
from docketry.operators.joins import skew_join
from docketry.operators.judges import is_resolved
from docketry.sources.scratch import materialize

# The self-join is quadratic in judges per case, so skew slices are much smaller than the default.
_JUDGES_PER_SLICE = 64


def find_case_families(documents: DataFrame) -> DataFrame:
    """Assign each case to a family: its connected component over lead and related-case links.

    Links from older downloads and links through ids without a document are included. `family_id`
    is the smallest id in the family that has a document.
    """
    cases = documents.filter("ucid IS NOT NULL")
    linked_ids_sql = "array_append(coalesce(related_cases, array()), lead_case_id)"
    components = connected_components(
        cases.selectExpr("ucid AS source", f"explode({linked_ids_sql}) AS target")
    )
    documented_ids = cases.selectExpr("ucid AS node", "ucid").distinct()
    members = materialize(
        documented_ids.join(components, "node", "full").selectExpr("ucid", "component")
    )
    families = (
        members.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            expr("min(ucid) AS family_id"),
            expr("count(ucid) AS family_size"),
            expr("count_if(ucid IS NULL) AS undocumented_ids"),
        )
    )
    return skew_join(
        members.filter("ucid IS NOT NULL"),
        families,
        ["component"],
        "left",
        spread_by="ucid",
    ).selectExpr(
        "ucid",
        "coalesce(family_id, ucid) AS family_id",
        "coalesce(family_size, 1) AS family_size",
        "coalesce(undocumented_ids, 0) AS undocumented_ids",
    )


def resolve_root_lead_cases(cases: DataFrame) -> DataFrame:
    """Resolve the root of each case's `lead_case_id` chain. `cases` has one row per case.

    `status` is `own` if the case has no lead, `resolved` if the root is in `cases`, `undocumented`
    if it is not, and `cycle` if the chain runs into a cycle.
    """
    lead_edges = materialize(
        cases.selectExpr("ucid AS source", "nullif(lead_case_id, ucid) AS target")
    )
    documented_ids = lead_edges.selectExpr("source AS root", "true AS is_documented")
    roots = resolve_chain_roots(lead_edges.filter("target IS NOT NULL"))
    status_sql = (
        "CASE WHEN root IS NULL THEN 'cycle' WHEN is_documented THEN 'resolved'"
    )
    cases_with_lead = skew_join(
        roots, documented_ids, ["root"], "left", spread_by="source"
    ).selectExpr(
        "source AS ucid",
        "root AS root_ucid",
        "hops",
        f"{status_sql} ELSE 'undocumented' END AS status",
    )
    return cases_with_lead.union(
        lead_edges.filter("target IS NULL").selectExpr(
            "source", "source", "0L", "'own'"
        )
    )


def compute_judge_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Compute the shared case count and Jaccard similarity for each pair of judges who share a case."""
    case_judges = _get_case_judge_pairs(mentions)
    caseloads = case_judges.groupBy("sjid").count()
    return (
        _count_shared_cases(case_judges)
        .join(caseloads.toDF("sjid_a", "cases_a"), "sjid_a")
        .join(caseloads.toDF("sjid_b", "cases_b"), "sjid_b")
        .selectExpr(
            "sjid_a",
            "sjid_b",
            "shared_cases",
            "cases_a",
            "cases_b",
            "shared_cases / (cases_a + cases_b - shared_cases) AS jaccard",
        )
    )


def compute_judge_pagerank(mentions: DataFrame) -> DataFrame:
    """Compute PageRank for judges who share a case, using shared case counts as edge weights."""
    ranks = page_rank(
        _count_shared_cases(_get_case_judge_pairs(mentions)).toDF(
            "source", "target", "weight"
        )
    )
    return ranks.selectExpr("node AS sjid", "degree AS colleagues", "strength", "score")


def _get_case_judge_pairs(mentions: DataFrame) -> DataFrame:
    """Return the distinct (case, judge) pairs from resolved mentions."""
    return materialize(
        mentions.filter(is_resolved()).select("ucid", "sjid").dropna().distinct()
    )


def _count_shared_cases(case_judges: DataFrame) -> DataFrame:
    """Count the cases shared by each pair of judges.

    The self-join uses deduplicated judges rather than raw mentions, so every pair corresponds to
    an output row. A case with hundreds of judges is split across tasks, which partially aggregate
    their pairs before the shuffle.
    """
    judge_pairs = skew_join(
        case_judges.toDF("ucid", "sjid_a"),
        case_judges.toDF("ucid", "sjid_b"),
        ["ucid"],
        "inner",
        spread_by="sjid_a",
        slice_rows=_JUDGES_PER_SLICE,
    )
    ordered_pairs = judge_pairs.filter("sjid_a < sjid_b")
    return ordered_pairs.groupBy("sjid_a", "sjid_b").agg(
        expr("count(*) AS shared_cases")
    )
