"""Estimate the effects of judges and suit codes on case duration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docketry.operators.judges import with_assigned_judge
from docketry.operators.least_squares import solve_pairwise
from docketry.sources.scratch import materialize


def estimate_duration_effects(
    cases: DataFrame, mentions: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Estimate the `duration_factor` of each judge and each suit code, controlling for the other.

    Fits a ridge regression of centred ln(1 + days) on both; a factor above 1 means longer cases.
    Cases with the same judge and code are aggregated into one weighted equation, which gives the
    same solution. Each effect gets one extra equation, with target 0 and weight `penalty`.
    """
    complete_cases = cases.dropna(subset=["duration_days", "nature_suit_code"])
    judge_suit_totals = materialize(
        with_assigned_judge(complete_cases, mentions)
        .groupBy(
            expr("'judge ' || sjid AS left"),
            expr("'suit ' || nature_suit_code AS right"),
        )
        .agg(expr("count(*) AS cases"), expr("sum(log1p(duration_days)) AS total"))
    )
    effects = materialize(
        judge_suit_totals.selectExpr("explode(array(left, right)) AS unknown", "cases")
        .groupBy("unknown")
        .agg(expr("sum(cases) AS cases"))
    )
    (mean,) = judge_suit_totals.selectExpr(
        "coalesce(sum(total) / sum(cases), 0)"
    ).first()
    observations = judge_suit_totals.selectExpr(
        "left",
        "right",
        "1 AS factor",
        f"total / cases - {mean!r}D AS target",
        "cases AS weight",
    )
    priors = effects.selectExpr("unknown", "null", "null", "0D", f"{float(penalty)!r}D")
    return effects.join(
        solve_pairwise(observations.union(priors)), "unknown"
    ).selectExpr(
        "split(unknown, ' ', 2)[0] AS effect_kind",
        "split(unknown, ' ', 2)[1] AS effect_key",
        "cases",
        "exp(value) AS duration_factor",
    )
