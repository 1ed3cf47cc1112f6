"""Settlement rates computed from hand-coded cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from docketry.operators.joins import skew_join
from docketry.operators.judges import with_assigned_judge
from docketry.sources.scratch import materialize


def compute_majority_labels(codings: DataFrame) -> DataFrame:
    """Compute `coded_settled` per case by majority vote of its distinct codings; null on a tie."""
    net_votes_sql = "sum(if(settled, 1, -1))"
    return (
        codings.dropna(subset=["ucid", "settled"])
        .distinct()
        .groupBy("ucid")
        .agg(
            expr(f"if({net_votes_sql} = 0, null, {net_votes_sql} > 0) AS coded_settled")
        )
    )


def compute_settlement_rates(
    cases: DataFrame, codings: DataFrame, mentions: DataFrame, z: float = 1.96
) -> DataFrame:
    """Compute the settlement rate of coded cases, overall and per suit code, court and judge.

    `rate_low` and `rate_high` are the bounds of the Wilson score interval. `expected_rate` is the
    group's rate if each coded case settled at the overall rate for its suit code, so a gap between
    the two rates is not explained by case mix. All rates are null for groups with no coded cases.
    """
    counts_df = materialize(
        with_assigned_judge(cases, mentions, "left")
        .join(compute_majority_labels(codings), "ucid", "left")
        # Wrap the code in a struct to make the join key null-safe.
        .groupBy(
            expr("struct(string(nature_suit_code) AS code) AS suit"), "court", "sjid"
        )
        .agg(
            expr("count(*) AS cases"),
            expr("count(coded_settled) AS coded"),
            expr("count_if(coded_settled) AS settled"),
        )
    )
    suit_rates_df = counts_df.groupBy("suit").agg(
        expr("try_divide(sum(settled), sum(coded)) AS suit_rate")
    )
    levels_sql = (
        "stack(4, 'total', null, 'suit', suit.code, 'court', court, 'judge', sjid)"
    )
    centre = f"settled + {z * z / 2!r}D"
    denominator = f"coded + {z * z!r}D"
    margin = f"{z!r}D * sqrt(try_divide(settled, coded) * (coded - settled) + {z * z / 4!r}D)"
    return (
        skew_join(counts_df, suit_rates_df, ["suit"], "inner", spread_by="sjid")
        .selectExpr(
            f"{levels_sql} AS (level, group_key)",
            "cases",
            "coded",
            "settled",
            "suit_rate",
        )
        .groupBy("level", "group_key")
        .agg(
            *(F.sum(name).alias(name) for name in ("cases", "coded", "settled")),
            expr("sum(coded * suit_rate) AS expected"),
        )
        .selectExpr(
            "level",
            "group_key",
            "cases",
            "coded AS coded_cases",
            "settled AS settled_cases",
            "try_divide(settled, coded) AS settlement_rate",
            f"if(settled = 0 AND coded > 0, 0, ({centre} - {margin}) / ({denominator})) AS rate_low",
            f"if(settled = coded AND coded > 0, 1, ({centre} + {margin}) / ({denominator})) AS rate_high",
            "try_divide(expected, coded) AS expected_rate",
        )
    )
