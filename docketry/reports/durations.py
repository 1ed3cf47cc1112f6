"""Case duration reports. `cases` has one row per case, as returned by `get_current_cases`.

Durations and filing dates have day granularity, so cases are pre-aggregated by day. Later steps
then process a few thousand rows per group, regardless of how many cases the group has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, last, product

from docketry.operators.joins import skew_join
from docketry.sources.scratch import materialize


def compute_duration_percentiles(cases: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of `duration_days` by suit code and pro se status."""
    group_keys = ["nature_suit_code", "has_pro_se_party"]
    return (
        cases.groupBy(*group_keys, "duration_days")
        .agg(expr("count(*) AS n"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS cases"),
            expr("sum(if(duration_days IS NULL, 0, n)) AS timed_cases"),
            expr("sum(duration_days * n) AS days"),
            expr("percentile(duration_days, array(0.25, 0.5, 0.9), n) AS marks"),
        )
        .selectExpr(
            "* EXCEPT (days, marks)",
            "try_divide(days, timed_cases) AS mean_days",
            "marks[0] AS p25_days",
            "marks[1] AS median_days",
            "marks[2] AS p90_days",
        )
    )


def compute_survival_curve(cases: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of cases still pending at each closing age, by suit code.

    Open cases are censored at their age on the download date. Closed cases without a valid
    duration have neither an event time nor a censoring time and are excluded.
    """
    age_sql = (
        "if(is_closed, duration_days, datediff(date(download_timestamp), filing_date))"
    )
    age_asc_window = Window.partitionBy("nature_suit_code").orderBy("age_days")
    age_desc_window = Window.partitionBy("nature_suit_code").orderBy(desc("age_days"))
    return (
        cases.selectExpr("nature_suit_code", "is_closed", f"{age_sql} AS age_days")
        .filter("age_days >= 0")
        .groupBy("nature_suit_code", "age_days")
        .agg(expr("count(*) AS leaving"), expr("count_if(is_closed) AS ended"))
        .withColumn("at_risk", F.sum("leaving").over(age_desc_window))
        .filter("ended > 0")
        .withColumn(
            "survival", product(expr("1 - ended / at_risk")).over(age_asc_window)
        )
        .select("nature_suit_code", "age_days", "at_risk", "ended", "survival")
    )


def match_controls(cases: DataFrame, max_gap_days: int = 180) -> DataFrame:
    """Match each pro se case to the control with the nearest filing date in its court and suit code.

    Controls have no pro se party and are matched with replacement. Ties go to the smallest case id.
    """
    stratum_keys = ["court", "nature_suit_code"]
    day_keys = ["court", "nature_suit_code", "filing_date"]
    complete_cases = materialize(
        cases.select("ucid", *day_keys, "duration_days", "has_pro_se_party").dropna()
    )
    control_sql = "if(has_pro_se_party, null, struct(ucid, filing_date, duration_days))"
    daily_controls = complete_cases.groupBy(*day_keys).agg(
        expr(f"min({control_sql}) AS control")
    )

    last_control = last("control", ignorenulls=True)
    candidates = array(
        last_control.over(Window.partitionBy(*stratum_keys).orderBy("filing_date")),
        last_control.over(
            Window.partitionBy(*stratum_keys).orderBy(desc("filing_date"))
        ),
    )
    gap_sql = "abs(datediff(side.filing_date, filing_date))"
    in_range_sql = f"filter(sides, side -> {gap_sql} <= {max_gap_days})"
    nearest_controls = daily_controls.withColumn("sides", candidates).selectExpr(
        *day_keys,
        f"array_min(transform({in_range_sql}, side -> struct({gap_sql}, side))).side AS control",
    )
    pro_se_cases = complete_cases.filter("has_pro_se_party")
    return skew_join(
        pro_se_cases, nearest_controls, day_keys, "inner", spread_by="ucid"
    ).selectExpr(
        "ucid",
        *stratum_keys,
        "control.ucid AS control_ucid",
        "bigint(datediff(control.filing_date, filing_date)) AS filing_gap_days",
        "duration_days - control.duration_days AS duration_gap_days",
    )
