"""Court workload reports.

Cases are pre-aggregated by month or week before any window function runs, so window partition
sizes are bounded by the number of periods, not by the size of a court.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub, expr, lead, unix_date, zeroifnull

from docketry.operators.joins import lookup_join

CASELOAD_DATE = datetime.date(2018, 3, 31)


def compute_yearly_rollup(index: DataFrame, courts: DataFrame) -> DataFrame:
    """Roll up index rows by circuit, court and filing year; `level` gives each row's grain.

    `courts` must have `court` and `circuit` columns. Subtotals are computed from pre-aggregated
    yearly counts, so the index rows are not replicated for each grouping level.
    """
    yearly_counts = index.groupBy(
        "court", expr("bigint(year(filing_date)) AS filing_year")
    ).agg(
        expr("count(*) AS cases"),
        expr("count_if(is_closed) AS closed_cases"),
        expr("count_if(has_pro_se_party) AS pro_se_cases"),
        expr("sum(num_entries) AS entries"),
        expr("sum(num_parties) AS parties"),
    )
    sum_columns = ("cases", "closed_cases", "pro_se_cases", "entries")
    return (
        lookup_join(yearly_counts, courts.select("court", "circuit"), "court")
        .rollup("circuit", "court", "filing_year")
        .agg(
            expr(
                "decode(grouping_id(), 0, 'year', 1, 'court', 3, 'circuit', 'total') AS level"
            ),
            *(F.sum(name).alias(name) for name in sum_columns),
            expr("sum(parties) / sum(cases) AS mean_parties"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def compute_caseload_coverage(
    cases: DataFrame, courts: DataFrame, as_of: datetime.date = CASELOAD_DATE
) -> DataFrame:
    """Compute the archive's coverage of each court's published civil and criminal caseload.

    `courts` is the output of `build_court_dimension` and `as_of` is its caseload snapshot date. A
    case closed only by a flag has an unknown end date, so it is not counted as pending.
    """
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    indexed_counts = (
        cases.filter(
            f"filing_date <= {as_of_sql} AND (NOT is_closed OR terminating_date > {as_of_sql})"
        )
        .groupBy("court", "case_type")
        .agg(expr("count(*) AS indexed_pending"))
    )
    published_counts = courts.selectExpr(
        "court",
        "stack(2, 'cv', pending_cases_civil, 'cr', pending_cases_criminal)"
        " AS (case_type, published_pending)",
    )
    return (
        published_counts.join(indexed_counts, ["court", "case_type"], "left")
        .fillna(0, ["indexed_pending"])
        .selectExpr(
            "court",
            "case_type",
            "indexed_pending",
            "published_pending",
            "try_divide(indexed_pending, published_pending) AS coverage",
        )
    )


def compute_monthly_backlog(cases: DataFrame) -> DataFrame:
    """Count each court's `filed`, `ended` and `pending` cases per month, filling in gap months.

    Closed cases without a valid terminating date are excluded, as they would stay pending forever.
    """
    monthly_counts = (
        cases.filter("court IS NOT NULL AND filing_date IS NOT NULL")
        .filter("NOT is_closed OR duration_days IS NOT NULL")
        .selectExpr(
            "court",
            "stack(2, filing_date, true, terminating_date, false) AS (day, opens)",
        )
        .filter("day IS NOT NULL")
        .groupBy("court", expr("trunc(day, 'month') AS active_month"))
        .agg(expr("count_if(opens) AS filed"), expr("count_if(NOT opens) AS ended"))
    )
    court_window = Window.partitionBy("court").orderBy("active_month")
    gap_end = coalesce(
        date_sub(lead("active_month").over(court_window), 1), "active_month"
    )
    pending = F.sum(expr("filed - ended")).over(court_window)
    gap_months = "12 * (year(quiet_until) - year(active_month)) + month(quiet_until) - month(active_month)"
    return (
        monthly_counts.withColumns({"pending": pending, "quiet_until": gap_end})
        .selectExpr("*", f"explode(sequence(0, {gap_months})) AS later")
        .selectExpr(
            "court",
            "add_months(active_month, later) AS month_start",
            "if(later = 0, filed, 0) AS filed",
            "if(later = 0, ended, 0) AS ended",
            "pending",
        )
    )


def detect_weekly_surges(
    cases: DataFrame,
    min_filings: int = 3,
    surge_factor: int = 10,
    baseline_weeks: int = 52,
) -> DataFrame:
    """Detect weekly spikes in filings per court and suit code.

    A surge has at least `min_filings` and exceeds `surge_factor` times the `baseline`: the rolling
    mean of the preceding `baseline_weeks`, counting weeks without filings as 0.
    """
    weekly_counts = (
        cases.dropna(subset=["court", "nature_suit_code", "filing_date"])
        .groupBy(
            "court",
            "nature_suit_code",
            expr("trunc(filing_date, 'week') AS week_start"),
        )
        .agg(expr("count(*) AS filings"))
    )
    baseline_window = (
        Window.partitionBy("court", "nature_suit_code")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    return (
        weekly_counts.withColumn(
            "earlier", zeroifnull(F.sum("filings").over(baseline_window))
        )
        .filter(
            f"filings >= {min_filings} AND filings * {baseline_weeks} > earlier * {surge_factor}"
        )
        .selectExpr("* EXCEPT (earlier)", f"earlier / {baseline_weeks} AS baseline")
    )
