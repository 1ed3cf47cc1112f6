"""Reports on docket entry dates.

Each docket is stored as an array in a single row, so per-docket statistics use array functions
and need neither a shuffle nor a read of the docket text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_distinct, expr, sort_array

from docketry.functions.dates import lenient_date, lenient_dates
from docketry.operators.rows import repartition_if_small, filter_without_pushdown

BURST_GAP_DAYS = 30


def find_out_of_order_dockets(documents: DataFrame) -> DataFrame:
    """Return documents whose first or last entry is not the earliest or latest parseable date.

    The case index and the appointment cutoff select these entries by position, so for these
    documents they do not reflect the docket's actual date range.
    """
    dockets = (
        repartition_if_small(documents)
        .select("file_path", "ucid", lenient_dates("docket.date_filed").alias("dates"))
        .selectExpr("*", "array_compact(dates) AS readable")
        .selectExpr(
            "*",
            "try_element_at(dates, 1) AS first_entry_date",
            "try_element_at(dates, -1) AS last_entry_date",
            "array_min(readable) AS earliest_date",
            "array_max(readable) AS latest_date",
        )
    )
    in_order = "first_entry_date <=> earliest_date AND last_entry_date <=> latest_date"
    return filter_without_pushdown(dockets, expr(f"NOT ({in_order})")).selectExpr(
        "* EXCEPT (dates, readable)",
        "bigint(size(dates) - size(readable)) AS unreadable_entries",
        f"bigint(size(filter({_day_gaps_sql('readable')}, gap -> gap < 0))) AS backward_steps",
    )


def compute_docket_activity(
    documents: DataFrame, burst_gap_days: int = BURST_GAP_DAYS
) -> DataFrame:
    """Compute each docket's active days, longest inactivity gap and number of activity bursts.

    A new burst begins after a gap of more than `burst_gap_days`.
    """
    entry_dates = lenient_dates("array_distinct(docket.date_filed)")
    active_days = sort_array(array_distinct(array_compact(entry_dates)))
    dockets = repartition_if_small(documents).withColumn("days", active_days)
    active_dockets = filter_without_pushdown(dockets, expr("size(days) > 0"))
    return active_dockets.selectExpr(
        "*", f"{_day_gaps_sql('days')} AS gaps"
    ).selectExpr(
        "file_path",
        "ucid",
        "bigint(size(days)) AS active_days",
        "bigint(datediff(array_max(days), array_min(days))) AS span_days",
        "bigint(array_max(gaps)) AS longest_gap_days",
        "get(days, int(array_position(gaps, array_max(gaps))) - 1) AS longest_gap_start",
        f"bigint(1 + size(filter(gaps, gap -> gap > {burst_gap_days}))) AS bursts",
    )


def estimate_entry_age_quantiles(
    documents: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of the days from filing to each docket entry, per court and case type.

    Each task builds a small mergeable sketch per group, so individual entries are never shuffled.
    """
    parsed_dates = repartition_if_small(documents).select(
        "court",
        "case_type",
        lenient_date("filing_date").alias("filed"),
        lenient_dates("docket.date_filed").alias("entered"),
    )
    quantiles_sql = (
        f"percentile_approx(age, array(0.5, 0.9, 0.99), {int(1 / rank_error)})"
    )
    return (
        parsed_dates.selectExpr(
            "court", "case_type", "filed", "explode(array_compact(entered)) AS day"
        )
        .selectExpr("court", "case_type", "bigint(datediff(day, filed)) AS age")
        .groupBy("court", "case_type")
        .agg(expr("count(age) AS entries"), expr(f"{quantiles_sql} AS marks"))
        .filter("entries > 0")
        .selectExpr(
            "* EXCEPT (marks)",
            "marks[0] AS p50_days",
            "marks[1] AS p90_days",
            "marks[2] AS p99_days",
        )
    )


def _day_gaps_sql(dates_col: str) -> str:
    """Build SQL for the days from each date in a non-empty array to the next (null for the last)."""
    return f"zip_with({dates_col}, slice({dates_col}, 2, size({dates_col})), (day, next) -> datediff(next, day))"
