"""Judge and caseload reports. `cases` has one row per case, as returned by `get_current_cases`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, unix_date, when, zeroifnull

from docketry.functions.dates import lenient_dates
from docketry.operators import judges
from docketry.operators.appointments import is_appointment_eligible, with_appointment
from docketry.operators.case_index import with_case_features, get_current_cases
from docketry.operators.joins import lookup_join, skew_join
from docketry.operators.rows import share_within
from docketry.operators.runs import collapse_runs
from docketry.sources.scratch import materialize

_ENTRIES_PER_BLOCK = 1_024


def compute_appointment_coverage(
    cases: DataFrame, mentions: DataFrame, crosswalk: DataFrame, bios: DataFrame
) -> DataFrame:
    """Count each court's cases by appointment lookup outcome: `found` or the reason for no match."""
    assigned_judges = judges.with_biography_ids(
        judges.get_assigned_judges(mentions), crosswalk
    )
    outcome = (
        when(isnull("mention_seq"), "no_assigned_judge")
        .when(~is_appointment_eligible(), "other_label")
        .when(isnull("fjc_nid"), "no_fjc_id")
        .when(~col("has_biography"), "no_biography")
        .when(isnull("last_entry_date"), "no_cutoff")
        .when(isnull("fjc_position_used"), "no_slot")
        .otherwise("found")
    )
    return (
        with_appointment(
            cases.join(assigned_judges, "ucid", "left"), bios, "last_entry_date"
        )
        .groupBy("court", outcome.alias("outcome"))
        .agg(expr("count(*) AS cases"))
        .withColumn("share", share_within("cases", "court"))
    )


def compute_yearly_caseloads(
    cases: DataFrame, mentions: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute case counts by category and the exact median duration per judge and filing year."""
    count_conditions = {
        "cases": "true",
        "civil_cases": "case_type = 'cv'",
        "closed_cases": "is_closed",
        "pro_se_cases": "has_pro_se_party",
    }
    # Pre-aggregate by duration so the median's input stays small even for the busiest judge.
    caseloads = (
        judges.with_assigned_judge(cases.filter("filing_date IS NOT NULL"), mentions)
        .groupBy(
            "sjid", expr("bigint(year(filing_date)) AS filing_year"), "duration_days"
        )
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("sjid", "filing_year")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            expr("percentile(duration_days, 0.5, cases) AS median_days"),
        )
    )
    return lookup_join(
        caseloads, crosswalk.select("sjid", "judge_name"), "sjid"
    ).select("sjid", "filing_year", "judge_name", *count_conditions, "median_days")


def summarize_outcomes_by_background(analysis_table: DataFrame) -> DataFrame:
    """Aggregate cases by the judge's appointing party and gender, with subtotals and a grand total.

    `analysis_table` is a cohort's output from `build_analysis_table`. Cases whose judge has no
    appointment are excluded.
    """
    return (
        analysis_table.filter("fjc_position_used IS NOT NULL")
        .cube("fjc_party_of_appointing_pres", "fjc_gender")
        .agg(
            expr(
                "decode(grouping_id(), 0, 'both', 1, 'party', 2, 'gender', 'total') AS level"
            ),
            expr("count(*) AS cases"),
            expr("count(DISTINCT fjc_nid) AS judges"),
            expr("avg(int(has_pro_se_party)) AS pro_se_rate"),
            expr("avg(num_entries) AS mean_entries"),
            expr("avg(duration_days) AS mean_days"),
            expr("stddev_samp(duration_days) AS stddev_days"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def summarize_magistrate_use(cases: DataFrame, mentions: DataFrame) -> DataFrame:
    """Summarize cases by court and magistrate involvement: `assigned`, `assisting`, `none` or `unknown`."""
    involvement_sql = """CASE
        WHEN judge_label = 'Magistrate Judge' THEN 'assigned'
        WHEN judge_count_magistrate_judge > 0 THEN 'assisting'
        WHEN num_judges > 0 THEN 'none'
        ELSE 'unknown'
    END AS involvement"""
    return (
        cases.join(
            judges.case_judges(judges.get_first_mentions(mentions)), "ucid", "left"
        )
        .groupBy("court", expr(involvement_sql))
        .agg(expr("count(*) AS cases"), expr("avg(duration_days) AS mean_days"))
        .withColumn("share", share_within("cases", "court"))
        .select("court", "involvement", "cases", "share", "mean_days")
    )


def compute_assignment_chi_square(cases: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square of judges by suit codes for courts with at least two of each.

    The contingency table is sparse. Each empty cell contributes its expected count, and these sum
    to the court's total minus the expected counts of the non-empty cells.
    """
    observed_counts = (
        judges.with_assigned_judge(
            cases.dropna(subset=["court", "nature_suit_code"]), mentions
        )
        .groupBy("court", "sjid", "nature_suit_code")
        .agg(expr("count(*) AS observed"))
    )
    counts_with_marginals = observed_counts.selectExpr(
        "*", "double(sum(observed) OVER (PARTITION BY court)) AS total"
    ).selectExpr(
        "*",
        "double(sum(observed) OVER (PARTITION BY court, sjid))"
        " * sum(observed) OVER (PARTITION BY court, nature_suit_code) AS margins",
    )
    nonempty_cells_sql = "sum(power(observed - margins / total, 2) / (margins / total))"
    empty_cells_sql = "(max(total * total) - sum(margins)) / max(total)"
    return (
        counts_with_marginals.groupBy("court")
        .agg(
            expr("sum(observed) AS cases"),
            expr("count(DISTINCT sjid) AS judges"),
            expr("count(DISTINCT nature_suit_code) AS codes"),
            expr(f"{nonempty_cells_sql} + {empty_cells_sql} AS chi_square"),
        )
        .filter("judges > 1 AND codes > 1")
        .selectExpr("*", "(judges - 1) * (codes - 1) AS degrees_of_freedom")
    )


def compute_district_judge_spells(mentions: DataFrame) -> DataFrame:
    """Split each docket into spells: runs of successive entries that name the same district judge.

    An entry that names several judges is attributed to the one mentioned first.
    """
    entries = (
        mentions.dropna(subset=["ucid", "sjid", "docket_index"])
        .filter("docket_source = 'line_entry'")
        .filter(judges.normalized_judge_label() == "District Judge")
        .groupBy("ucid", expr("bigint(docket_index) AS entry"))
        .agg(expr("min_by(sjid, mention_seq) AS sjid"))
    )
    block_id = expr(f"entry DIV {_ENTRIES_PER_BLOCK}")
    return collapse_runs(entries, "ucid", "entry", block_id, ["sjid"]).selectExpr(
        "ucid",
        "run_no AS spell_no",
        "sjid",
        "first AS first_index",
        "last AS last_index",
        "length AS entries",
    )


def compute_caseload_at_filing(
    cases: DataFrame, mentions: DataFrame, recent_days: int = 90
) -> DataFrame:
    """Compute the assigned judge's `pending_cases` and `recent_filings` as of each case's filing date.

    A running sum of daily deltas per judge avoids a self-join. Each case increments its judge's
    caseload the day after it is filed and decrements it on the day it is terminated.
    """
    valid_cases = cases.filter(
        "filing_date IS NOT NULL AND (NOT is_closed OR duration_days IS NOT NULL)"
    )
    assigned_cases = materialize(
        judges.with_assigned_judge(valid_cases, mentions).select(
            "ucid", "sjid", "filing_date", "terminating_date"
        )
    )
    # A case terminated on its filing date is never pending.
    pending_flag_sql = "int(terminating_date IS DISTINCT FROM filing_date)"
    deltas_sql = f"stack(2, filing_date, 1, {pending_flag_sql}, 0, terminating_date, 0, 0, {pending_flag_sql})"
    daily_deltas = (
        assigned_cases.selectExpr(
            "sjid", f"{deltas_sql} AS (day, filed, opened, ended)"
        )
        .filter("day IS NOT NULL")
        .groupBy("sjid", "day")
        .agg(*(F.sum(name).alias(name) for name in ("filed", "opened", "ended")))
    )
    day_window = Window.partitionBy("sjid").orderBy(unix_date("day"))
    recent_filings = F.sum("filed").over(day_window.rangeBetween(-recent_days, -1))
    daily_caseloads = daily_deltas.select(
        "sjid",
        "filed",
        expr("day AS filing_date"),
        (F.sum(expr("opened - ended")).over(day_window) - col("opened")).alias(
            "pending_cases"
        ),
        zeroifnull(recent_filings).alias("recent_filings"),
    ).filter("filed > 0")
    return skew_join(
        assigned_cases,
        daily_caseloads,
        ["sjid", "filing_date"],
        "inner",
        spread_by="ucid",
    ).select("ucid", "sjid", "filing_date", "pending_cases", "recent_filings")


def join_mention_appointments(
    documents: DataFrame, mentions: DataFrame, crosswalk: DataFrame, bios: DataFrame
) -> DataFrame:
    """Join each docket mention of a district judge to its entry date and the appointment as of then.

    Only an array of entry dates is shuffled per case, and each mention looks up its date by index.
    """
    dockets = get_current_cases(
        with_case_features(documents), dates=lenient_dates("docket.date_filed")
    )
    entry_mentions = mentions.filter("docket_source = 'line_entry'").filter(
        is_appointment_eligible()
    )
    dated_mentions = skew_join(
        entry_mentions,
        dockets.select("ucid", "dates"),
        ["ucid"],
        "left",
        spread_by="mention_seq",
    ).selectExpr("* EXCEPT (dates)", "get(dates, docket_index) AS entry_date")
    mention_appointments = with_appointment(
        judges.with_biography_ids(dated_mentions, crosswalk), bios, "entry_date"
    )
    return mention_appointments.selectExpr(
        "mention_seq",
        "ucid",
        "sjid",
        "entry_date",
        "fjc_nid",
        "fjc_position_used",
        "bigint(datediff(entry_date, fjc_commission_date)) AS tenure_days",
    )
