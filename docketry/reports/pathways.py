"""Case pathway reports based on events extracted from docket text.

Events follow docket order, because entry dates are often mistyped or missing. Each docket is
reduced to integer rule indices within its row, so no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrays_zip, col, expr, lit, zeroifnull

from docketry.functions.dates import lenient_dates
from docketry.functions.events import (
    CIVIL_EVENT_RULES,
    DISMISSAL_EVENTS,
    STAGES,
    EventRule,
    match_event_rules,
)
from docketry.operators.case_index import with_case_features, get_current_cases
from docketry.operators.cohorts import Scope
from docketry.operators.rows import share_within, repartition_if_small


def build_event_pathways(
    documents: DataFrame, scope: Scope, rules: Sequence[EventRule] = CIVIL_EVENT_RULES
) -> DataFrame:
    """Return one row per case in scope, with its events, their timing and its pathway category.

    - `event_sequence` lists the events without consecutive duplicates, and `event_days` their days
      since filing (`?` where the date cannot be parsed).
    - `furthest_stage` is the latest of `STAGES` reached by any event.
    - `disposition` is the last terminal event, if the case is closed. A judgment directly after a
      terminal event only records that event, so it is ignored.
    - `outcome` is `settled`, `withdrawn`, `dismissed`, `decided` or `moved` based on the
      disposition, else `unexplained` or `pending`. A dismissal under a settlement is `settled`.
    - `is_dismissed` indicates whether the disposition dismissed the claims, on any ground.
    - `pathway_category` combines the outcome and the stage, as in `settled_at_discovery`.
    """
    terminal_events_sql = """filter(events, (e, i) -> e.outcome IS NOT NULL
        AND (e.event != 'judgment' OR get(events, i - 1).outcome IS NULL))"""
    outcome_sql = """CASE
        WHEN NOT is_closed THEN 'pending'
        WHEN ending IS NULL THEN 'unexplained'
        WHEN ending.event IN ('withdrawal', 'court_dismissal', 'judgment')
            AND array_contains(events.event, 'settlement') THEN 'settled'
        ELSE ending.outcome
    END"""
    furthest_stage = lit(list(STAGES))[zeroifnull(array_max("events.stage"))]
    return (
        _extract_case_events(documents, scope, rules)
        .withColumn(
            "ending",
            expr(f"if(is_closed, try_element_at({terminal_events_sql}, -1), null)"),
        )
        .withColumns(
            {
                "furthest_stage": furthest_stage,
                "is_dismissed": col("ending.event")
                .isin(*DISMISSAL_EVENTS)
                .eqNullSafe(True),
                "outcome": expr(outcome_sql),
            }
        )
        .selectExpr(
            "ucid",
            "court",
            "nature_suit_code",
            "filing_date",
            "is_closed",
            "num_entries",
            "bigint(size(events)) AS num_events",
            "array_join(steps.event, ' > ') AS event_sequence",
            "array_join(cast(steps.age AS array<string>), ' > ', '?') AS event_days",
            f"{_first_event_age_sql('answer')} AS days_to_answer",
            f"{_first_event_age_sql('motion_to_dismiss')} AS days_to_motion_to_dismiss",
            f"{_first_event_age_sql('summary_judgment_motion')} AS days_to_summary_judgment_motion",
            "ending.age AS days_to_disposition",
            "furthest_stage",
            "ending.event AS disposition",
            "is_dismissed",
            "outcome",
            "concat(outcome, '_at_', furthest_stage) AS pathway_category",
        )
    )


def compute_event_transitions(
    documents: DataFrame, scope: Scope, rules: Sequence[EventRule] = CIVIL_EVENT_RULES
) -> DataFrame:
    """Count transitions between consecutive events and compute the median days between them.

    A case's last event transitions to `closed` or `pending`, so an event's shares sum to 1.
    Transitions with an unparseable date or a negative duration are counted but excluded from the
    median.
    """
    transitions_sql = """zip_with(steps, slice(steps, 2, size(steps)), (this, next) -> struct(
        this.event AS event,
        coalesce(next.event, if(is_closed, 'closed', 'pending')) AS next_event,
        if(next.age >= this.age, next.age - this.age, null) AS days))"""
    return (
        _extract_case_events(documents, scope, rules)
        .selectExpr(f"inline({transitions_sql})")
        .groupBy("event", "next_event", "days")
        .count()
        .groupBy("event", "next_event")
        .agg(
            expr("sum(count) AS transitions"),
            expr("percentile(days, 0.5, count) AS median_days"),
        )
        .withColumn("share", share_within("transitions", "event"))
    )


def _extract_case_events(
    documents: DataFrame, scope: Scope, rules: Sequence[EventRule]
) -> DataFrame:
    """Return current cases with arrays `events` and `steps` (consecutive duplicates removed)."""
    entries = arrays_zip(
        match_event_rules("docket.docket_text", rules).alias("rule"),
        lenient_dates("docket.date_filed").alias("day"),
    )
    matched_entries = F.filter(entries, lambda entry: entry["rule"].isNotNull())
    rule_lookup = arrays_zip(
        lit([rule.event for rule in rules]).alias("event"),
        lit([STAGES.index(rule.stage) for rule in rules]).alias("stage"),
        lit([rule.outcome for rule in rules]).cast("array<string>").alias("outcome"),
    )
    events_sql = """transform(coalesce(matched, array()), entry -> struct(
        rules[entry.rule].event AS event,
        rules[entry.rule].stage AS stage,
        rules[entry.rule].outcome AS outcome,
        bigint(datediff(entry.day, filing_date)) AS age))"""
    differs_from_previous_sql = (
        "(e, i) -> e.event IS DISTINCT FROM get(events, i - 1).event"
    )
    features_df = with_case_features(repartition_if_small(documents))
    return (
        get_current_cases(features_df, scope, matched=matched_entries)
        .withColumn("rules", rule_lookup)
        .withColumn("events", expr(f"filter({events_sql}, e -> e.event IS NOT NULL)"))
        .withColumn("steps", expr(f"filter(events, {differs_from_previous_sql})"))
    )


def _first_event_age_sql(event: str) -> str:
    """Return SQL for the case age in days at the first `event` dated on or after filing."""
    return f"get(filter(events, e -> e.event = '{event}' AND e.age >= 0), 0).age"
