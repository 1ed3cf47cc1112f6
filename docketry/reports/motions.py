"""Time to ruling for dispositive motions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, regexp_extract

from docketry.functions.dates import lenient_date
from docketry.functions.text import literal
from docketry.operators.case_index import with_case_features, get_current_cases
from docketry.operators.cohorts import Scope
from docketry.operators.judges import with_assigned_judge
from docketry.operators.rows import repartition_if_small

# Rules are configuration inlined into the query plan, so larger rule tables are rejected.
MAX_RULES = 10_000

_MOTION_OR_RULING_PATTERN = "^(dismissal|summary_judgment)_(motion|granted|denied)$"


def classify_events_by_rules(texts_col: str, rules: DataFrame) -> Column:
    """Classify each text in an array column using a study's manually maintained phrase rules.

    Of the rules whose words appear consecutively in the text, the one with the lowest `rule_no`
    determines the `event`, which may be null. Matching is case-insensitive and considers only
    runs of letters, so docket numbers and punctuation between words are ignored.
    """
    normalized_rules = rules.selectExpr(
        "rule_no", f"{_words('phrase')} AS words", "event"
    )
    rule_rows = (
        normalized_rules.filter("trim(words) != ''")
        .orderBy("rule_no")
        .take(MAX_RULES + 1)
    )
    if len(rule_rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} event rules")
    when_clauses = " ".join(
        f"WHEN contains(words, {literal(words)}) THEN {literal(event) if event else 'null'}"
        for _, words, event in rule_rows
    )
    event_sql = f"CASE WHEN words IS NULL THEN string(null) {when_clauses} END"
    return expr(
        f"transform(transform({texts_col}, text -> {_words('text')}), words -> {event_sql})"
    )


def compute_ruling_times(
    documents: DataFrame, scope: Scope, rules: DataFrame, mentions: DataFrame
) -> DataFrame:
    """One row per motion for dismissal or summary judgment, with its ruling, wait and judge.

    In docket order, a ruling decides the earliest undecided motion of its kind, if there is one.
    An undecided motion has `lapsed` if its case is closed, and waits until the case's end;
    otherwise it is `pending` and has waited until the download.
    """
    entries = arrays_zip(
        classify_events_by_rules("docket.docket_text", rules).alias("event"),
        col("docket.date_filed").alias("date_text"),
        expr("transform(docket.date_filed, (entry, i) -> bigint(i))").alias("place"),
    )
    relevant_entries = F.filter(
        entries, lambda entry: entry["event"].rlike(_MOTION_OR_RULING_PATTERN)
    )
    events = (
        get_current_cases(
            with_case_features(repartition_if_small(documents)),
            scope,
            steps=relevant_entries,
        )
        .selectExpr(
            "ucid",
            "if(is_closed, 'lapsed', 'pending') AS undecided",
            "if(is_closed, terminating_date, date(download_timestamp)) AS last_day",
            "inline(steps)",
        )
        .withColumns(
            {
                "motion_kind": regexp_extract("event", _MOTION_OR_RULING_PATTERN, 1),
                "act": regexp_extract("event", _MOTION_OR_RULING_PATTERN, 2),
                "day": lenient_date("date_text"),
            }
        )
    )
    # When negative, the running minimum of motions - rulings gives the number of unmatched rulings.
    window_sql = "OVER (PARTITION BY ucid, motion_kind ORDER BY place)"
    decided_count_sql = f"rulings + least(0, min(motions - rulings) {window_sql})"
    numbered_events = events.selectExpr(
        "*",
        f"count_if(act = 'motion') {window_sql} AS motions",
        f"count_if(act != 'motion') {window_sql} AS rulings",
    ).withColumn("turn", expr(f"if(act = 'motion', motions, {decided_count_sql})"))
    wait_days_sql = "datediff(if(ruling IS NULL, last_day, ruling.day), motion.day)"
    motion_rulings = (
        numbered_events.filter("turn > 0")
        .groupBy("ucid", "motion_kind", "turn", "undecided", "last_day")
        .agg(
            expr("min(struct(place, day)) FILTER (WHERE act = 'motion') AS motion"),
            expr(
                "min(struct(place, day, act)) FILTER (WHERE act != 'motion') AS ruling"
            ),
        )
    )
    return with_assigned_judge(motion_rulings, mentions, "left").selectExpr(
        "ucid",
        "motion.place AS motion_index",
        "motion_kind",
        "motion.day AS motion_date",
        "ruling.place AS ruling_index",
        "coalesce(ruling.act, undecided) AS result",
        f"bigint(if({wait_days_sql} >= 0, {wait_days_sql}, null)) AS wait_days",
        "sjid",
    )


def _words(text_col: str) -> str:
    """Build SQL that normalises text to lowercase words, with one space before and after each."""
    return rf"regexp_replace(' ' || lower({text_col}) || ' ', r'\P{{L}}+', ' ')"
