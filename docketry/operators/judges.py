"""Aggregate judge mentions into the judges of each case.

Mentions are ordered by `mention_seq` only, never by physical row order. A single case may account
for a large share of all mentions, so everything here uses aggregates that support map-side partial
aggregation, first per case and judge and only then per case.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from docketry.functions.text import quoted
from docketry.operators.appointments import APPOINTMENT_COLUMNS, with_appointment
from docketry.operators.cohorts import null_safe_not_in
from docketry.operators.joins import lookup_join, skew_join

# Labels of mentions that could not be resolved to a single judge.
UNRESOLVED_LABELS = ("Ambiguous", "Inconclusive")
# Labels that have a count column in every project, whether or not they occur.
DEFAULT_LABELS = (
    "Bankruptcy Judge",
    "District Judge",
    "Magistrate Judge",
    "Nondescript Judge",
)

COUNT_PREFIX = "judge_count_"
MENTION_COLUMNS = (
    "mention_seq",
    "ucid",
    "judge_label",
    "_entity_extraction_method",
    "docket_source",
    "sjid",
)
STORED_MENTION_COLUMNS = (*MENTION_COLUMNS, "fjc_nid")


def is_assignment() -> Column:
    """Return whether a mention names an assigned judge in the case header."""
    return expr(
        "_entity_extraction_method = 'assigned_judge' AND docket_source = 'header_metadata'"
    )


def is_resolved() -> Column:
    """Return whether a mention resolves to a specific judge; a null label counts as resolved."""
    return null_safe_not_in("judge_label", UNRESOLVED_LABELS)


def normalized_judge_label() -> Column:
    """Return `judge_label` with Article III judges recoded as district judges."""
    return expr("if(judge_label = 'Article III Judge', 'District Judge', judge_label)")


def count_column(label: str) -> str:
    """Return the name of the column that counts judges with this label."""
    return COUNT_PREFIX + label.lower().replace(" ", "_")


DEFAULT_COUNT_COLUMNS = tuple(map(count_column, DEFAULT_LABELS))


def with_biography_ids(judges: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add `fjc_nid`, the biography id for `sjid`; null for judges missing from the crosswalk."""
    return lookup_join(judges, crosswalk.selectExpr("sjid", "nid AS fjc_nid"), "sjid")


def get_cohort_mentions(
    mentions: DataFrame, cases: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the mentions of the given cases; duplicate case rows do not duplicate mentions."""
    cohort_mentions = skew_join(
        mentions.select(*MENTION_COLUMNS),
        cases.select("ucid").distinct(),
        ["ucid"],
        "left_semi",
        spread_by="mention_seq",
    )
    return with_biography_ids(cohort_mentions, crosswalk).select(
        *STORED_MENTION_COLUMNS
    )


def get_first_mentions(mentions: DataFrame) -> DataFrame:
    """Return the first resolved mention and the first assignment per case and judge.

    `counted` is the first resolved mention, whose label the judge is counted under, and
    `assigned` is the first assignment. All null `sjid`s within a case are treated as one judge.
    Supports both batch and streaming input.
    """
    judge_columns = _get_assigned_judge_columns(mentions)
    flagged = mentions.filter("ucid IS NOT NULL").withColumn("assigns", is_assignment())
    if not mentions.isStreaming:
        # `min` over a struct requires a sort, so deduplicate with a hash aggregate first.
        grouped = flagged.groupBy("ucid", "assigns", *judge_columns)
        flagged = grouped.agg(expr("min(mention_seq) AS mention_seq"))
    counted = struct("mention_seq", normalized_judge_label().alias("judge_label"))
    return flagged.groupBy("ucid", "sjid").agg(
        F.min(when(is_resolved(), counted)).alias("counted"),
        F.min(when(col("assigns"), struct("mention_seq", *judge_columns))).alias(
            "assigned"
        ),
    )


def count_judges_by_label(first_mentions: DataFrame) -> DataFrame:
    """Return judge `counts` per case and label, excluding judges first seen with a null label."""
    return (
        first_mentions.select("ucid", "counted.judge_label")
        .filter("judge_label IS NOT NULL")
        .groupBy("ucid", "judge_label")
        .agg(expr("count(*) AS counts"))
    )


def collect_counted_labels(first_mentions: DataFrame) -> list[str]:
    """Collect the distinct labels of counted judges, raising if there are too many to pivot."""
    limit = int(first_mentions.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        first_mentions.select("counted.judge_label").dropna().distinct().take(limit + 1)
    )
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} judge labels; see spark.sql.pivotMaxValues"
        )
    return sorted(row.judge_label for row in rows)


def map_columns_to_labels(
    labels: Iterable[str], exact: Sequence[str] = ()
) -> dict[str, list[str]]:
    """Map each count column name to the labels that it aggregates, in label order.

    The `exact` labels always get a dedicated column. Any other spelling whose column name would
    collide with one of them is counted in `<name>_variant`.
    """
    reserved_names = set(map(count_column, exact))
    labels_by_column = {}
    for label in sorted({*labels, *exact}):
        name = count_column(label)
        if name in reserved_names and label not in exact:
            name += "_variant"
        labels_by_column.setdefault(name, []).append(label)
    return labels_by_column


def case_judges(
    first_mentions: DataFrame, labels_by_column: Mapping[str, list[str]] | None = None
) -> DataFrame:
    """Aggregate the output of `get_first_mentions` to one row per case.

    The result has the count columns in `labels_by_column` (by default those for `DEFAULT_LABELS`),
    `num_judges` counted across all labels, and the assigned judge's fields.
    """
    labels_by_column = (
        map_columns_to_labels(DEFAULT_LABELS)
        if labels_by_column is None
        else labels_by_column
    )
    label = col("counted.judge_label")
    counts = [
        count_if(label.isin(labels)).alias(name)
        for name, labels in labels_by_column.items()
    ]
    return (
        first_mentions.groupBy("ucid")
        .agg(
            *counts, count(label).alias("num_judges"), expr("min(assigned) AS assigned")
        )
        .select("*", "assigned.*")
        .drop("assigned", "mention_seq")
    )


def get_count_columns(df: DataFrame) -> list[str]:
    """Return the names of the judge-count columns, quoted for use in `select`."""
    return [quoted(name) for name in df.columns if name.startswith(COUNT_PREFIX)]


def pivot_judge_counts(first_mentions: DataFrame) -> DataFrame:
    """Pivot to one row per case with a counted judge and one count column per observed label."""
    counts = case_judges(
        first_mentions, map_columns_to_labels(collect_counted_labels(first_mentions))
    ).filter("num_judges > 0")
    return counts.select("ucid", *get_count_columns(counts))


def unpivot_judge_counts(wide_df: DataFrame) -> DataFrame:
    """Unpivot the count columns to one `judge_count` per case and `column_name`, including zeros."""
    if columns := get_count_columns(wide_df):
        return wide_df.unpivot("ucid", columns, "column_name", "judge_count")
    return wide_df.selectExpr("ucid", "'' AS column_name", "0L AS judge_count").filter(
        "false"
    )


def get_assigned_judges(mentions: DataFrame) -> DataFrame:
    """Return each case's first assignment, without filtering or normalizing its label."""
    return (
        mentions.filter("ucid IS NOT NULL")
        .filter(is_assignment())
        .groupBy("ucid")
        .agg(
            F.min(struct("mention_seq", *_get_assigned_judge_columns(mentions))).alias(
                "assigned"
            )
        )
        .select("ucid", "assigned.*")
    )


def with_assigned_judge(
    cases: DataFrame, mentions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the assigned judge's `sjid` to a per-case table; `inner` drops cases without one."""
    judges = (
        get_assigned_judges(mentions).filter("sjid IS NOT NULL").select("ucid", "sjid")
    )
    return cases.join(judges, "ucid", how)


def get_appointment_cutoffs(
    index: DataFrame, cohort_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each case's `cutoff`: the latest `last_entry_date` among its index rows."""
    grouped = index.filter("ucid IS NOT NULL").groupBy(*cohort_keys, "ucid")
    return grouped.agg(expr("max(last_entry_date) AS cutoff"))


def get_assigned_appointments(
    index: DataFrame, mentions: DataFrame, crosswalk: DataFrame, bios: DataFrame
) -> DataFrame:
    """Return each case's assigned judge with the appointment held as of its last docket entry."""
    judges = with_biography_ids(get_assigned_judges(mentions), crosswalk)
    judges_with_cutoff = judges.join(get_appointment_cutoffs(index), "ucid", "left")
    return with_appointment(judges_with_cutoff, bios, "cutoff").select(
        "ucid", "judge_label", "sjid", "fjc_nid", *APPOINTMENT_COLUMNS
    )


def processed_judges(
    cases: DataFrame,
    judges: DataFrame,
    bios: DataFrame,
    cohort_keys: Sequence[str] = (),
) -> DataFrame:
    """Build a cohort's per-case table of judge counts, assigned judge and appointment.

    `judges` is the output of `case_judges` for mentions that include `fjc_nid`. Cases
    without a counted judge are dropped, even if they have an assigned judge. `cohort_keys` names
    the columns that identify the cohort when `cases` contains more than one.
    """
    judges_with_cutoff = judges.filter("num_judges > 0").join(
        get_appointment_cutoffs(cases, cohort_keys), "ucid"
    )
    return with_appointment(judges_with_cutoff, bios, "cutoff").select(
        *cohort_keys,
        "ucid",
        *get_count_columns(judges),
        "judge_label",
        "sjid",
        "fjc_nid",
        *APPOINTMENT_COLUMNS,
    )


def _get_assigned_judge_columns(mentions: DataFrame) -> list[str]:
    """Return the available assigned-judge columns; a project's stored mentions include `fjc_nid`."""
    return [
        name for name in ("judge_label", "sjid", "fjc_nid") if name in mentions.columns
    ]
