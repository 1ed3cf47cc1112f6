import itertools
import statistics
from collections import Counter, defaultdict

import pytest

from docketry import PATHWAYS, Inputs
from docketry.functions.events import CIVIL_EVENT_RULES, match_event_rules
from docketry.reports import queries
from docketry.reports.pathways import build_event_pathways
from docketry.reports.settlements import compute_majority_labels
from tests.builders import document, make_input_df, values
from tests.comparison import run_reference_sql

# Synthetic docket entries, phrased like those written by court clerks.
EVENTS = {
    "COMPLAINT against Acme, Inc. (Filing fee $400)": "complaint",
    " First AMENDED COMPLAINT against all defendants": "amended_complaint",
    "MOTION to Dismiss for Failure to State a Claim": "motion_to_dismiss",
    "MEMORANDUM in Opposition to the order granting the motion to dismiss": None,
    "MOTION for extension of time to respond to the motion to dismiss": None,
    "ORDER granting 14 Motion for Extension of Time to respond to Motion to Dismiss": None,
    "ORDER granting in part and denying in part 12 Motion to Dismiss": "dismissal_denied",
    "MEMORANDUM OPINION granting 12 Motion\nto Dismiss": "dismissal_granted",
    "ORDER denying 7 Motion to Remand": None,
    "ORDER granting 30 Motion for Summary Judgment": "summary_judgment",
    "NOTICE of Settlement Conference": "settlement_talks",
    "NOTICE of Settlement by Ann Roe": "settlement",
    "MINUTES of settlement talks, no agreement reached": "settlement_talks",
    "MINUTES of settlement talks, agreement reached": "settlement",
    "ORDER "
    + "on many other things; " * 1_500
    + "and DISMISSING the case": "court_dismissal",
    "ORDER granting 12 Motion to Dismiss; denying as moot 14 Motion to Compel": "dismissal_granted",
    "ORDER granting 20 Motion for Summary Judgment and denying 22 Cross Motion for Summary"
    " Judgment": "summary_judgment",
    "ORDER granting 14 Motion to Compel and denying 12 Motion to Dismiss": "dismissal_denied",
    "ORDER dismissing case with prejudice and denying all pending motions"
    " as moot": "court_dismissal",
    "ORDER granting motion to dismiss without leave to file an amended"
    " complaint": "dismissal_granted",
    "ORDER denying motion to reconsider the order granting the motion"
    " to dismiss": "dismissal_denied",
    "ORDER: the motion to dismiss is GRANTED and that to compel is DENIED": "dismissal_granted",
    "JOINT STIPULATION of dismissal with prejudice": "stipulated_dismissal",
    "Defendant's MOTION to dismiss": "motion_to_dismiss",
    "Plaintiffs' Renewed Cross-Motion for Summary Judgment": "summary_judgment_motion",
    "CLERK'S JUDGMENT in favor of defendant": "judgment",
    "PROPOSED ORDER granting motion to dismiss": None,
    "\tORDER granting  motion\r\nto\u00a0dismiss": "dismissal_granted",
    "MAIL returned as undeliverable": None,
    "": None,
    None: None,
}


def make_case(ucid, *entries, **fields):
    docket = [{"date_filed": date, "docket_text": text} for date, text in entries]
    return document(ucid, filing_date="2016-01-01", docket=docket, **fields)


@pytest.fixture(scope="module")
def pathways(spark):
    documents = [
        make_case(
            "settled",
            ("2016-01-01", "COMPLAINT"),
            ("2016-01-02", "SUMMONS issued"),
            ("2016-01-03", "SUMMONS returned"),
            ("sealed", "ANSWER"),
            ("2016-01-21", "ORDER allowing more time to respond"),
            ("2016-01-31", "MOTION to compel"),
            ("2016-02-10", "NOTICE of Settlement"),
            ("2016-02-20", "ORDER dismissing case"),
        ),
        make_case(
            "revived",
            ("2016-01-11", "MOTION to dismiss"),
            ("2016-01-21", "ORDER granting motion to dismiss"),
            ("2016-01-31", "ANSWER"),
            ("2016-03-01", "JURY VERDICT"),
        ),
        make_case(
            "dismissed",
            ("2016-01-21", "ORDER granting motion to dismiss"),
            ("2016-01-22", "JUDGMENT in favor of the defendant"),
        ),
        make_case(
            "open", ("2016-01-21", "ORDER dismissing one claim"), terminating_date=None
        ),
        document("no docket", docket=None),
        document("criminal", case_type="cr"),
    ]
    rows = build_event_pathways(
        make_input_df(spark, "case_documents", documents), PATHWAYS
    ).collect()
    return {row.ucid: row for row in rows}


def test_classifies_entries_by_type_and_subject(spark):
    texts_df = spark.createDataFrame([(list(EVENTS),)], "texts array<string>")
    (rule_indices,) = texts_df.select(match_event_rules("texts")).first()
    events = [
        None if index is None else CIVIL_EVENT_RULES[index].event
        for index in rule_indices
    ]
    assert dict(zip(EVENTS, events)) == EVENTS


def test_event_sequence_skips_routine_entries_and_repeated_events(pathways):
    settled = pathways["settled"]
    assert settled.event_sequence == (
        "complaint > service > answer > discovery_dispute > settlement > court_dismissal"
    )
    assert settled.event_days == "0 > 1 > ? > 30 > 40 > 50"
    assert (settled.num_entries, settled.num_events, settled.days_to_answer) == (
        8,
        7,
        None,
    )
    revived = pathways["revived"]
    assert (revived.days_to_motion_to_dismiss, revived.days_to_answer) == (10, 30)


def test_assigns_outcome_to_every_case_in_scope(pathways):
    assert {
        ucid: (row.pathway_category, row.is_dismissed, row.days_to_disposition)
        for ucid, row in pathways.items()
    } == {
        "settled": ("settled_at_discovery", True, 50),
        "revived": ("decided_at_trial", False, 60),
        "dismissed": ("dismissed_at_pleadings", True, 20),
        "open": ("pending_at_filing", False, None),
        "no docket": ("unexplained_at_filing", False, None),
    }


def test_settled_outcomes_agree_with_manual_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labels_df = compute_majority_labels(Inputs(spark, input_dir)["settlement_codings"])
    labeled_df = queries.docket_event_pathways(spark, input_dir).join(labels_df, "ucid")
    (agreement,) = labeled_df.selectExpr(
        "avg(int((outcome = 'settled') = coded_settled))"
    ).first()
    assert agreement >= 0.8


def test_transitions_aggregate_event_sequences_across_cases(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    counts = Counter()
    gaps = defaultdict(list)
    for row in (
        queries.docket_event_pathways(spark, input_dir)
        .filter("num_events > 0")
        .collect()
    ):
        steps = list(zip(row.event_sequence.split(" > "), row.event_days.split(" > ")))
        steps.append(("closed" if row.is_closed else "pending", "?"))
        for (event, start), (next_event, end) in itertools.pairwise(steps):
            counts[event, next_event] += 1
            if "?" not in (start, end) and int(end) >= int(start):
                gaps[event, next_event].append(int(end) - int(start))
    totals = Counter(event for event, _ in counts.elements())
    assert values(queries.pathway_transitions(spark, input_dir)) == [
        (
            *pair,
            n,
            statistics.median(gaps[pair]) if gaps[pair] else None,
            n / totals[pair[0]],
        )
        for pair, n in sorted(counts.items())
    ]


def test_edge_case_rows_produce_one_pathway_per_case(spark, awkward_dir):
    actual_df = queries.docket_event_pathways(spark, awkward_dir).filter(
        "pathway_category IS NOT NULL"
    )
    cases_sql = (
        "-- uses: current_cases\nSELECT ucid FROM current_cases WHERE in_pathways"
    )
    assert sorted(actual_df.select("ucid").collect()) == sorted(
        run_reference_sql(awkward_dir, cases_sql)
    )
