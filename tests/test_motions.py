"""Tests for matching motions to rulings. All docket entries are synthetic."""

import random

import pytest

from docketry import PATHWAYS
from docketry.reports import queries
from docketry.reports.motions import classify_events_by_rules, compute_ruling_times
from tests.builders import parse_iso_date, document, make_input_df, make_mention, values

RULES = [
    {"rule_no": rule_no, "phrase": phrase, "event": event}
    for rule_no, phrase, event in [
        (70, "Motion  to-Dismiss", "dismissal_motion"),
        (80, "summary judgment", "summary_judgment_motion"),
        (10, "proposed order", None),
        (20, None, "appeal"),
        (30, "(12)", "appeal"),
        (40, "granting motion to dismiss", "dismissal_granted"),
        (50, "denying defendant's motion to dismiss", "dismissal_denied"),
        (60, "granting summary judgment", "summary_judgment_granted"),
    ]
]
MOTION = "MOTION to dismiss"
GRANT = "ORDER granting 12 Motion to Dismiss."
DENIAL = "ORDER denying Defendant's motion to dismiss"


def make_case(ucid, *entries, **fields):
    docket = [{"date_filed": date, "docket_text": text} for date, text in entries]
    return document(ucid, docket=docket, **fields)


@pytest.fixture
def timed(spark):
    def get_ruling_times(*documents):
        mentions_df = make_input_df(
            spark, "judge_mentions", [make_mention(1, "A", "J1", assigned=True)]
        )
        documents_df = make_input_df(spark, "case_documents", documents)
        rules_df = make_input_df(spark, "event_rules", RULES)
        return compute_ruling_times(documents_df, PATHWAYS, rules_df, mentions_df)

    return get_ruling_times


def test_classifies_by_lowest_numbered_rule_with_whole_word_match(spark):
    expected_events = {
        MOTION: "dismissal_motion",
        GRANT: "dismissal_granted",
        f"Proposed\t{GRANT}": None,
    }
    expected_events |= {"promotion to dismissal": None, "(12)": None, None: None}
    texts_df = spark.createDataFrame([(list(expected_events),)], "texts array<string>")
    (actual,) = texts_df.select(
        classify_events_by_rules("texts", make_input_df(spark, "event_rules", RULES))
    ).first()
    assert actual == list(expected_events.values())


def test_wait_time_ends_at_ruling_termination_or_download_date(timed):
    closed_case = make_case(
        "A",
        ("2016-01-01", GRANT),
        ("2016-01-10", MOTION),
        ("2016-01-12", MOTION),
        ("2016-05-22", "MOTION for summary judgment"),
        ("2016-01-30", DENIAL),
        ("2016-01-11", GRANT),
    )
    open_case = make_case(
        "B", ("12/30/2019", MOTION), ("sealed", MOTION), terminating_date=None
    )
    assert values(
        timed(closed_case, open_case, make_case("C", (None, MOTION), case_type="cr"))
    ) == [
        ("A", 1, "dismissal", parse_iso_date("2016-01-10"), 4, "denied", 20, "J1"),
        ("A", 2, "dismissal", parse_iso_date("2016-01-12"), 5, "granted", None, "J1"),
        (
            "A",
            3,
            "summary_judgment",
            parse_iso_date("2016-05-22"),
            None,
            "lapsed",
            10,
            "J1",
        ),
        ("B", 0, "dismissal", parse_iso_date("2019-12-30"), None, "pending", 2, None),
        ("B", 1, "dismissal", None, None, "pending", None, None),
    ]


def test_matches_rulings_to_motions_in_fifo_order(timed):
    rng = random.Random(10)
    documents = []
    expected = {}
    for ucid in map(str, range(40)):
        texts, pending_motions = (
            rng.choices([MOTION, GRANT, DENIAL, MOTION, "Mail"], k=30),
            [],
        )
        documents.append(make_case(ucid, *((None, text) for text in texts)))
        for entry_index, text in enumerate(texts):
            if text == MOTION:
                pending_motions.append(entry_index)
                expected[ucid, entry_index] = None
            elif text != "Mail" and pending_motions:
                expected[ucid, pending_motions.pop(0)] = entry_index
    actual = values(timed(*documents), "ucid", "motion_index", "ruling_index")
    assert actual == [
        (*motion_key, ruling_index)
        for motion_key, ruling_index in sorted(expected.items())
    ]


def test_study_phrases_and_built_in_rules_detect_motions_in_same_cases(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    pathways_df = queries.docket_event_pathways(spark, input_dir)
    motion_cases_df = pathways_df.filter(
        "event_sequence RLIKE 'motion_to_dismiss|summary_judgment_motion'"
    )
    actual_ucids = values(
        queries.motion_ruling_times(spark, input_dir).select("ucid").distinct()
    )
    assert len(actual_ucids) > 100 and actual_ucids == values(motion_cases_df, "ucid")
