"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import datetime

import pytest
from pytest import approx

from docketry.reports import queries
from tests.builders import (
    make_case_file,
    parse_iso_date,
    document,
    make_docket_entries,
    make_mention,
    make_party,
    values,
    write_inputs,
)

PRO_SE = [make_party("Ann Roe", "plaintiff", "Ann Roe")]


@pytest.fixture
def report(spark, tmp_path_factory):
    def run_report(query, **tables):
        return values(
            query(spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables))
        )

    return run_report


def make_case(ucid, filing_date, terminating_date=None, **fields):
    return document(
        ucid, filing_date=filing_date, terminating_date=terminating_date, **fields
    )


def make_assignments(**cases_by_judge):
    pairs = [(ucid, sjid) for sjid, cases in cases_by_judge.items() for ucid in cases]
    return [
        make_mention(n, ucid, sjid, assigned=True)
        for n, (ucid, sjid) in enumerate(pairs)
    ]


def make_codings(*rows):
    return [dict(zip(("ucid", "coder", "settled"), row)) for row in rows]


def test_survival_curve_right_censors_open_cases(report):
    cases = [
        make_case("A", "2016-01-01", "2016-01-11"),
        make_case(
            "open at 10 days", "2016-01-01", download_timestamp="2016-01-11 09:00:00"
        ),
        make_case("B", "2016-01-01", "2016-01-21"),
        make_case("C", "2016-01-01", "2016-01-31"),
        make_case("closed without a date", "2016-01-01", case_flags=["CLOSED"]),
    ]
    assert report(queries.case_survival_curve, case_documents=cases) == [
        (440, 10, 4, 1, approx(3 / 4)),
        (440, 20, 2, 1, approx(3 / 8)),
        (440, 30, 1, 1, 0),
    ]


def test_chi_square_includes_zero_count_cells(report):
    cases = [
        *map(document, "ABC"),
        document("D", nature_suit="190"),
        document("E", court="sud"),
    ]
    mentions = make_assignments(J1="ABE", J2="CD")
    # Each judge's expected counts for the two suit codes are 1.5 and 0.5; both deviate by 0.5.
    assert report(
        queries.assignment_randomness, case_documents=cases, judge_mentions=mentions
    ) == [("nord", 4, 2, 2, approx(2 * (0.25 / 1.5 + 0.25 / 0.5)), 1)]


def test_judge_load_excludes_cases_filed_or_terminated_same_day(report):
    cases = [make_case("A", "2016-01-01", "2016-03-31"), make_case("B", "2016-01-01")]
    cases += [
        make_case("C", "2016-03-31"),
        make_case("D", "2016-04-01"),
        make_case("E", "2016-04-01"),
    ]
    mentions = make_assignments(J1="ABCD", J2="E")
    rows = report(
        queries.judge_load_at_filing, case_documents=cases, judge_mentions=mentions
    )
    assert [row[3:] for row in rows] == [(0, 0), (0, 0), (1, 2), (2, 1), (0, 0)]


def test_matches_nearest_control_within_180_days(report):
    cases = [
        make_case("P1", "2016-02-01", "2016-03-02", parties=PRO_SE),
        make_case("P2", "2016-08-09", "2016-08-10", parties=PRO_SE),
        make_case("P3", "2016-08-10", "2016-08-11", parties=PRO_SE),
        make_case("earlier", "2016-01-22", "2016-01-27"),
        make_case("as near, but first by id", "2016-02-11", "2016-02-21"),
        make_case("other kind", "2016-02-01", "2016-02-02", nature_suit="190"),
    ]
    assert report(queries.pro_se_matched_cases, case_documents=cases) == [
        ("P1", "nord", 440, "as near, but first by id", 10, 20),
        ("P2", "nord", 440, "as near, but first by id", -180, -9),
        ("P3", "nord", 440, None, None, None),
    ]


def test_attrition_distinguishes_first_failed_filter_from_only_failed_filter(report):
    cases = [
        document("passes"),
        document("criminal", case_type="cr"),
        make_case("open", "2016-01-01"),
    ]
    cases += [make_case("criminal and open", "2016-01-01", case_type="cr")]
    scopes = [{"cohort_name": "x", "case_type": "cv", "closed_only": True}]
    rows = report(queries.cohort_attrition, case_documents=cases, cohort_scopes=scopes)
    assert [row[2:] for row in rows] == [
        ("all", 4, 0, 0),
        ("case_type", 2, 2, 1),
        ("min_date", 2, 0, 0),
        ("max_date", 2, 0, 0),
        ("closed_only", 1, 1, 1),
        ("exclude_courts", 1, 0, 0),
        ("exclude_nos_codes", 1, 0, 0),
    ]


def test_overlap_counts_case_matching_both_cohorts_via_different_documents(report):
    cases = [
        make_case("A", "2016-01-01"),
        document("A", file_path="copy", case_type="cr"),
    ]
    cases += [make_case("B", "2016-01-01"), make_case("C", "2016-01-01")]
    scopes = [
        {"cohort_name": "a", "case_type": "cv"},
        {"cohort_name": "b", "closed_only": True},
    ]
    rows = report(queries.cohort_overlap, case_documents=cases, cohort_scopes=scopes)
    assert rows == [("a", "b", 1, 2, 0, approx(1 / 3))]


def test_recurring_status_starts_new_period(report):
    end_dates = {2017: None, 2018: None, 2019: "2018-06-01", 2020: "2018-06-01"}
    archived_documents = [
        make_case(
            "A",
            "2016-01-01",
            end_date,
            file_path=str(year),
            download_timestamp=f"{year}-01-01",
        )
        for year, end_date in end_dates.items()
    ]
    reopened_files = [
        make_case_file("A", download_timestamp="2020-01-01", terminating_date=None)
    ]
    year_start = {year: datetime.datetime(year, 1, 1) for year in end_dates}
    assert report(
        queries.case_status_history,
        case_documents=archived_documents,
        case_files=reopened_files,
    ) == [
        ("A", 1, False, None, 440, year_start[2017], year_start[2019], 2),
        (
            "A",
            2,
            True,
            parse_iso_date("2018-06-01"),
            440,
            year_start[2019],
            year_start[2020],
            1,
        ),
        ("A", 3, False, None, 440, year_start[2020], None, 1),
    ]


def test_surge_stays_in_rolling_baseline_for_52_weeks(report):
    filings = {
        "2016-01-04": 15,
        "2016-01-10": 1,
        "2017-01-02": 3,
        "2017-01-09": 3,
        "2019-01-07": 2,
    }
    cases = [
        make_case(f"{date} {n}", date)
        for date, count in filings.items()
        for n in range(count)
    ]
    assert report(queries.filing_surges, case_documents=cases) == [
        ("nord", 440, parse_iso_date("2016-01-04"), 16, 0),
        ("nord", 440, parse_iso_date("2017-01-09"), 3, approx(3 / 52)),
    ]


def test_samples_twenty_uncoded_cases_per_court_regardless_of_input_order(report):
    cases = [document(f"{n:02}") for n in range(51)] + [document("alone", court=None)]
    codings = make_codings(("00", "a", False), ("alone", "a", None))
    rows = report(
        queries.cohort_coding_sample, case_documents=cases, settlement_codings=codings
    )
    assert rows[20:] == [(None, 1, "alone", 1, 1)]
    assert [row[:2] + row[3:] for row in rows[:20]] == [
        ("nord", n + 1, 50, 2.5) for n in range(20)
    ]
    sampled_ids = {int(row[2]) for row in rows[:20]}
    assert (
        len(sampled_ids) == 20 and 0 < min(sampled_ids) < 15 and max(sampled_ids) > 35
    )
    tables = {"case_documents": cases[::-1], "settlement_codings": codings}
    assert report(queries.cohort_coding_sample, **tables) == rows


def test_coder_agreement_excludes_self_comparisons(report):
    codings = make_codings(
        ("A", "a", True), ("A", "a", True), ("A", "b", True), ("A", "c", False)
    )
    codings += make_codings(
        ("B", "a", False), ("B", "b", False), ("B", "c", None), ("C", "d", True)
    )
    assert report(queries.coder_agreement, settlement_codings=codings) == [
        ("a", 2, 0.5, 3, approx(2 / 3)),
        ("b", 2, 0.5, 3, approx(2 / 3)),
        ("c", 1, 0, 2, 0),
        ("d", 1, 1, 0, None),
    ]


def test_settlement_rates_include_wilson_interval_and_case_mix_expected_rate(report):
    rows = report(
        queries.settlement_rates,
        case_documents=[*map(document, "ABD"), document("C", nature_suit=None)],
        settlement_codings=make_codings(
            ("A", "a", True), ("B", "a", False), ("C", "a", False)
        ),
        judge_mentions=make_assignments(J1="A", J2="BC"),
    )
    expected = [
        ("court", "nord", 4, 3, 1, 1 / 3, 0.0615, 0.7923, 1 / 3),
        ("judge", "J1", 1, 1, 1, 1, 0.2065, 1, 1 / 2),
        ("judge", "J2", 2, 2, 0, 0, 0, 0.6576, 1 / 4),
        ("judge", None, 1, 0, 0, None, None, None, None),
        ("suit", "440", 3, 2, 1, 1 / 2, 0.0945, 0.9055, 1 / 2),
        ("suit", None, 1, 1, 0, 0, 0, 0.7935, 0),
        ("total", None, 4, 3, 1, 1 / 3, 0.0615, 0.7923, 1 / 3),
    ]
    assert rows == [approx(row, abs=1e-4) for row in expected]


def test_entry_diff_compares_date_and_text_ignoring_order_and_date_format(report):
    def make_docket(*pairs):
        return [{"date_filed": date, "docket_text": text} for date, text in pairs]

    old_docket = make_docket(
        ("2016-01-04", "a"), ("2016-01-05", "b"), ("sealed", None), (None, "")
    )
    new_docket = make_docket(
        ("1/5/2016", "b"), (None, None), ("Jan 4, 2016", "a"), ("2016-01-04", "a")
    )
    files = [
        make_case_file("A", docket=new_docket),
        *2 * [make_case_file("new", docket=new_docket[:1])],
    ]
    files += [make_case_file("B", docket=new_docket, download_timestamp="2019-01-01")]
    archived_documents = [
        document("A", docket=old_docket),
        document("B", docket=old_docket),
    ]
    assert report(
        queries.docket_entry_changes,
        case_documents=archived_documents,
        case_files=files,
    ) == [
        ("A", "added", 3, parse_iso_date("2016-01-04"), "a"),
        ("A", "removed", 3, None, ""),
        ("new", "added", 0, parse_iso_date("2016-01-05"), "b"),
    ]


def test_duration_percentiles_interpolate_between_repeated_values(report):
    end_dates = {
        "A": "1/11/16",
        "B": "1/11/16",
        "C": "1/21/16",
        "D": "3/1/16",
        "E": "1/1/15",
    }
    cases = [
        make_case(ucid, "2016-01-01", end_date) for ucid, end_date in end_dates.items()
    ]
    rows = report(queries.time_to_termination, case_documents=cases)
    assert rows == [(440, False, 5, 4, 25, 10, 15, approx(48))]


def test_backlog_carries_forward_through_months_without_activity(report):
    cases = [make_case("A", "2016-01-31", "2016-03-01"), make_case("B", "2016-01-01")]
    assert report(queries.monthly_court_backlog, case_documents=cases) == [
        ("nord", parse_iso_date("2016-01-01"), 2, 0, 2),
        ("nord", parse_iso_date("2016-02-01"), 0, 0, 2),
        ("nord", parse_iso_date("2016-03-01"), 0, 1, 1),
    ]


def test_docket_entry_timing_is_independent_of_entry_order(report):
    docket = make_docket_entries(
        "2016-03-03", "2016-01-01", "2016-02-01", "2/1/2016", "sealed", "2016-04-02"
    )
    (row,) = report(
        queries.docket_entry_timing, case_documents=[document("A", docket=docket)]
    )
    assert row[1:] == ("A", 4, 92, 31, parse_iso_date("2016-01-01"), 3)


def test_returning_judge_starts_new_spell(report):
    entry_judge_pairs = [(9, "J1"), (0, "J1"), (4, "J2"), (4, "J1"), (2, "J1")]
    mentions = [
        make_mention(seq, "A", sjid, index=index)
        for seq, (index, sjid) in enumerate(entry_judge_pairs)
    ]
    assert report(queries.judge_spells, judge_mentions=mentions) == [
        ("A", 1, "J1", 0, 2, 2),
        ("A", 2, "J2", 4, 4, 1),
        ("A", 3, "J1", 9, 9, 1),
    ]


def test_computes_judge_cooccurrence_and_pagerank_from_mentions(report):
    judges_by_case = {
        "A": "hub x x",
        "B": "hub x",
        "C": "hub y",
        "D": "alone",
        "E": "y",
    }
    case_judge_pairs = [
        (ucid, sjid)
        for ucid, judges in judges_by_case.items()
        for sjid in judges.split()
    ]
    mentions = [
        make_mention(seq, *pair)
        for seq, pair in enumerate([*case_judge_pairs, ("D", "x", "Ambiguous")])
    ]
    assert report(queries.judge_pairs, judge_mentions=mentions) == [
        ("hub", "x", 2, 3, 2, approx(2 / 3)),
        ("hub", "y", 1, 3, 2, approx(1 / 4)),
    ]
    # The other nodes link only to the hub, so hub_rank = 0.05 + 0.85 * (1 - hub_rank).
    hub_rank = 0.9 / 1.85
    assert report(queries.judge_network_rank, judge_mentions=mentions) == [
        ("hub", 2, 3, approx(hub_rank)),
        ("x", 1, 2, approx(0.05 + 0.85 * hub_rank * 2 / 3)),
        ("y", 1, 1, approx(0.05 + 0.85 * hub_rank / 3)),
    ]
