import pytest
from pyspark.sql.functions import explode, expr

from docketry import PATHWAYS, SETTLEMENT, Inputs, Scope, Table
from docketry.operators import case_index, cohorts
from docketry.plans.global_index import index_archive
from tests import builders
from tests.builders import (
    make_courts_df,
    parse_iso_date,
    document,
    make_docket_entries,
    make_input_df,
    make_index_df,
    make_party,
    values,
)


@pytest.fixture(scope="module")
def example(spark):
    index_df = make_index_df(
        spark,
        document(
            "A",
            filing_date="01/01/2016",
            docket=make_docket_entries("2016-01-01", "2016-07-01", "2016-06-01"),
            parties=[
                make_party("Ann Roe", "plaintiff", "ANN ROE"),
                make_party("Acme", "defendant", "Bo"),
            ],
        ),
        document(
            "B",
            court="sud",
            filing_date="2017-12-31",
            terminating_date=None,
            case_flags=["CLOSED"],
            nature_suit=None,
            docket=[],
            parties=[make_party(None, "defendant", None)],
        ),
        document(
            "C",
            court=None,
            terminating_date="unknown",
            case_flags=["CLOSED_APPEAL", "closed", None],
            nature_suit="220 Foreclosure",
            docket=make_docket_entries("2016-05-05", "sealed"),
            parties=None,
        ),
        document("D", filing_date="not a date", docket=None, parties=[None]),
        document(
            "E",
            nature_suit="710 Labor",
            parties=[
                make_party("Bo"),
                make_party("Cy", "defendant", "Bo", "Cy "),
                make_party("Di", "Defendant"),
            ],
        ),
    )
    return case_index.with_courts(index_df, make_courts_df(spark))


def test_last_entry_date_is_selected_by_position(example):
    assert values(
        example.filter("ucid < 'E'"), "ucid", "last_entry_date", "num_entries"
    ) == [
        ("A", parse_iso_date("2016-06-01"), 3),
        ("B", None, 0),
        ("C", None, 2),
        ("D", None, 0),
    ]


def test_party_features_are_never_null(example):
    columns = [
        "ucid",
        "has_pro_se_party",
        "num_plaintiffs",
        "num_defendants",
        "num_parties",
    ]
    assert values(example, *columns) == [
        ("A", True, 1, 1, 2),
        ("B", False, 0, 1, 1),
        ("C", False, 0, 0, 0),
        ("D", False, 0, 0, 1),
        ("E", False, 1, 1, 3),
    ]


def test_is_closed_requires_parseable_date_or_exact_flag(example):
    assert values(example.filter("NOT is_closed"), "ucid") == ["C"]


def test_is_closed_uses_substring_match_for_string_flags(spark):
    documents_df = make_input_df(
        spark, "case_documents", [document("A", terminating_date=None)]
    )
    flags = explode(expr("array('JURY, CLOSED_APPEAL', 'closed', '', null)"))
    index_df = case_index.build_index_rows(documents_df.withColumn("case_flags", flags))
    assert values(index_df, "case_flags", "is_closed") == [
        ([], False),
        (["JURY", "CLOSED_APPEAL"], True),
        (["closed"], False),
        (None, False),
    ]


def test_nature_suit_code_parses_first_token_as_integer(spark):
    codes = {"440 X": 440, " \t0440\tX": 440, "440": 440, "440: X": None}
    codes |= {"4.0": None, "X 440": None, "": None, "9" * 30: None}
    index_df = make_index_df(
        spark, *(document("A", nature_suit=text) for text in codes)
    )
    assert dict(values(index_df, "nature_suit", "nature_suit_code")) == codes


def test_court_data_is_null_for_unknown_courts_and_missing_counts(example):
    columns = ["ucid", "district", "pending_cases_civil", "pending_cases_criminal"]
    assert values(example.filter("ucid < 'D'"), *columns) == [
        ("A", "Northern", 150, 30),
        ("B", "Southern", None, 7),
        ("C", None, None, None),
    ]


def test_uses_first_caseload_row_per_court(spark):
    lines = ['"old ","1,200",12.0', "old,1,1", "NORD,5,5", "gone,1,1", "sud", ""]
    courts_df = make_courts_df(spark, builders.CASELOAD[:5] + lines)
    assert values(
        courts_df, "court", "pending_cases_civil", "pending_cases_criminal"
    ) == [
        ("nord", None, None),
        ("old", None, 12),
        ("sud", None, None),
    ]


@pytest.mark.parametrize(
    ("scope", "selected"),
    [
        (Scope(), "ABCDE"),
        (
            Scope(
                case_type="",
                closed_only=None,
                exclude_courts=None,
                exclude_nos_codes=[],
            ),
            "ABCDE",
        ),
        (Scope(case_type="CV"), ""),
        (Scope(min_date="2017-12-31 18:00"), "B"),
        (Scope(max_date="January 1, 2016"), "A"),
        (Scope(closed_only=True), "ABDE"),
        (Scope(exclude_courts=["nord", None]), "BC"),
        (Scope(exclude_nos_codes=[440, 710]), "BC"),
        (PATHWAYS, "ABCE"),
        (SETTLEMENT, "ABE"),
    ],
)
def test_scope_predicate_selects_expected_cases(example, scope, selected):
    assert "".join(values(example.filter(scope.predicate()), "ucid")) == selected


def test_exclude_courts_rejects_bare_string():
    with pytest.raises(TypeError, match="list"):
        Scope(exclude_courts="nord")


def test_exceeding_max_cohorts_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(cohorts, "MAX_COHORTS", 1)
    with pytest.raises(ValueError, match="cohorts"):
        cohorts.load_scopes(
            make_input_df(spark, "cohort_scopes", [{"cohort_name": n} for n in "ab"])
        )


def test_latest_document_is_selected_before_scope_filter(spark):
    index_df = make_index_df(
        spark,
        document("reopened"),
        document("reopened", download_timestamp="2021-01-01", terminating_date=None),
        document("tied", file_path="a"),
        document("tied", file_path="b"),
        document("tied", file_path="c", download_timestamp="unknown"),
        document(None),
    )
    current_df = case_index.get_current_cases(index_df, SETTLEMENT)
    assert values(current_df, "ucid", "file_path", "duration_days") == [
        ("tied", "b", 149)
    ]


def test_stored_index_keeps_unknown_fields_and_drops_payload_columns(spark, tmp_path):
    archive_path = f"{tmp_path}/case_documents.parquet"
    make_input_df(spark, "case_documents", [document("A")]).write.parquet(archive_path)
    newer_df = make_input_df(spark, "case_documents", [document("B")])
    newer_df.selectExpr("*", "7 AS priority", "'own' AS circuit").write.parquet(
        archive_path, mode="append"
    )
    index_table = Table(spark, tmp_path / "index")
    index_archive(
        Inputs(spark, tmp_path).whole_documents(), make_courts_df(spark), index_table
    )
    assert values(
        index_table.read(), "ucid", "priority", "circuit", "document_circuit"
    ) == [
        ("A", None, "First", None),
        ("B", 7, "First", "own"),
    ]
    assert not {"docket", "parties", "is_multi", "download_url"} & set(
        index_table.read().columns
    )


def test_strict_dates_allows_missing_and_rejects_unparseable_dates(spark, tmp_path):
    index_table = Table(spark, tmp_path)
    missing_dates_df = make_input_df(
        spark,
        "case_documents",
        [document("A", filing_date=" ", docket=make_docket_entries(None))],
    )
    index_archive(
        missing_dates_df, make_courts_df(spark), index_table, strict_dates=True
    )
    invalid_dates_df = make_input_df(
        spark,
        "case_documents",
        [document("B", docket=make_docket_entries("1/1/16", "N/A"))],
    )
    with pytest.raises(
        case_index.UnreadableDateError, match="B.json: last_entry_date is 'N/A'"
    ):
        index_archive(
            invalid_dates_df, make_courts_df(spark), index_table, strict_dates=True
        )
    assert values(index_table.read(), "ucid") == ["A"]
