from unittest import mock

import pytest

from docketry import PATHWAYS, SETTLEMENT, Inputs, Project, Scope, Table, Warehouse
from docketry.operators.case_index import build_index_rows
from docketry.plans.projects import TABLES, ScopeChangedError, UnknownProjectError
from docketry.sources.tables import TableNotBuiltError
from tests.builders import (
    make_biography,
    document,
    make_docket_entries,
    make_index_df,
    make_mention,
    values,
    write_inputs,
)

SUMMARY_COLUMNS = [
    "ucid",
    "judge_count_district_judge",
    "judge_count_magistrate_judge",
    "judge_label",
    "fjc_nid",
    "fjc_position_used",
]
EXPECTED_SETTLEMENT_ROWS = [
    ("A", 1, 1, "Article III Judge", 1, 2),
    ("B", 1, 0, "District Judge", 1, None),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("inputs"),
        case_documents=[
            document("A"),
            document("A", file_path="copy", docket=make_docket_entries("2016-01-04")),
            document(
                "A",
                file_path="reopened",
                terminating_date=None,
                docket=make_docket_entries("1/1/2019"),
            ),
            document("B", docket=[]),
            document("open", terminating_date=None),
            document("uncounted"),
            document(None),
        ],
        judge_mentions=[
            make_mention(1, "A", "J1", "Article III Judge", assigned=True),
            make_mention(2, "A", "J2", "Magistrate Judge", assigned=True),
            make_mention(3, "A", "J1", "Nondescript Judge"),
            make_mention(4, "B", "J1", assigned=True),
            make_mention(5, "uncounted", None, "Ambiguous", assigned=True),
            make_mention(6, "open", "J3", "Special Master"),
            make_mention(7, None, "J1"),
            make_mention(8, "B", "J4", "DISTRICT JUDGE"),
        ],
        judge_crosswalk=[{"sjid": "J1", "nid": 1}, {"sjid": "J2"}],
        judge_bios=[
            make_biography(
                1, "2010-01-01", "2005-01-01", None, "2016-06-02", None, "1/1/2011"
            )
        ],
    )
    return Inputs(spark, input_dir)


@pytest.fixture
def warehouse(spark, tmp_path, inputs):
    scopes = {
        "closed": SETTLEMENT,
        "../all": PATHWAYS,
        "empty": Scope(case_type="none"),
    }
    warehouse = Warehouse(spark, tmp_path, scopes)
    warehouse.global_index.replace(build_index_rows(inputs["case_documents"]))
    return warehouse


def fail_before_commit(table):
    """Return a patch that interrupts the job after the table's files are written, before commit."""
    original_publish = Table._publish

    def publish_or_interrupt(self, manifest):
        if self.path == table.path:
            raise KeyboardInterrupt
        original_publish(self, manifest)

    return mock.patch.object(Table, "_publish", publish_or_interrupt)


def test_unknown_project_raises(spark, tmp_path):
    with pytest.raises(UnknownProjectError, match="pathways, settlement"):
        Warehouse(spark, tmp_path).project("typo")


def test_project_name_cannot_cause_path_traversal(spark, tmp_path):
    project = Warehouse(spark, tmp_path, {"../up": Scope()}).project("../up")
    assert ".." not in project.case_index.path


def test_built_tables_are_reused_until_reset(spark, tmp_path, warehouse, inputs):
    index = warehouse.global_index
    project_dir = tmp_path / "study"
    assert Project(spark, project_dir, PATHWAYS).build(index, inputs) == list(TABLES)
    narrowed_project = Project(spark, project_dir, SETTLEMENT)
    assert narrowed_project.build(index, inputs) == []
    with pytest.raises(ScopeChangedError, match="reset"):
        narrowed_project.refresh(index, inputs)
    assert (
        "judge_count_special_master"
        in narrowed_project.read("processed_judges").columns
    )

    assert narrowed_project.build(index, inputs, reset=True) == list(TABLES)
    assert values(narrowed_project.read("judges"), "mention_seq") == [1, 2, 3, 4, 5, 8]
    assert (
        values(narrowed_project.read("processed_judges"), *SUMMARY_COLUMNS)
        == EXPECTED_SETTLEMENT_ROWS
    )

    narrowed_project.extract_mentions(
        inputs["judge_mentions"], inputs["judge_crosswalk"]
    )
    with pytest.raises(TableNotBuiltError, match="out of date"):
        narrowed_project.read("processed_judges")
    assert narrowed_project.build(index, inputs) == ["processed_judges"]


def test_build_resumes_after_interruption_at_each_table(warehouse, inputs):
    project = warehouse.project("settlement")
    for num_built, name in enumerate(TABLES):
        with fail_before_commit(project.tables[name]), pytest.raises(KeyboardInterrupt):
            project.build(warehouse.global_index, inputs)
        assert project.built_tables() == list(TABLES[:num_built])
    assert project.build(warehouse.global_index, inputs) == ["processed_judges"]
    assert project.read("judges").count() == 6
    assert (
        values(project.read("processed_judges"), *SUMMARY_COLUMNS)
        == EXPECTED_SETTLEMENT_ROWS
    )


def test_refresh_interrupted_at_each_table_matches_full_rebuild(
    spark, warehouse, inputs
):
    index = warehouse.global_index
    project = warehouse.project("settlement")
    project.build(index, inputs)
    updated_documents = [
        document("A", docket=make_docket_entries("2016-07-01")),
        document("B", terminating_date=None),
        document("open"),
    ]
    index.upsert(make_index_df(spark, *updated_documents), ["ucid"])
    index.append(make_index_df(spark, document(None, file_path="another without id")))

    for name in TABLES:
        with fail_before_commit(project.tables[name]), pytest.raises(KeyboardInterrupt):
            project.refresh(index, inputs)
    assert project.refresh(index, inputs) == ["processed_judges"]
    assert project.refresh(index, inputs) == []

    rebuilt_project = warehouse.project("closed")
    rebuilt_project.build(index, inputs)
    for name in TABLES:
        expected_df = rebuilt_project.read(name)
        assert values(project.read(name), *expected_df.columns) == values(expected_df)
    columns = ["ucid", "fjc_position_used", "judge_count_special_master"]
    assert values(project.read("processed_judges"), *columns) == [
        ("A", 4, 0),
        ("open", None, 1),
    ]


def test_projects_built_together_can_be_read_individually(warehouse, inputs):
    projects = warehouse.defined_projects()
    projects.build(warehouse.global_index, inputs)
    assert (
        values(projects.read("processed_judges", "closed"), *SUMMARY_COLUMNS)
        == EXPECTED_SETTLEMENT_ROWS
    )
    assert (
        values(projects.read("processed_judges", "../all"), *SUMMARY_COLUMNS)[0][-1]
        == 4
    )
    for name in TABLES:
        empty_df = projects.read(name, "empty")
        assert (empty_df.count(), empty_df.columns) == (
            0,
            projects.read(name, "closed").columns,
        )
    with pytest.raises(UnknownProjectError):
        projects.read("judges", "typo")
    warehouse.scopes["added later"] = Scope()
    assert warehouse.defined_projects().built_tables() == []
