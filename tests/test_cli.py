import json

import pytest

from docketry.cli import main
from tests.builders import (
    make_case_file,
    make_delivery,
    document,
    make_mention,
    values,
    write_inputs,
    write_tree,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    inputs_dir = write_inputs(
        tmp_path / "inputs",
        case_documents=[
            *map(document, "AB"),
            document("C", nature_suit="190", court="sud"),
        ],
        case_files=[
            make_case_file("B", terminating_date=None),
            make_case_file("D", nature_suit="110"),
        ],
        judge_mentions=[
            make_mention(1, "A", "J1", assigned=True),
            make_mention(2, "D", "J1"),
        ],
        cohort_scopes=None,
    )
    scope = {
        "cohort_name": "south",
        "min_date": "2016-01-01",
        "exclude_courts": ["nord"],
    }
    (tmp_path / "inputs/cohort_scopes.json").write_text(json.dumps([scope], indent=2))

    def run_cli(*args):
        main(
            ["--inputs", inputs_dir, "--warehouse", f"{tmp_path}/out", *map(str, args)],
            spark,
        )
        return capsys.readouterr().out

    return run_cli


def test_builds_refreshes_and_exports_project_from_archive(spark, tmp_path, run):
    assert "3 rows" in run("index")
    run("export", tmp_path / "csv")
    assert "3 rows" in run("index", "--csv", tmp_path / "csv/global_index.csv")
    assert run("build", "settlement") == "wrote case_index, judges, processed_judges\n"
    assert run("build", "settlement") == "nothing to do\n"
    assert run("suits", "settlement") == "440: 2\n190: 1\n"

    assert run("merge", "january") == "inserted: 1\nkept: 2\nupdated: 1\n"
    run("refresh", "settlement")
    run("compact", "current_index")
    assert run("refresh", "settlement") == "nothing to do\n"
    assert run("suits", "settlement") == "110: 1\n190: 1\n440: 1\n"
    run("export", tmp_path / "csv", "--project", "settlement")
    exported_df = spark.read.csv(f"{tmp_path}/csv/processed_judges.csv", header=True)
    assert values(exported_df, "ucid") == ["A", "D"]


def test_builds_scope_file_projects_from_case_tree(tmp_path, run):
    files = [
        make_case_file("A", court="sud"),
        make_case_file("B"),
        make_delivery("sud/json/2016/x.json", ""),
    ]
    assert "1 files set aside" in run(
        "index", "--case-root", write_tree(tmp_path / "tree", files)
    )
    assert "1 files set aside" in run(
        "archive", tmp_path / "tree", tmp_path / "archive"
    )
    run("build")
    assert run("suits", "south") == "440: 1\n"


def test_report_and_stream_commands_write_tables(run):
    assert "reports/time_to_termination: 2 rows" in run("report", "time_to_termination")
    assert "streams/daily_downloads: 1 rows" in run("stream", "daily_downloads")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["build", "typo"], "unknown project 'typo'"),
        (["suits", "south"], "missing or out of date"),
    ],
)
def test_user_errors_exit_with_message_on_stderr(run, capsys, arguments, message):
    with pytest.raises(SystemExit, match="1"):
        run(*arguments)
    assert message in capsys.readouterr().err
