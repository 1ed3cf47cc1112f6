"""Each stream processes out-of-order input over several micro-batches with injected failures, and
its final output must still match its reference SQL run on the full input."""

import random
import re
import time
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from docketry import SETTLEMENT, Inputs, Table, Warehouse
from docketry.operators.case_index import build_index_rows
from docketry.plans.queries import court_dimension_build
from docketry.sources.tables import TableNotBuiltError
from docketry.streaming import crawl, mentions, queries
from tests import awkward_data
from tests.builders import (
    append_parquet_file,
    make_case_file,
    document,
    make_mention,
    values,
    write_inputs,
)
from tests.comparison import assert_matches_reference_sql

STREAMING_INPUTS = ("case_files", "judge_mentions")


@pytest.fixture
def inputs(spark, tmp_path):
    static_tables = {
        name: rows
        for name, rows in awkward_data.tables().items()
        if name not in STREAMING_INPUTS
    }
    return Inputs(spark, write_inputs(tmp_path / "inputs", **static_tables))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def assert_recovers_from_failures(inputs, table, run_stream, query, columns=("*",)):
    """Check the output after three batches, failing once before a commit and once after."""
    original_publish = Table._publish
    tables = awkward_data.tables()

    def append_batch(batch_index):
        for name in STREAMING_INPUTS:
            shuffled_rows = random.Random(6).sample(tables[name], len(tables[name]))
            append_parquet_file(inputs.folder, name, shuffled_rows[batch_index::3])

    def run_with_failure(after_commit):
        def failing_publish(self, manifest):
            if after_commit or self.path != table.path:
                original_publish(self, manifest)
            if self.path == table.path:
                raise OSError("stopped by the test")

        with mock.patch.object(Table, "_publish", failing_publish):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_stream()

    append_batch(0)
    run_stream()
    append_batch(1)
    run_with_failure(after_commit=False)
    run_with_failure(after_commit=True)
    append_batch(2)
    run_stream()
    assert_matches_reference_sql(table.read().select(*columns), query, inputs.folder)


def test_daily_downloads_stream_recovers_from_failures(inputs, table, checkpoint):
    def run_stream():
        crawl.start_daily_downloads_stream(
            inputs.stream("case_files"), table, checkpoint
        )

    assert_recovers_from_failures(
        inputs, table, run_stream, queries.stream_daily_downloads
    )


def test_suit_counts_stream_recovers_from_failures(inputs, table, checkpoint):
    def run_stream():
        crawl.start_suit_counts_stream(
            inputs.stream("case_files"), SETTLEMENT, table, checkpoint
        )

    assert_recovers_from_failures(
        inputs, table, run_stream, queries.stream_current_suit_counts
    )


def test_file_judge_join_stream_recovers_from_failures(inputs, table, checkpoint):
    def run_stream():
        crawl.start_file_judge_join_stream(
            *map(inputs.stream, STREAMING_INPUTS), table, checkpoint
        )

    assert_recovers_from_failures(
        inputs, table, run_stream, queries.stream_files_with_judges
    )
    state_file_paths = values(
        Table(table.spark, f"{checkpoint}/files").read(), "file_path"
    )
    assert len(state_file_paths) == len(set(state_file_paths))


def test_case_judges_stream_recovers_from_failures(inputs, table, checkpoint):
    def run_stream():
        stream_df = inputs.stream("judge_mentions")
        mentions.start_case_judges_stream(
            stream_df, inputs["judge_crosswalk"], table, checkpoint
        )

    assert_recovers_from_failures(inputs, table, run_stream, queries.stream_case_judges)


def test_built_project_ingests_only_new_mentions(spark, tmp_path, checkpoint):
    tables = {
        "case_documents": [document("A")],
        "judge_mentions": [make_mention(5, "A", "J1")],
    }
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", **tables))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.global_index.replace(build_index_rows(inputs["case_documents"]))
    project = warehouse.project("pathways")
    project.build(warehouse.global_index, inputs)

    append_parquet_file(inputs.folder, "judge_mentions", [make_mention(2, "A", "J2")])
    stream_df = inputs.stream("judge_mentions")
    mentions.start_project_mentions_stream(
        stream_df, inputs["judge_crosswalk"], project, checkpoint
    )
    assert values(project.read("judges"), "mention_seq") == [2, 5]
    assert project.refresh(warehouse.global_index, inputs) == ["processed_judges"]
    assert values(project.read("processed_judges"), "judge_count_district_judge") == [2]


def test_rejects_existing_checkpoint_when_target_table_is_missing(
    spark, tmp_path, inputs, table, checkpoint
):
    crawl.start_daily_downloads_stream(inputs.stream("case_files"), table, checkpoint)
    missing_table = Table(spark, tmp_path / "elsewhere")
    with pytest.raises(TableNotBuiltError, match="new checkpoint"):
        crawl.start_daily_downloads_stream(
            inputs.stream("case_files"), missing_table, checkpoint
        )


def test_newer_download_retracts_previous_count(inputs, table, checkpoint):
    def process_batch(*files):
        append_parquet_file(inputs.folder, "case_files", files)
        crawl.start_suit_counts_stream(
            inputs.stream("case_files"), SETTLEMENT, table, checkpoint
        )
        return values(table.read(), "nature_suit_code", "cases")

    def make_version(file_number, downloaded_at, **fields):
        path = f"nord/json/2016/{file_number}.json"
        return make_case_file(
            "A", file_path=path, download_timestamp=downloaded_at, **fields
        )

    assert process_batch(make_version(1, "2022-01-02 00:00:00")) == [(440, 1)]
    recoded_file = make_version(0, "2022-01-02 00:00:00.5", nature_suit="190")
    assert process_batch(
        recoded_file, make_version(3, "2022-01-01"), make_version(4, None)
    ) == [(190, 1)]
    assert process_batch(make_version(5, "2022-01-03", terminating_date=None)) == []


def test_running_stream_removes_case_when_earlier_mention_arrives_late(
    inputs, table, checkpoint
):
    query = mentions.start_case_judges_stream(
        inputs.stream("judge_mentions"),
        inputs["judge_crosswalk"],
        table,
        checkpoint,
        "0 seconds",
    )

    def process_batch(*rows):
        append_parquet_file(inputs.folder, "judge_mentions", rows)
        query.processAllAvailable()
        return values(table.read(), "ucid", "judge_count_district_judge")

    try:
        assert process_batch(
            make_mention(5, "A", "J1"), make_mention(6, "B", "J1")
        ) == [("A", 1), ("B", 1)]
        assert process_batch(
            make_mention(1, "A", "J1", None), make_mention(2, "B", "J1", "Other")
        ) == [("B", 0)]
    finally:
        query.stop()


def test_case_judges_are_correct_after_each_micro_batch_of_single_run(
    inputs, table, checkpoint
):
    batches = [
        [make_mention(5, "A", "J1"), make_mention(6, "A", "J1")],
        [make_mention(7, "A", "J2"), make_mention(8, "B", "J1")],
        [make_mention(1, "A", "J1", "Magistrate Judge")],
    ]
    for rows in batches:
        append_parquet_file(inputs.folder, "judge_mentions", rows)
        time.sleep(0.02)
    snapshots, original_upsert = [], table.upsert

    def upsert_and_snapshot(*args, **kwargs):
        original_upsert(*args, **kwargs)
        snapshots.append(values(table.read(), "ucid", "judge_count_district_judge"))

    stream_df = inputs.stream("judge_mentions", files_per_batch=1)
    with mock.patch.object(table, "upsert", upsert_and_snapshot):
        query = mentions.start_case_judges_stream(
            stream_df, inputs["judge_crosswalk"], table, checkpoint
        )
    # The first snapshot is empty because the input table starts with an empty file.
    assert snapshots == [[], [("A", 1)], [("A", 2), ("B", 1)], [("A", 1), ("B", 1)]]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [3]


def test_crawl_stream_plans_have_no_python_udfs(spark, inputs, table, checkpoint):
    files_df = inputs.stream("case_files")
    courts_df = court_dimension_build(spark, inputs.folder)
    with mock.patch.object(crawl, "run_stream") as mock_run_stream:
        crawl.start_index_stream(files_df, courts_df, table, table, checkpoint)
        crawl.start_daily_downloads_stream(files_df, table, checkpoint)
        crawl.start_suit_counts_stream(files_df, SETTLEMENT, table, checkpoint)
        crawl.start_file_judge_join_stream(
            files_df, inputs.stream("judge_mentions"), table, checkpoint
        )
    plans = [
        str(call.args[0]._jdf.queryExecution().analyzed())
        for call in mock_run_stream.call_args_list
    ]
    assert len(plans) == 4 and not re.search("Python|Pandas|Arrow", " ".join(plans))


def test_late_mention_does_not_widen_sequence_range_filter(spark):
    batch_df = spark.range(99_990, 100_000).union(spark.range(7, 8)).toDF("mention_seq")
    stored_df = spark.range(100_000).toDF("mention_seq")
    assert values(stored_df.where(mentions.in_sequence_ranges(batch_df))) == values(
        batch_df
    )
