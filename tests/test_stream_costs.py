"""Tests that the file-judge stream join reads its state once per batch, or never if it is empty."""

from unittest import mock

import pytest

from docketry import Inputs, Table
from docketry.streaming import crawl, runner
from tests.builders import (
    append_parquet_file,
    make_case_file,
    make_delivery,
    make_mention,
    settings,
    values,
    write_inputs,
)
from tests.costs import recorded_stages


@pytest.fixture
def matches(spark, tmp_path):
    return Table(spark, tmp_path / "matches")


@pytest.fixture
def deliver(spark, tmp_path, matches, as_if_large):
    """Return a function that processes one micro-batch and returns the Spark stages it ran."""
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs"))
    stages = []

    def run_stream_with_metrics(stream_df, mode, write_batch, *args):
        def write_batch_with_metrics(*batch_args):
            with recorded_stages(spark) as batch_stages:
                write_batch(*batch_args)
            stages[:] = [stage for stage in batch_stages if stage.numCompleteTasks()]

        return runner.run_stream(stream_df, mode, write_batch_with_metrics, *args)

    def process_batch(files, mentions):
        append_parquet_file(inputs.folder, "case_files", files)
        append_parquet_file(inputs.folder, "judge_mentions", mentions)
        streams = map(inputs.stream, ("case_files", "judge_mentions"))
        with mock.patch.object(crawl, "run_stream", run_stream_with_metrics):
            crawl.start_file_judge_join_stream(
                *streams, matches, str(tmp_path / "checkpoint")
            )
        return stages

    return process_batch


def make_download(ucid, file_number):
    return make_case_file(ucid, file_path=f"nord/json/2016/{file_number}.json")


def make_assignment(mention_seq, ucid, sjid="J1"):
    return make_mention(mention_seq, ucid, sjid, assigned=True)


def test_first_batch_skips_state_lookups(deliver):
    with mock.patch("docketry.operators.joins._PUSHED_KEYS", 0):
        stages = deliver([make_download("A", 1)], [make_assignment(1, "A")])
    # One stage each for the input, the hot keys, both join sides, and both state tables.
    assert sum(stage.inputRecords() > 0 for stage in stages) <= 6


def test_subsequent_batch_reads_state_once(deliver, matches):
    deliver(
        [make_download("A", n) for n in range(500)],
        [make_assignment(n, "B") for n in range(500)],
    )
    stages = deliver([make_download("B", 500)], [make_assignment(500, "A")])
    assert matches.read().count() == 1_000
    assert sum(stage.inputRecords() for stage in stages) < 1_200


def test_skewed_join_key_is_split_across_tasks(spark, deliver, matches):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deliver([make_download("A", 1)], [make_assignment(n, "A") for n in range(200)])
    assert values(matches.read(), "mention_seq") == list(range(200))
    assert matches.read().selectExpr("input_file_name()").distinct().count() > 1


@pytest.mark.parametrize("pushed_keys", [0, 1_000])
def test_handles_nulls_duplicates_and_empty_batches(deliver, matches, pushed_keys):
    # The malformed file is synthetic test data.
    invalid_files = [
        make_download(None, 8),
        make_delivery("nord/json/2016/9.json", '{"ucid": "A"'),
    ]
    with mock.patch("docketry.operators.joins._PUSHED_KEYS", pushed_keys):
        deliver(
            2 * [make_download("A", 1)] + invalid_files,
            2 * [make_assignment(1, "B", None), make_assignment(2, None)],
        )
        deliver([], [])
        deliver(
            [make_download("A", 1), make_download("B", 2), *invalid_files],
            [make_assignment(3, "B")],
        )
        deliver([], 2 * [make_assignment(4, "A")])
    assert values(matches.read(), "mention_seq", "file_path", "sjid") == [
        (1, "nord/json/2016/2.json", None),
        (3, "nord/json/2016/2.json", "J1"),
        (4, "nord/json/2016/1.json", "J1"),
    ]
