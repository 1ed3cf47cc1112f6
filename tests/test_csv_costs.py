"""Check that assigning row numbers to a CSV export needs no extra scan after parsing."""

import pytest

from docketry.operators.rows import estimate_source_bytes
from docketry.sources import deliveries
from tests.builders import settings, values
from tests.costs import recorded_stages

HEADER = "SJID,UCID,Judge_Label,_entity_extraction_method,Docket_Source\n"


def write_csv_files(directory, sjids_by_file):
    directory.mkdir(parents=True, exist_ok=True)
    for name, sjids in sjids_by_file.items():
        (directory / name).write_text(
            HEADER + "".join(f"{sjid},A,L,M,S\n" for sjid in sjids)
        )
    return str(directory)


@pytest.mark.parametrize("line_breaks", [False, True])
def test_loading_reads_each_row_once(spark, tmp_path, line_breaks):
    path = write_csv_files(
        tmp_path, {"a.csv": range(1, 2_001), "b.csv": range(2_001, 10_001)}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        with recorded_stages(spark) as stages:
            mentions_df = deliveries.read_mentions_csv(
                spark, path, quoted_line_breaks=line_breaks
            )
    assert sum(stage.inputRecords() for stage in stages) < 10_100
    assert values(mentions_df, "mention_seq", "sjid") == [
        (n, str(n)) for n in range(1, 10_001)
    ]
    assert 0 < estimate_source_bytes(mentions_df) < 1 << 20


@pytest.mark.parametrize("line_breaks", [False, True])
def test_preserves_order_of_nulls_and_duplicates_with_unusual_paths(
    spark, tmp_path, line_breaks
):
    sjids_by_file = {
        "a b": ["J1", "J1", ""],
        "a%20b": [],
        "a+b": ["N/A"],
        "a=b": ["J2", "J1"],
    }
    path = write_csv_files(tmp_path / (200 * "x") / (200 * "y"), sjids_by_file)
    single_task_session = spark.newSession()
    single_task_session.conf.set("spark.sql.files.minPartitionNum", 1)
    mentions_df = deliveries.read_mentions_csv(
        single_task_session, path, quoted_line_breaks=line_breaks
    )
    expected = ["J1", "J1", None, None, "J2", "J1"]
    assert values(mentions_df, "mention_seq", "sjid") == list(
        enumerate(expected, start=1)
    )


def test_reads_empty_export_without_changing_session_config(spark, tmp_path):
    config_keys = [
        "spark.sql.sources.useV1SourceList",
        "spark.sql.parquet.aggregatePushdown",
    ]
    original_values = list(map(spark.conf.get, config_keys))
    assert (
        deliveries.read_mentions_csv(
            spark, write_csv_files(tmp_path, {"a.csv": []})
        ).collect()
        == []
    )
    assert list(map(spark.conf.get, config_keys)) == original_values


def test_compacts_small_files(spark, tmp_path):
    path = write_csv_files(tmp_path, {f"{n:02}.csv": [n] for n in range(1, 31)})
    mentions_df = deliveries.read_mentions_csv(spark, path)
    assert values(mentions_df, "mention_seq", "sjid") == [
        (n, str(n)) for n in range(1, 31)
    ]
    assert len(mentions_df.inputFiles()) < 10
