"""Tests that the number of rows held per task stays bounded when building many projects at once."""

from unittest import mock

import pyarrow.parquet as pq

from docketry import Scope, Table, Warehouse
from tests.builders import document, make_input_df, make_index_df, make_mention, values
from tests.costs import recorded_stages


def test_partitioned_write_does_not_buffer_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    df = spark.range(0, 100_000, 1, 1).selectExpr("id", "string(id % 32) AS part")
    with recorded_stages(spark) as stages:
        table.replace(df, partition_by=["part"])
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert values(table.read().groupBy("part").count(), "count") == 32 * [3_125]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_task_count_scales_with_mentions_despite_skewed_case(
    spark, tmp_path, as_if_large
):
    projects = Warehouse(spark, tmp_path, {"all": Scope()}).defined_projects()
    projects.select_cases(
        make_index_df(spark, *(document(f"case {n}") for n in range(500)))
    )
    mentions = [
        make_mention(n, f"case {n % 500 if n % 2 else 0}", "J1") for n in range(4_000)
    ]
    with mock.patch("docketry.plans.projects._MENTIONS_PER_TASK", 200):
        projects.extract_mentions(
            make_input_df(spark, "judge_mentions", mentions),
            make_input_df(spark, "judge_crosswalk", []),
        )
    assert values(projects.read("judges", "all"), "mention_seq") == list(range(4_000))
    files = (tmp_path / "defined_projects/judges").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 500


def test_writes_all_projects_when_count_exceeds_concurrent_writer_limit(
    spark, tmp_path
):
    scopes = {f"study {n:02}": Scope() for n in range(40)}
    projects = Warehouse(spark, tmp_path, scopes).defined_projects()
    projects.select_cases(make_index_df(spark, document("A"), document("B")))
    stored_rows = values(projects.read("case_index"), "cohort_name", "ucid")
    assert stored_rows == [(name, ucid) for name in scopes for ucid in "AB"]
