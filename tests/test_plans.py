"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from docketry import SETTLEMENT, Inputs, Table
from docketry.operators import crawl, judges
from docketry.operators.case_index import (
    get_current_cases,
    build_index_rows,
    with_courts,
)
from docketry.plans.queries import court_dimension_build
from docketry.reports import queries
from docketry.sources.scratch import materialize
from tests.builders import settings


@pytest.fixture
def inputs(spark, data_dir):
    return Inputs(spark, data_dir / "sf0.001")


def explain_plan(df):
    with settings(df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}):
        return df._sc._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )


def get_read_schemas(df):
    return " ".join(re.findall("ReadSchema: .*", explain_plan(df)))


def test_indexing_avoids_shuffles_python_udfs_and_reading_docket_text(spark, inputs):
    courts_df = materialize(court_dimension_build(spark, inputs.folder))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index_df = with_courts(build_index_rows(inputs["case_documents"]), courts_df)
        assert "BroadcastHashJoin" in explain_plan(index_df)
    assert not re.search(r"\bExchange|Python|Arrow", explain_plan(index_df))
    assert "docket_text" not in get_read_schemas(index_df)


def test_report_prunes_unused_columns(spark, inputs):
    read_schemas = get_read_schemas(queries.filing_surges(spark, inputs.folder))
    assert not re.search("docket|parties|case_name", read_schemas)


@pytest.mark.parametrize(
    "query", [queries.docket_order_audit, queries.docket_entry_timing]
)
def test_docket_dates_are_parsed_once_without_shuffle(
    spark, inputs, as_if_large, query
):
    plan = explain_plan(query(spark, inputs.folder))
    assert "Exchange" not in plan
    assert plan.count("find_in_set") == 1


def test_scope_predicate_is_pushed_down_to_index_scan(spark, tmp_path, inputs):
    index = Table(spark, tmp_path)
    index.replace(build_index_rows(inputs["case_documents"]))
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", explain_plan(index.read().filter(SETTLEMENT.predicate()))
    )
    for column in ("case_type", "filing_date", "is_closed", "nature_suit_code"):
        assert f"({column}," in pushed_filters


def test_cases_are_partially_deduplicated_before_shuffle(inputs):
    plan = explain_plan(
        get_current_cases(build_index_rows(inputs["case_documents"]), SETTLEMENT)
    )
    assert "row_number(), 1, Partial" in plan


def test_mentions_are_aggregated_without_a_window(inputs):
    plan = explain_plan(
        judges.case_judges(judges.get_first_mentions(inputs["judge_mentions"]))
    )
    assert "partial_min" in plan
    assert "Window" not in plan


def test_file_text_is_not_shuffled(inputs, as_if_large):
    index_df = crawl.filter_accepted(
        crawl.index_and_deduplicate_files(inputs["case_files"])
    ).drop("extra_fields")
    plan = explain_plan(index_df.filter(SETTLEMENT.predicate()))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "file_text" not in shuffle_input
    assert plan.count("from_json") == 2
