"""Helpers to compare Spark queries with their reference SQL, run by DuckDB on the same files."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from docketry.catalog import resolve_sql_dependencies, statement_for
from docketry.sources.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def _connect(input_dir):
    conn = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(input_dir) / f"{table_name}.parquet"
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return conn


def run_reference_sql(input_dir, sql):
    """Run `sql` in DuckDB and return its rows. It may reference the library's own SQL statements."""
    with _connect(input_dir) as conn:
        return conn.sql(resolve_sql_dependencies(sql)).fetchall()


def assert_matches_reference_sql(df, query, input_dir):
    """Assert that `df` has the same columns, types and values as the query's reference SQL."""
    with _connect(input_dir) as conn:
        result = conn.sql(statement_for(query))
        types = [str(dtype).lower() for dtype in result.types]
        assert df.dtypes == [
            (n, _SPARK_TYPES.get(t, t)) for n, t in zip(result.columns, types)
        ]
        expected = sorted(result.fetchall(), key=_exact_values)
    columns = [column.to_pylist() for column in df.toArrow().columns]
    actual = sorted(zip(*columns), key=_exact_values)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            _approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


def submit_comparisons(request, spark, input_dir):
    """Run the comparison for each selected `query` of a test class and return the completed futures.

    On small inputs, Spark's runtime is dominated by single-threaded query planning, so queries run
    concurrently. A query without reference SQL is only checked for an empty result, which suits
    empty input tables.
    """

    def compare(query):
        df = query(spark, input_dir)
        if statement_for(query):
            assert_matches_reference_sql(df, query, input_dir)
        else:
            assert df.collect() == []

    tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(6) as pool:
        queries = [test.callspec.params["query"] for test in tests]
        return {query: pool.submit(compare, query) for query in queries}


def _exact_values(row):
    return [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    ]


def _approx(value):
    return pytest.approx(value, rel=1e-9, abs=1e-9)
