import duckdb
import pytest

from docketry.catalog import discover_queries, statement_for
from docketry.llm import queries


@pytest.mark.parametrize(
    "query", list(filter(statement_for, discover_queries(queries).values()))
)
def test_query_matches_its_sql_statement_in_duckdb(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        result = connection.sql(statement_for(query))
        columns = result.columns
        expected = sorted(result.fetchall())
    actual_df = query(spark, str(data_dir / "sf0.01"))
    assert actual_df.columns == columns
    assert sorted(actual_df.collect()) == expected
