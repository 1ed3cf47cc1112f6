"""Compare the approximate reports with exact results."""

import bisect
from collections import Counter

import pytest

from docketry.reports import parties, queries
from tests.builders import values
from tests.comparison import run_reference_sql


@pytest.fixture(params=["generated", "awkward"])
def folder(request, data_dir, awkward_dir):
    return str(data_dir / "sf0.1") if request.param == "generated" else awkward_dir


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = run_reference_sql(
        folder,
        """-- uses: listed_parties
        SELECT ['court', 'circuit', '', 'total'][1 + grouping(circuit, court)], circuit, court,
            count(*), count(DISTINCT p.name)
        FROM listed_parties p
        JOIN case_documents USING (file_path)
        LEFT JOIN courts ON court = abbreviation
        WHERE p.name IS NOT NULL
        GROUP BY ROLLUP (circuit, court)""",
    )
    actual = {
        row[:3]: row[3:]
        for row in values(queries.approx_distinct_litigants(spark, folder))
    }
    assert actual == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05, abs=2)) for row in exact_rows
    }


def test_entry_age_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = run_reference_sql(
        folder,
        """-- uses: docket_entries, global_index_build
        SELECT court, case_type, list_sort(list(day - filing_date))
        FROM docket_entries JOIN global_index_build USING (file_path)
        WHERE day - filing_date IS NOT NULL
        GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in values(queries.approx_entry_age_quantiles(spark, folder))
    }
    assert len(actual) == len(exact_rows)
    for court, case_type, ages in exact_rows:
        entry_count, *estimates = actual[court, case_type]
        assert entry_count == len(ages)
        for quantile, age in zip((0.5, 0.9, 0.99), estimates):
            assert age in ages
            assert bisect.bisect_left(ages, age) <= (quantile + 0.005) * entry_count
            assert bisect.bisect_right(ages, age) >= (quantile - 0.005) * entry_count


@pytest.mark.parametrize("one_in", [1_000, 200])
def test_frequent_counsel_includes_all_heavy_hitters_and_no_rare_names(
    spark, folder, one_in
):
    counsel_sql = (
        "-- uses: listed_parties\nSELECT unnest(counsel_names) FROM listed_parties"
    )
    exact_counts = Counter(
        name for (name,) in run_reference_sql(folder, counsel_sql) if name is not None
    )
    threshold = exact_counts.total() / one_in
    documents_df = spark.read.parquet(f"{folder}/case_documents.parquet").repartition(5)
    actual = values(parties.estimate_frequent_counsel(documents_df, one_in))
    assert {name for name, *_ in actual} >= {
        name for name in exact_counts if exact_counts[name] >= threshold
    }
    for name, estimate, total in actual:
        assert total == exact_counts.total()
        assert exact_counts[name] >= threshold / 2
        assert abs(estimate - exact_counts[name]) <= threshold / 2
