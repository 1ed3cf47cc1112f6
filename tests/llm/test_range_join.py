import numpy as np
import pyarrow.parquet as pq
import pytest

from docketry.llm import queries
from docketry.llm.range_join import assign_cells, find_near_duplicate_vectors
from tests.llm.corpora import (
    collect_by_id,
    reference_connected_components,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(points, min_cosine):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(points), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(points)), zip(*np.nonzero(adjacency))
    )
    return {
        i: (adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(points))
    }


def outcome(df):
    return collect_by_id(df, "n_links", "component_id", "kept", key="vec_id")


@pytest.mark.parametrize("width, min_cosine", [(3, 0.998), (6, 0.95)])
def test_matches_brute_force_with_many_cells_and_tiles(
    spark, as_if_large, width, min_cosine
):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(1_500, width))
    points[:200] = points[700]
    points[200:500] = points[900] + rng.normal(size=(300, width)) / 50
    df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    result_df = find_near_duplicate_vectors(df, min_cosine, tile_rows=150)
    assert outcome(result_df) == brute_force_dedup(points, min_cosine)


def test_only_points_near_a_boundary_are_replicated():
    pivots = np.array([0.0, 1.0, 2.0])
    points = np.array([0.0, 0.45, 0.55, 0.9, 1.55])
    distances, pivot_distances = (
        abs(coords[:, None] - pivots) for coords in (points, pivots)
    )
    primary_cells, cell_mask = assign_cells(distances, pivot_distances, radius=0.1)
    assert primary_cells.tolist() == [0, 0, 1, 1, 2]
    assert [np.flatnonzero(row).tolist() for row in cell_mask] == [
        [0],
        [0],
        [0, 1],
        [1],
        [1, 2],
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = list(enumerate(invalid_vectors, 10))
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
    ]
    rows += [
        (4, [1.0, 2.0, 0.0]),
        (5, [2.0, 4.0, 0.1]),
        (5, [-1.0]),
        (None, [1.0, 2.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    expected_duplicates = {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
    expected_duplicates |= {4: (1, 4, True), 5: (1, 4, False)}
    assert outcome(result_df) == expected_duplicates | {
        i: (0, i, True) for i in range(10, 22)
    }


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_dedup(np.array(table["embedding"].to_pylist()), 0.95)
    assert (
        outcome(queries.embedding_duplicates(spark, str(data_dir / "sf0.1")))
        == expected
    )
