"""Near-duplicate embedding detection using an exact, pivot-partitioned range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
vector is assigned to the cell of its nearest pivot (its home cell) and replicated to other cells
where the triangle inequality cannot rule out a match. Cells are then joined independently, with
large cells split into tiles (based on Das Sarma et al., "ClusterJoin").

The choice of pivots affects only performance. Pruning works well on clustered vectors. When vectors
are spread uniformly over many dimensions, most cells are adjacent, and the cost of this or any
other exact join approaches that of an all-pairs comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, xxhash64

from docketry.llm.arrays import union_components, lengths_to_offsets, concat_ranges
from docketry.llm.components import find_min_components
from docketry.llm.corpus import deduplicate_by_id
from docketry.llm.layout import tiles
from docketry.llm.staging import Stage, staging, store
from docketry.operators.joins import skew_join

# Limits on the number of sampled vectors and leading dimensions used to fit the pivots.
PIVOT_SAMPLE_SIZE = 16_384
MAX_PIVOT_DIMENSIONS = 1_024
MAX_PIVOTS = 2_048

# Widens cell boundaries by more than the floating-point rounding error in a distance.
_DISTANCE_TOLERANCE = 1e-6
_ROWS_PER_MATMUL = 256
_IS_VALID_VECTOR = """exists(vector, x -> x != 0)
    AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"""


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, tile_rows: int = 4096
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each `vec_id` and `embedding`.

    Two vectors are linked if their double-precision cosine similarity is at least `min_cosine`.
    Each connected component is identified by its smallest id, which is the row marked `kept`. Links
    are counted within each tile without materializing an edge table, and identical vectors are
    deduplicated before the join.

    Null, empty and zero vectors have no links, nor do vectors with a null or non-finite element.
    Vectors of different lengths are never linked. Null and duplicate ids are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    vectors = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vectors = vectors.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>) AS vector"
    )
    with staging(vectors.sparkSession) as stage:
        by_vector = vectors.filter(_IS_VALID_VECTOR).groupBy("vector")
        distinct_vectors = stage(
            by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        matches = stage(_join_cells(distinct_vectors, min_cosine, tile_rows, stage))
        neighbor_counts = matches.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        components = find_min_components(
            matches.selectExpr("node source", "leader target"), stage
        )
        linked_vectors = stage(
            distinct_vectors.join(neighbor_counts, "node", "left")
            .join(components, "node", "left")
            .selectExpr(
                "vector",
                "copies - 1 + coalesce(partners, 0) AS n_links",
                "coalesce(component, node) AS component_id",
            )
            .filter("n_links > 0")
        )
        return store(
            skew_join(
                vectors, linked_vectors, ["vector"], "left", spread_by="vec_id"
            ).selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "coalesce(component_id = vec_id, true) AS kept",
            )
        )


def _join_cells(
    vectors: DataFrame, min_cosine: float, tile_rows: int, stage: Stage
) -> DataFrame:
    """Return each linked `node`'s neighbor count (`partners`) and root (`leader`) per tile."""
    radius = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
    pivots = vectors.sparkSession.sparkContext.broadcast(_fit_pivots(vectors))

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_distances = _pairwise_distances(pivots.value, pivots.value)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_MATMUL):
                block = batch.slice(start, _ROWS_PER_MATMUL)
                points = _normalize_vectors(block["vector"], pivots.value.shape[1])
                home_cells, probe_mask = assign_cells(
                    _pairwise_distances(points, pivots.value), pivot_distances, radius
                )
                probe_cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(probe_mask.sum(1)), np.nonzero(probe_mask)[1]
                )
                yield block.append_column("home", home_cells).append_column(
                    "cells", probe_cells
                )

    schema = (
        "vector array<double>, node long, copies long, home long, cells array<long>"
    )
    assigned = stage(vectors.mapInArrow(add_cell_columns, schema))
    build_side = assigned.selectExpr("*", "home AS cell", "true AS left")
    probe_side = assigned.selectExpr("*", "explode(cells) AS cell", "false AS left")
    join_input = build_side.union(probe_side).drop("cells")
    return tiles(join_input, "node", lit(1 / tile_rows), stage).applyInArrow(
        lambda tile: _join_tile(tile, min_cosine),
        "node long, partners long, leader long",
    )


def assign_cells(
    distances: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a mask of cells to probe, given its distances to pivots.

    A neighbor in another cell is at most `radius` away and no farther from that cell's pivot than
    from the home pivot. By the triangle inequality, the point's distances to the two pivots differ
    by at most twice the radius. As a tighter bound, the point lies within the radius of the
    hyperplane bisecting the two pivots. For any two cells, only one probes the other, so each pair
    is found once.
    """
    home_cells = distances.argmin(axis=1)
    cell_ids = np.arange(distances.shape[1])
    min_distances = distances.min(axis=1, keepdims=True)
    home_ids = home_cells[:, None]
    in_range = distances - min_distances <= 2 * radius
    in_range &= (
        distances**2 - min_distances**2
        <= 2 * radius * pivot_distances[home_cells] + _DISTANCE_TOLERANCE
    )
    is_probe_target = (home_ids < cell_ids) == ((home_ids + cell_ids) % 2 == 0)
    return home_cells, (in_range & is_probe_target) | (home_ids == cell_ids)


def _fit_pivots(vectors: DataFrame) -> np.ndarray:
    """Fit about sqrt(row count) / 8 pivots with a few k-means iterations on a sample."""
    num_pivots = min(MAX_PIVOTS, math.isqrt(vectors.count()) // 8 + 1)
    # Sample the ids first so that each task does not send a full sample of vectors.
    sample_ids = (
        vectors.select("node")
        .orderBy(xxhash64("node"))
        .limit(min(PIVOT_SAMPLE_SIZE, 64 * num_pivots))
    )
    sample = vectors.join(broadcast(sample_ids), "node").withColumn(
        "turn", xxhash64("node")
    )
    sample_vectors = sample.toArrow().sort_by("turn")["vector"].combine_chunks()
    if not len(sample_vectors):
        return np.zeros((1, 1))
    points = _normalize_vectors(
        sample_vectors, min(MAX_PIVOT_DIMENSIONS, len(sample_vectors[0]))
    )
    pivots = points[:num_pivots].copy()
    for _ in range(4):
        blocks = np.array_split(points, len(points) // _ROWS_PER_MATMUL + 1)
        labels = np.concatenate(
            [_pairwise_distances(block, pivots).argmin(axis=1) for block in blocks]
        )
        np.add.at(pivots, labels, points)
        pivots /= 1 + np.bincount(labels, minlength=num_pivots)[:, None]
    return pivots


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a block of a cell's own vectors (`left`) with a block of vectors probing the cell."""
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    neighbor_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    vectors = tile["vector"].combine_chunks()
    copy_counts = tile["copies"].to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    is_left = tile["left"].to_numpy()
    is_replica = tile["home"].to_numpy() != tile["cell"].to_numpy()
    for length in np.unique(lengths):
        build_rows = np.flatnonzero(is_left & (lengths == length))
        probe_rows = np.flatnonzero(~is_left & (lengths == length))
        probe_matrix = _normalize_vectors(vectors.take(probe_rows), length).T
        for block in np.array_split(
            build_rows, len(build_rows) // _ROWS_PER_MATMUL + 1
        ):
            is_match = (
                _normalize_vectors(vectors.take(block), length) @ probe_matrix
                >= min_cosine
            )
            rows, columns = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
            left, right = block[rows], probe_rows[columns]
            # Vectors with the same home cell match twice, once per join side; keep one ordering.
            keep_mask = is_replica[right] | (node_indices[left] < node_indices[right])
            left, right = left[keep_mask], right[keep_mask]
            np.add.at(neighbor_counts, node_indices[left], copy_counts[right])
            np.add.at(neighbor_counts, node_indices[right], copy_counts[left])
            roots = union_components(roots, node_indices[left], node_indices[right])
    matches = pa.table(
        {"node": nodes, "partners": neighbor_counts, "leader": nodes[roots]}
    )
    return matches.filter(neighbor_counts > 0)


def _normalize_vectors(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or pad to `num_dims`, which never increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    # Scale by the largest absolute value first so that squaring does not overflow.
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    if (lengths == num_dims).all():
        return values.reshape(len(lengths), num_dims)
    matrix = np.zeros((len(lengths), num_dims))
    matrix[np.arange(num_dims) < lengths[:, None]] = values[
        concat_ranges(starts, np.minimum(lengths, num_dims))
    ]
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
