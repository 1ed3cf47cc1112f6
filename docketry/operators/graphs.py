"""Graph algorithms on edge tables with the columns `source` and `target`.

Every iteration is materialized in the shared scratch folder, which truncates lineage and limits
recomputation after an executor loss to part of one iteration. Joins on a node use `skew_join`,
since a single high-degree node may account for most edges.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from docketry.operators.joins import skew_join
from docketry.operators.least_squares import solve_pairwise
from docketry.operators.rows import estimate_source_bytes
from docketry.sources.scratch import materialize

# Number of Arrow batches (10,000 edges each by default) that a task processes at a time.
_BATCHES_PER_CHUNK = 200
# Coalesce small edge files: the more edges a task sees, the less work remains for later iterations.
_BYTES_PER_TASK = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by one of its members.

    Edges are undirected. Each iteration assigns every node a representative that it is connected
    to and contracts the nodes that share one, until no edges remain. Representatives are chosen in
    a hash order that is reseeded every iteration, so the graph shrinks by a constant factor each
    time regardless of topology: a path of n nodes takes at most about log n iterations.
    """
    remaining_edges = materialize(_canonicalize_edges(edges))
    mappings: list[DataFrame] = []
    while not mappings or not remaining_edges.isEmpty():
        mapping = materialize(
            _find_local_representatives(remaining_edges, seed=len(mappings))
        )
        mappings.append(mapping)
        relabeled = _relabel(remaining_edges, "source", mapping, spread_by="target")
        remaining_edges = materialize(
            _canonicalize_edges(
                _relabel(relabeled, "target", mapping, spread_by="source")
            )
        )
    # Compose the mappings in reverse order, since those from later iterations are smaller.
    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel(mappings.pop(), "leader", components, spread_by="node")
        )
    return components.withColumnRenamed("leader", "component")


def resolve_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `source` to its `root`, a node with no outgoing edge, and count the `hops`.

    Each `source` must have at most one edge. `root` and `hops` are null if the path enters a cycle.
    Pointer jumping doubles the distance covered in each iteration; an iteration that resolves no
    path means that only paths into cycles remain.
    """
    pending = materialize(
        edges.selectExpr("source", "target", "1L AS hops", "false AS done")
    )
    resolved_dfs = []
    should_continue = not pending.isEmpty()
    while should_continue:
        successors = functools.reduce(
            DataFrame.union, resolved_dfs, pending
        ).selectExpr("source AS target", "struct(target, hops, done) AS onward")
        extended = materialize(
            skew_join(
                pending, successors, ["target"], "left", spread_by="source"
            ).selectExpr(
                "source",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.done, true) AS done",
            )
        )
        resolved_dfs.append(extended.filter("done"))
        pending = extended.filter("NOT done")
        (should_continue,) = extended.selectExpr(
            "any(done) AND NOT every(done)"
        ).first()
    return functools.reduce(DataFrame.union, resolved_dfs, pending).selectExpr(
        "source", "if(done, target, null) AS root", "if(done, hops, null) AS hops"
    )


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank for an undirected graph that lists each edge once, with its `weight`.

    Returns `node`, its `degree`, its `strength` (the sum of its edge weights) and its `score`.

    On an undirected graph, the PageRank equations are the normal equations of a least-squares
    problem. Define a node's `level` as its score divided by its strength: each edge penalizes the
    difference between its endpoints' levels, and each node penalizes its score's deviation from
    the uniform distribution. For a graph of judges, solving this takes one pass over the edges,
    whereas power iteration would take about a hundred.
    """
    materialized_edges = materialize(edges)
    nodes = materialize(
        materialized_edges.selectExpr(
            "explode(array(source, target)) AS node", "weight"
        )
        .groupBy("node")
        .agg(expr("count(*) AS degree"), expr("sum(weight) AS strength"))
    )
    edge_equations = materialized_edges.selectExpr(
        "source", "target", "-1", "0D", f"{damping!r}D * weight"
    )
    teleport_equations = nodes.selectExpr(
        "node", "null", "null", "1 / strength", f"{1 - damping!r}D * strength"
    )
    equations = edge_equations.union(teleport_equations).toDF(
        "left", "right", "factor", "target", "weight"
    )
    return nodes.join(
        solve_pairwise(equations).toDF("node", "level"), "node"
    ).selectExpr(
        "node", "degree", "strength", f"level * strength / {nodes.count()} AS score"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, *, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "leader AS _new")
    joined = skew_join(df, lookup, [column], "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (`leader`): the lowest-hash node in its local components.

    Tasks run union-find on bounded chunks of the stored edges without shuffling them, so the edges
    of a high-degree node stay distributed. Every edge belongs to some chunk, so a node's
    representative hashes no higher than any of its neighbours.
    """
    batches_per_chunk = _BATCHES_PER_CHUNK

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_per_chunk)):
            edge_table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                edge_table["source"].chunks + edge_table["target"].chunks
            )
            # Index the nodes in hash order, so that a component's lowest index is its representative.
            order = np.argsort(
                np.concatenate([edge_table["source_hash"], edge_table["target_hash"]])
            )
            encoded = endpoints.take(order).dictionary_encode()
            nodes = encoded.dictionary
            node_indices = np.empty(len(order), np.int64)
            node_indices[order] = encoded.indices.to_numpy()
            source, target = np.split(node_indices, 2)
            parent = np.arange(len(nodes))
            while not np.array_equal(
                source_root := parent[source], target_root := parent[target]
            ):
                np.minimum.at(
                    parent,
                    np.maximum(source_root, target_root),
                    np.minimum(source_root, target_root),
                )
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
            yield pa.record_batch({"node": nodes, "leader": nodes.take(parent)})

    node_type = edges.schema["source"].dataType.simpleString()
    return (
        edges.coalesce(1 + estimate_source_bytes(edges) // _BYTES_PER_TASK)
        .selectExpr(
            "*",
            *(
                f"xxhash64({column}, {seed}) AS {column}_hash"
                for column in edges.columns
            ),
        )
        .mapInArrow(run_union_find, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader"))
    )
