"""Connected components over edge tables with `source` and `target` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from docketry.llm.staging import Stage
from docketry.operators.graphs import connected_components
from docketry.operators.joins import skew_join


def find_min_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each `node` linked to another with its component's minimum node, as `component`."""
    members = connected_components(edges)
    min_nodes = stage(members.groupBy("component").agg(F.min("node").alias("least")))
    labeled = skew_join(members, min_nodes, ["component"], "inner", spread_by="node")
    return labeled.selectExpr("node", "least AS component")


def find_star_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Compute `find_min_components` in pure SQL, omitting the rows for the minimum nodes.

    Each iteration runs a large-star step and then a small-star step, which connect a node's larger
    and smaller neighbors, respectively, to the minimum node in its neighborhood (Kiveris et al.,
    "Connected Components in MapReduce and Beyond"). The edge count never increases, and a chain of
    n nodes converges to a star in about log n iterations.
    """
    current_edges = stage(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        min_neighbors = current_edges.groupBy(col("source").alias("target")).agg(
            F.min("target").alias("least")
        )
        with_target_min = skew_join(
            current_edges, min_neighbors, ["target"], "left", spread_by="source"
        )
        current_edges = stage(
            _canonicalize_edges(
                with_target_min.selectExpr("source", "coalesce(least, target) target")
            )
        )
        min_neighbors = current_edges.groupBy("source").agg(
            F.min("target").alias("least")
        )
        with_source_min = skew_join(
            current_edges, min_neighbors, ["source"], "inner", spread_by="target"
        )
        small_star_edges = with_source_min.selectExpr(
            "if(target = least, source, target) source", "least target"
        )
        current_edges = stage(_canonicalize_edges(small_star_edges))
    return current_edges.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node; drop duplicates, self-loops and null endpoints."""
    return (
        edges.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_greater)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_greater) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
