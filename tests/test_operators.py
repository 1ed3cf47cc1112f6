"""Compare the generic operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, spark_partition_id

from docketry.operators import graphs
from docketry.operators.joins import semi_join_by_keys, skew_join
from docketry.operators.least_squares import NotConvergedError, solve_pairwise
from docketry.operators.runs import collapse_runs
from docketry.operators.similarity import find_similar_names
from tests.builders import settings, values

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    left_df = spark.range(300).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 40), 1) AS key", "id"
    )
    right_df = spark.range(50).selectExpr("nullif(id % 30, 2) AS key", "id AS partner")
    expected_df = left_df.join(right_df, "key", how)
    assert values(skew_join(left_df, right_df, ["key"], how, spread_by="id")) == values(
        expected_df
    )


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_skew_join_spreads_hot_key_across_partitions(spark, hot_key):
    left_df = spark.range(600_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    right_df = spark.range(1_000).selectExpr("id AS key", "id AS partner")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, shuffle_join_conf | NO_COALESCING):
        joined_df = skew_join(left_df, right_df, ["key"], "left", spread_by="id")
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).agg(F.count("id").alias("n")), "n"
        )
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 80_000


@pytest.mark.parametrize("count", [0, 10, 1_200])
def test_semi_join_handles_empty_small_and_large_key_sets(spark, count):
    matched_df = semi_join_by_keys(
        spark.range(0, 2_000, 2), spark.range(count), "id", spread_by="id"
    )
    assert values(matched_df) == list(range(0, count, 2))


def test_collapse_runs_merges_across_block_boundaries(spark):
    rng = random.Random(2)
    series = {
        key: [
            (position, rng.choice(choices))
            for position in sorted(rng.sample(range(-40, 200), 90))
        ]
        for key, choices in {
            "mixed": ["a", "a", "a", "b", None],
            "constant": ["a"],
        }.items()
    }
    expected = []
    for key, points in sorted(series.items()):
        runs = [
            (v, [p for p, _ in run])
            for v, run in itertools.groupby(points, lambda x: x[1])
        ]
        starts = [positions[0] for _, positions in runs] + [None]
        expected += [
            (key, n, value, positions[0], positions[-1], starts[n], len(positions))
            for n, (value, positions) in enumerate(runs, start=1)
        ]
    df = spark.createDataFrame(
        [(key, *point) for key in series for point in series[key]],
        "k string, p long, v string",
    )
    assert values(collapse_runs(df, "k", "p", expr("p DIV 7"), ["v"])) == expected


def test_connected_components_span_small_chunks(spark, monkeypatch):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(120)] + [(200, n) for n in range(201, 300)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))

    monkeypatch.setattr(graphs, "_BATCHES_PER_CHUNK", 2)
    edges_df = spark.createDataFrame(
        [*edges, (900, 900), (901, None)], "source long, target long"
    )
    with settings(
        spark, NO_COALESCING | {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        components_df = (
            graphs.connected_components(edges_df)
            .groupBy("component")
            .agg(collect_list("node"))
        )
        actual = {frozenset(nodes) for _, nodes in components_df.collect()}
    assert actual == {
        component for component in component_by_node.values() if len(component) > 1
    }


def test_resolves_roots_of_long_chains_and_returns_null_for_cycles(spark):
    edges = [(n, n + 1) for n in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 103),
        (103, 101),
    ]
    roots_df = graphs.resolve_chain_roots(
        spark.createDataFrame(edges, "source long, target long")
    )
    unresolved_rows = [(n, None, None) for n in range(100, 104)]
    assert values(roots_df) == [(n, 70, 70 - n) for n in range(70)] + unresolved_rows


@pytest.mark.parametrize("nodes", [40, 4_200])
def test_page_rank_matches_power_iteration(spark, nodes):
    rng = random.Random(4)
    tree_edges = [(rng.choice([0, rng.randrange(n)]), n) for n in range(1, nodes)]
    weights = {edge: rng.randint(1, 50) for edge in tree_edges}
    weights |= {(1, 2): 1_000, (nodes, nodes + 1): 3}
    source, target = np.array([*weights, *(edge[::-1] for edge in weights)]).T
    weight = np.array(2 * list(weights.values()))
    strength = np.bincount(source, weight)
    expected_scores = np.zeros(nodes + 2)
    for _ in range(300):
        inflow = np.bincount(
            target, expected_scores[source] * weight / strength[source]
        )
        expected_scores = 0.15 / len(expected_scores) + 0.85 * inflow

    edges = [(f"{a:05}", f"{b:05}", w) for (a, b), w in weights.items()]
    ranks_df = graphs.page_rank(
        spark.createDataFrame(edges, ["source", "target", "weight"])
    )
    _, degrees, strengths, actual_scores = zip(
        *values(ranks_df, "node", "degree", "strength", "score")
    )
    assert (degrees, strengths) == (tuple(np.bincount(source)), tuple(strength))
    assert actual_scores == pytest.approx(expected_scores, rel=1e-9)


def test_solver_raises_when_not_converged(spark):
    rows = [(n, n + 1, -1, 1.0, 1.0) for n in range(9)] + [(0, None, None, 0.0, 1.0)]
    equations_df = spark.createDataFrame(
        rows, ["left", "right", "factor", "target", "weight"]
    )
    with pytest.raises(NotConvergedError, match="after 2 steps"):
        solve_pairwise(equations_df, max_steps=2)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_similar_names_match_brute_force_across_name_lengths(spark, max_distance):
    rng = random.Random(5)

    def inject_typos(name):
        for _ in range(rng.randint(0, 2)):
            position = rng.choice(
                [0, len(name) - 1, len(name), *rng.sample(range(len(name)), 5)]
            )
            name = (
                name[:position]
                + rng.choice(["", "a", "😀"])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    names, expected = set(), set()
    for length in (8, 9, 10, 11, 18, 19, 20, 21, 40, 78, 79, 80, 81, 82, 97, 130):
        original = "".join(rng.choices("abcdé ", k=length))
        variants = sorted({original, *(inject_typos(original) for _ in range(14))})
        names.update(variants)
        for a, b in itertools.combinations(variants, 2):
            if (distance := edit_distance(a, b)) <= min(
                max_distance, max(len(a), len(b)) // 10
            ):
                expected.add((a, b, distance))

    pairs_df = find_similar_names(
        spark.createDataFrame([(n,) for n in names], "name string"), max_distance
    )
    assert Counter(values(pairs_df, "a.name", "b.name", "distance")) == Counter(
        expected
    )
