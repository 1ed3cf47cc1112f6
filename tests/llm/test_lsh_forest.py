import itertools
import random

import pyarrow.parquet as pq
import pytest

from docketry.llm import lsh_forest, queries
from docketry.llm.lsh_forest import LshForestConfig, find_near_duplicates
from docketry.llm.staging import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    reference_connected_components,
    make_edge_case_documents,
    random_text,
    split_words,
)


def brute_force_dedup(texts, width=5, min_percent=80):
    shingles = {
        i: {
            tuple(words[k : k + width])
            for k in range(max(len(words) - width + 1, bool(words)))
        }
        for i, text in texts.items()
        for words in [split_words(text)]
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)
    ]
    component_ids = reference_connected_components(texts, edges)
    return {
        i: (len(shingles[i]), component_ids[i], component_ids[i] == i) for i in texts
    }


def outcome(df):
    return collect_by_id(df, "n_shingles", "component_id", "kept")


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_on_dense_cluster_near_similarity_threshold(
    spark, as_if_large
):
    rng = random.Random(0)
    template = random_text(0, 100, 10**9)
    texts = [
        apply_random_edits(template, rng.randint(2, 4), rng) for _ in range(400)
    ] + [template]
    texts += [texts[7].upper()] * 50 + [random_text(seed, 60) for seed in range(1, 50)]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=random_text(99, 100, 10**9),
    )
    rng.shuffle(texts)
    expected = brute_force_dedup(dict(enumerate(texts)))
    assert 100 < sum(kept for *_, kept in expected.values()) < 400
    assert (
        outcome(
            find_near_duplicates(
                make_documents_df(spark, texts), LshForestConfig(tile_bytes=200_000)
            )
        )
        == expected
    )


def test_prefix_neighbours_alone_find_simple_near_duplicates(spark, monkeypatch):
    original_unsettled = lsh_forest._unsettled
    monkeypatch.setattr(
        lsh_forest, "_unsettled", lambda *args: original_unsettled(*args).limit(0)
    )
    texts = [random_text(seed, 200, 10**9) for seed in range(60)]
    texts += [apply_random_edits(text, 2, random.Random(text)) for text in texts]
    actual = collect_by_id(
        find_near_duplicates(make_documents_df(spark, texts)), "component_id"
    )
    assert actual == {i: (i % 60,) for i in range(120)}


def make_boilerplate_text(doc_id, num_unique_words):
    """Build a text of 80 shared boilerplate words followed by words unique to this document."""
    return " ".join(
        [f"shared{i}" for i in range(80)]
        + [f"{doc_id}-{i}" for i in range(num_unique_words)]
    )


def test_prunes_texts_sharing_only_boilerplate_before_pairwise_comparison(spark):
    cells = [[0, *range(18, 24)], range(11, 24), [9, 11, 12]]
    rows = [
        (cell, n, make_boilerplate_text(n, n))
        for cell, sizes in enumerate(cells)
        for n in sizes
    ]
    members_df = spark.createDataFrame(rows, ["cell", "node", "text"])
    candidates_df = lsh_forest._prune_candidates(
        members_df, LshForestConfig(shingle_words=1, min_percent=80), store
    )
    actual = sorted(candidates_df.select("cell", "node").collect())
    assert actual == [(0, 0), (0, 18), (0, 19), (0, 20), (2, 9), (2, 11)]


def test_resolves_boilerplate_cluster_without_tiled_comparison(spark, monkeypatch):
    left_row_counts = []
    original_tiles = lsh_forest.tiles

    def tiles_spy(df, *args):
        left_row_counts.append(df.filter("left").count())
        return original_tiles(df, *args)

    monkeypatch.setattr(lsh_forest, "tiles", tiles_spy)
    texts = [make_boilerplate_text(n, 3 if n < 20 else 11 + n % 9) for n in range(500)]
    expected = brute_force_dedup(dict(enumerate(texts)), width=1)
    assert 50 < sum(kept for *_, kept in expected.values()) < 200
    assert (
        outcome(
            find_near_duplicates(
                make_documents_df(spark, texts), LshForestConfig(shingle_words=1)
            )
        )
        == expected
    )
    assert left_row_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(140)]
    texts = [
        " ".join(part)
        for part in (words[:20], words[:17], words[40:140], words[40:124])
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts),
        LshForestConfig(shingle_words=1, min_percent=85),
    )
    assert collect_by_id(result_df, "component_id") == {
        0: (0,),
        1: (0,),
        2: (2,),
        3: (3,),
    }


def test_min_depth_is_derived_from_similarity_threshold():
    assert [
        LshForestConfig(min_percent=percent).least_depth for percent in (50, 80, 85)
    ] == [1, 5, 7]
    with pytest.raises(ValueError, match="enough trees"):
        LshForestConfig(min_percent=10)


def test_edge_case_documents(spark):
    assert outcome(
        find_near_duplicates(make_edge_case_documents(spark))
    ) == brute_force_dedup(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: None}])
def test_empty_table_and_null_texts(spark, texts):
    assert outcome(
        find_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_dedup(texts)


def test_query_matches_brute_force(spark, data_dir):
    rows = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    expected = brute_force_dedup({row["doc_id"]: row["text"] for row in rows}, 3, 85)
    assert (
        outcome(queries.near_duplicate_groups(spark, str(data_dir / "sf0.01")))
        == expected
    )
