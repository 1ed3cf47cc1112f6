import random

import pytest

from docketry.llm import mixing, queries
from docketry.llm.mixing import TemperatureWeights, sample_mixture, profile_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
    split_words,
)

SCHEMA = "doc_id long, n_tokens long, source string, lang string"


def table(spark, *rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)


def probabilities(df):
    return [
        probability
        for _, (probability,) in sorted(collect_by_id(df, "probability").items())
    ]


def sum_tokens_by(df, column, weight):
    grouped = df.selectExpr(column, f"n_tokens * double({weight}) AS tokens").groupBy(
        column
    )
    return dict(grouped.sum("tokens").collect())


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    df = table(
        spark, (600, "a", "en"), (100, "a", "fr"), (200, "b", "en"), (100, "b", "fr")
    )
    targets = {"source": {"a": 1, "b": 1}, "lang": {"en": 0.7, "fr": 0.3}}
    a_en, a_fr, b_en, b_fr = probabilities(sample_mixture(df, targets, token_share=0.2))
    assert [600 * a_en + 100 * a_fr, 200 * b_en + 100 * b_fr] == pytest.approx(
        [100, 100]
    )
    assert 600 * a_en + 200 * b_en == pytest.approx(140)
    assert a_en * b_fr == pytest.approx(a_fr * b_en)


def test_rare_value_is_fully_sampled_and_unlisted_value_is_excluded(spark):
    df = table(
        spark, (10, None, "en"), (500, "b", "en"), (400, "c", "en"), (90, "d", "en")
    )
    targets = {"source": {None: 2, "b": 1, "c": 1, "absent": 5}}
    assert probabilities(sample_mixture(df, targets, 0.41)) == pytest.approx(
        [1, 0.4, 0.5, 0]
    )


def test_conflicting_targets_warn_and_last_takes_precedence(spark):
    df = table(spark, (500, "a", "en"), (500, "b", "fr"))
    with pytest.warns(UserWarning, match="conflict"):
        mixture_df = sample_mixture(
            df, {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "fr": 3}}, 0.4
        )
    assert probabilities(mixture_df) == pytest.approx([0.2, 0.6])


def test_sample_matches_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (rng.randint(1, 99), source, "en" if rng.random() < english_share else "fr")
        for source, english_share, count in [("a", 0.9, 14_000), ("b", 0.5, 6_000)]
        for _ in range(count)
    ]
    df = table(spark, *rows)
    targets = {"source": TemperatureWeights(0), "lang": {"en": 2, "fr": 1}}
    mixture_df = sample_mixture(df, targets, 0.3)
    budget = 0.3 * sum(row[0] for row in rows)
    expected_by_source = {"a": budget / 2, "b": budget / 2}
    expected_by_lang = {"en": budget * 2 / 3, "fr": budget / 3}
    assert sum_tokens_by(mixture_df, "source", "selected") == pytest.approx(
        expected_by_source, rel=0.05
    )
    assert sum_tokens_by(mixture_df, "lang", "selected") == pytest.approx(
        expected_by_lang, rel=0.05
    )
    selected = collect_by_id(mixture_df, "selected")
    assert (
        collect_by_id(sample_mixture(df.repartition(7), targets, 0.3), "selected")
        == selected
    )
    assert (
        collect_by_id(sample_mixture(df, targets, 0.3, seed=1), "selected") != selected
    )


def test_texts_with_same_keyword_share_a_topic(spark):
    texts = [
        "Tennis is tennis, tennis racket",
        "the the the tennis",
        "a b c",
        "cricket",
    ]
    topics = collect_by_id(
        profile_documents(make_documents_df(spark, texts), topics=1_000), "topic"
    )
    assert topics[0] == topics[1] != topics[3] and topics[2] == (None,)


@pytest.mark.filterwarnings("ignore:the targets conflict")
def test_edge_case_rows(spark):
    mixture_df = sample_mixture(
        profile_documents(make_edge_case_documents(spark)), queries.MIX_TARGETS, 0.5
    )
    assert collect_by_id(mixture_df, "n_tokens") == {
        i: (len(split_words(t)) + 1,) for i, t in EDGE_CASE_TEXTS.items()
    }
    assert all(0 <= probability <= 1 for probability in probabilities(mixture_df))
    zero_token_df = table(spark, (None, "a", "en"), (0, None, None))
    assert probabilities(
        sample_mixture(zero_token_df, {"source": TemperatureWeights(0.5)}, 0.5)
    ) == [0.5, 0.5]


def test_empty_table(spark):
    assert (
        sample_mixture(
            profile_documents(make_documents_df(spark, [])), queries.MIX_TARGETS, 0.5
        ).collect()
        == []
    )


def test_exceeding_max_cells_raises(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_CELLS", 1)
    with pytest.raises(ValueError, match="cells"):
        sample_mixture(
            table(spark, (1, "a", "en"), (1, "b", "en")),
            {"source": TemperatureWeights(1)},
            0.5,
        )


def test_query_is_calibrated_on_all_three_marginals(spark, data_dir):
    mixture_df = queries.source_mixture(spark, str(data_dir / "sf0.1"))
    for column in queries.MIX_TARGETS:
        available = sum_tokens_by(mixture_df, column, "1")
        expected = sum_tokens_by(mixture_df, column, "probability")
        assert sum(expected.values()) == pytest.approx(sum(available.values()) / 2)
        rates = [
            expected[v] / available[v] ** 0.5
            for v in available
            if expected[v] < 0.99 * available[v]
        ]
        assert len(rates) > 3 and min(rates) == pytest.approx(max(rates), rel=1e-4)
