import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import language_model, ngram_trie, queries
from docketry.llm.arrays import pack, unpack_matrix
from docketry.llm.elias_fano import EliasFano
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    split_words,
)

NUMBERS = st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**50)), max_size=200)
COLUMNS = ("n_tokens", "n_known", "unigram_score", "score")


class ReferenceModel:
    """Dict-based reference n-gram model with the same smoothing and quantization as `language_model`."""

    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter()
        self.successors = Counter()
        self.totals = Counter()
        for text in texts:
            self.counts.update(
                ngram for ngrams in self._grams(text) for ngram in ngrams
            )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.successors[ngram[:-1]] += 1

    def _grams(self, text):
        tokens = (None, *split_words(text), None)
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def score(self, text):
        n_tokens = n_known = unigram_score = ngram_score = 0
        for unigram, *higher_order_ngrams in self._grams(text):
            prob = (self.counts[unigram] + 0.1) / (
                self.totals[()] + 0.1 * (self.successors[()] + 1)
            )
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in self.counts)
            unigram_score += math.log10(prob)
            for ngram in higher_order_ngrams:
                if total := self.totals[ngram[:-1]]:
                    backoff = 0.75 * self.successors[ngram[:-1]] / total
                    prob *= (
                        _quantize_probability(backoff) if len(ngram) > 2 else backoff
                    )
                    prob += _quantize_probability(
                        max(self.counts[ngram] - 0.75, 0) / total
                    )
            ngram_score += math.log10(min(prob, 1))
        return (
            n_tokens,
            n_known,
            pytest.approx(unigram_score),
            pytest.approx(ngram_score),
        )


def _quantize_probability(prob):
    return prob and 10 ** -((round(63.5 * math.sqrt(-math.log10(prob))) / 63.5) ** 2)


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_successor_matches_binary_search(values, keys):
    keys = np.array(keys + values, np.int64)
    values = np.sort(np.array(values, np.int64))
    encoded = EliasFano.encode(values)
    assert encoded.take(np.arange(len(values))).tolist() == values.tolist()
    indices, is_equal = encoded.successor(keys)
    assert indices.tolist() == np.searchsorted(values, keys).tolist()
    assert is_equal.tolist() == np.isin(keys, values).tolist()


def test_elias_fano_has_low_space_overhead():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 50_000))
    assert (
        sum(part.nbytes for part in EliasFano.encode(values)) * 8 / len(values) < 13.5
    )


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_packed_blocks_round_trip(values):
    matrix = np.array([values, values[::-1]], np.int64)
    assert np.array_equal(unpack_matrix(pack(matrix)), matrix)


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_unique_ngrams_are_sorted_for_any_id_bit_width(values):
    matrix = np.array([sorted(values * 2), values * 2, values[::-1] * 2], np.int64)
    ngrams, inverse_indices = language_model._unique_columns(matrix)
    assert np.array_equal(ngrams, np.unique(matrix, axis=1))
    assert np.array_equal(ngrams[:, inverse_indices], matrix)


def test_saved_trie_is_memory_mapped_and_returns_conditional_probabilities(tmp_path):
    ngrams = np.array([[1, 2, 3], [1, 2, 4], [1, 5, 0], [2, 3, 1]]).T
    trie = ngram_trie.build(ngrams, np.array([3, 1, 4, 1]), np.zeros(1, int), 0.5)
    ngram_trie.save(trie, (tmp_path / "shard").as_uri())
    levels = ngram_trie.load((tmp_path / "shard").as_uri())
    assert not levels[2].words.lows.flags.writeable
    query_ngrams = np.array([[1, 2, 3], [1, 2, 5], [1, 5, 0], [7, 2, 3]]).T
    expected = [[3.5 / 8, 1 / 8, 2.5 / 4, 1 / 4], [3.5 / 8, 1 / 8, 0, 1 / 4]]
    expected += [[3.5 / 8, 1 / 8, 0, 1], [0, 1, 0, 1]]
    actual = ngram_trie.PROBABILITY_CODEBOOK[ngram_trie.look_up(levels, query_ngrams)].T
    assert actual == pytest.approx(np.array(expected), rel=0.04)


@pytest.mark.parametrize("order", [2, 4])
def test_saved_sharded_model_matches_reference(spark, tmp_path, order):
    texts = [random_text(seed % 50, seed, 3_000) for seed in range(120)]
    model_dir = str(tmp_path / "my model")
    train_df = make_documents_df(spark, texts[:90])
    language_model.train(
        train_df, model_dir, order, shard_tokens=500, chunk_bytes=3_000
    )
    model = language_model.load(spark, model_dir)
    reference = ReferenceModel(texts[:90], order)
    assert model.shards > 5 and model.spread_words < model.n_words
    scores_df = language_model.score(
        model, make_documents_df(spark, texts), chunk_bytes=5_000
    )
    assert collect_by_id(scores_df, *COLUMNS) == dict(
        enumerate(map(reference.score, texts))
    )
    with pytest.raises(FileExistsError):
        language_model.train(train_df, model_dir)


def test_edge_case_documents(spark):
    df = make_edge_case_documents(spark)
    reference = ReferenceModel(EDGE_CASE_TEXTS.values())
    scores_df = language_model.score(language_model.train(df), df)
    assert collect_by_id(scores_df, *COLUMNS) == {
        i: reference.score(text) for i, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_tables(spark):
    model = language_model.train(make_documents_df(spark, []))
    assert language_model.score(model, make_documents_df(spark, [])).collect() == []
    scores_df = language_model.score(model, make_documents_df(spark, ["new words"]))
    assert collect_by_id(scores_df, *COLUMNS) == {0: (3, 0, 0, 0)}


def test_query_trains_only_on_training_split(spark, data_dir):
    rows = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    is_held_out = {
        row["doc_id"]: zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0 for row in rows
    }
    reference = ReferenceModel(
        row["text"] for row in rows if not is_held_out[row["doc_id"]]
    )
    scores_df = queries.language_model_scores(spark, str(data_dir / "sf0.001"))
    columns = ("held_out", "train_tokens", "n_tokens", "n_known", "base_score", "score")
    assert collect_by_id(scores_df, *columns) == {
        row["doc_id"]: (
            is_held_out[row["doc_id"]],
            reference.totals[()],
            *reference.score(row["text"]),
        )
        for row in rows
    }
