import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.repeated_spans import remove_repeated_spans
from docketry.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
    random_text,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"ab" * 9, b"\xff"])
).map(b"".join)


def brute_force_span_dedup(texts, window=50):
    """Return each text's size, removed spans and remaining bytes, using a set of earlier windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + window] for i in range(len(data) - window + 1)]
        mask = bytearray(len(data))
        for start in (i for i, ngram in enumerate(windows) if ngram in seen):
            mask[start : start + window] = b"x" * window
        seen.update(windows)
        remaining = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", mask)],
            remaining,
        )
    return results


def outcome(df):
    return collect_by_id(df, "n_bytes", "spans", "kept")


@settings(deadline=None, database=None, max_examples=300)
@given(st.one_of(st.binary(max_size=300), REPETITIVE_BYTES), st.integers(1, 4))
def test_suffix_array_and_lcp_match_naive_sort(chunk, repeats):
    text = chunk * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.parametrize(
    "window, shard_bytes", [(50, 4_000), (50, 60_000), (8, 9_000), (21, 1 << 21)]
)
def test_finds_repeats_across_shards_with_every_routing_strategy(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    passages = [
        random_text(seed, rng.randint(3, 900 if seed == 9 else 40))
        for seed in range(30)
    ]
    texts = {
        rng.randrange(-999, 999): "é".join(
            [
                random_text(rng.random(), rng.randint(0, 12)),
                "a phrase that nearly all of them use",
                random_text(rng.random(), 3, vocabulary=3),
                rng.choice(passages)[rng.randint(0, 30) :],
                "ab" * rng.randint(0, 40),
            ]
        )
        for _ in range(250)
    }
    result_df = remove_repeated_spans(
        make_documents_df(spark, texts), window, shard_bytes
    )
    assert outcome(result_df) == brute_force_span_dedup(texts, window)


def test_match_requires_full_window_within_one_earlier_document(spark):
    texts = [
        "0123456789",
        "abcdefghij",
        "56789abcde",
        "z0123456y",
        "x01234567y",
        "klmnopqr" * 2,
    ]
    remaining = collect_by_id(
        remove_repeated_spans(make_documents_df(spark, texts), window=8), "kept"
    )
    assert [remaining[i][0].decode() for i in range(6)] == [*texts[:4], "xy", texts[5]]


def test_edge_case_rows(spark):
    assert outcome(
        remove_repeated_spans(make_edge_case_documents(spark))
    ) == brute_force_span_dedup(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "texts", [{}, {1: None}, {1: random_text(1, 50, 10**9), 2: "short"}]
)
def test_tables_without_repeats(spark, texts):
    assert outcome(
        remove_repeated_spans(make_documents_df(spark, texts))
    ) == brute_force_span_dedup(texts)


def test_query_matches_brute_force(spark, data_dir):
    rows = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    expected = brute_force_span_dedup({row["doc_id"]: row["text"] for row in rows})
    result_df = queries.repeated_span_removal(spark, str(data_dir / "sf0.001"))
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in expected.items()
    }
