import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from docketry.llm import packing, queries
from docketry.llm.packing import Vocabulary, split_into_segments, pack
from tests.builders import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
)


def encode_texts(vocabulary, texts):
    encode = Tokenizer.from_file(vocabulary.path).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for doc_id, text in texts.items()
    }


def reassemble_documents(segments):
    ids_by_doc = {}
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = ids_by_doc.setdefault(segment.doc_id, [])
        assert (segment.start, 4 * segment.length) == (len(ids), len(segment.ids))
        ids += np.frombuffer(segment.ids, "<u4").tolist()
    return ids_by_doc


def test_segment_lengths_are_binary_decomposition_of_document_length(spark):
    segments_df = split_into_segments(
        make_documents_df(spark, ["a " * 20]),
        queries.load_word_vocabulary(),
        max_length=8,
    )
    actual = segments_df.select("start", "length", "doc_tokens").collect()
    assert actual == [(0, 8, 21), (8, 8, 21), (16, 4, 21), (20, 1, 21)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "_CHUNK_BYTES", 200)
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 20)
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], name), 2, "word" in name
    )
    segments = pack(make_edge_case_documents(spark), vocabulary).collect()
    assert reassemble_documents(segments) == encode_texts(vocabulary, EDGE_CASE_TEXTS)


def test_sequence_ids_are_ordered_by_bucket_regardless_of_partitioning(spark):
    df = make_documents_df(spark, ["a " * count for count in range(70)])
    segments = (
        pack(df, queries.load_word_vocabulary(), 16).orderBy("sequence_id").collect()
    )
    assert [segment.sequence_id for segment in segments] == list(range(len(segments)))
    assert segments == sorted(segments, key=lambda segment: -segment.length)
    assert all(
        segment.length == 2**segment.bucket and segment.offset == 0
        for segment in segments
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        repacked_df = pack(df.repartition(5), queries.load_word_vocabulary(), 16)
        assert repacked_df.orderBy("sequence_id").collect() == segments


def test_empty_table(spark):
    assert (
        pack(make_documents_df(spark, []), queries.load_word_vocabulary()).collect()
        == []
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(make_documents_df(spark, []), queries.load_word_vocabulary(), 1000)


def test_query_checksums_match_tokenizer_ids(spark, data_dir):
    rows = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    ids_by_doc = encode_texts(
        queries.load_word_vocabulary(), {row["doc_id"]: row["text"] for row in rows}
    )
    segments = queries.packed_sequences(spark, str(data_dir / "sf0.01")).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        ids = np.array(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(ids),
            len(ids_by_doc[segment.doc_id]),
        )
