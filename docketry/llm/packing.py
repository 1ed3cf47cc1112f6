"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition").

Each document is split into segments following the binary decomposition of its length, and segments
of equal length form a bucket. Every segment is a complete training sequence, so a batch drawn from
one bucket needs no padding and no sequence spans two documents.
"""

import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from docketry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_words,
    rebatch_by_text_size,
)
from docketry.llm.corpus import prepare_texts
from docketry.llm.layout import assign_row_numbers
from docketry.llm.staging import store
from docketry.operators.rows import estimate_source_bytes

_CHUNK_BYTES = 6 << 20
# Coalesce small files, since more text per task improves the word cache hit rate.
_BYTES_PER_TASK = 128 << 20
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 64
# Chosen because it rarely appears as a word in real text.
_SEPARATOR = "`"


@dataclass(frozen=True)
class Vocabulary:
    """The path to a `tokenizers` file on the driver, and the end-of-document token id.

    Set `ignores_white_space` if the tokenizer splits on whitespace and discards it. Each distinct
    word is then encoded once per task, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    ignores_white_space: bool = False


def pack(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int = 4096
) -> DataFrame:
    """Build training sequences by running `split_into_segments`, then `assign_sequences`."""
    return assign_sequences(split_into_segments(documents, vocabulary, max_length))


def split_into_segments(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int = 4096
) -> DataFrame:
    """Tokenize documents and split them into segments with power-of-two lengths.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32) per segment.

    A document yields as many `max_length` segments as fit, then one per set bit of the remaining
    length, longest first; long texts are never truncated. A null or empty text yields one segment
    containing the end id, and duplicate texts are all packed. Null and duplicate ids are handled as
    in `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(vocabulary.path).read_text(encoding="utf-8"))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _BatchEncoder(Tokenizer.from_str(tokenizer_json.value))
        encode = encoder.by_word if vocabulary.ignores_white_space else encoder.whole
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            ids, end_offsets = encode(chunk["text"])
            ids = np.insert(ids, end_offsets, vocabulary.end_id)
            yield _build_segment_batch(
                chunk["doc_id"], ids, np.diff(end_offsets, prepend=0) + 1, max_length
            )

    n_partitions = min(estimate_source_bytes(documents) // _BYTES_PER_TASK, 1 << 30)
    return (
        prepare_texts(documents)
        .withColumn("text", make_valid_utf8("text"))
        .coalesce(max(n_partitions, sc.defaultParallelism))
        .mapInArrow(
            tokenize_and_split,
            "doc_id long, start long, length long, doc_tokens long, ids binary",
        )
    )


def assign_sequences(segments: DataFrame) -> DataFrame:
    """Add each segment's `bucket` (log2 of its length), `sequence_id` and `offset` (always 0).

    Sequences are numbered from 0, longest bucket first, with a deterministic shuffle within each
    bucket, so consecutive ids in a bucket form a training batch.
    """
    bucketed = store(segments).withColumn("bucket", bit_count(col("length") - 1))
    numbered = assign_row_numbers(
        bucketed, -col("bucket"), ["doc_id", "start"], "sequence_id"
    )
    return numbered.withColumn("offset", lit(0).cast("long"))


def _build_segment_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_lengths)), counts.ravel())
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(ids.astype("<u4"), 4 * offsets),
        }
    )


class _BatchEncoder:
    """Encodes a batch of texts into concatenated token ids and each text's end offset."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode(text) for text in texts.to_pylist()]
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts.cast(pa.string()))
        in_batch = pc.is_in(self._words, words.distinct)
        cached_words = self._words.filter(in_batch)
        cached_ids = self._ids.filter(in_batch)
        new_words = words.distinct.filter(
            pc.invert(pc.is_in(words.distinct, cached_words))
        )
        new_ids = self._encode_words(new_words)
        if len(self._words) < _REMEMBERED_WORDS:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        word_indices = pc.index_in(
            words.distinct, pa.concat_arrays([cached_words, new_words])
        ).take(words.places)
        ids_per_word = pa.concat_arrays([cached_ids, new_ids]).take(word_indices)
        end_offsets = ids_per_word.offsets.to_numpy()[np.cumsum(words.per_text)]
        return ids_per_word.flatten().to_numpy(), end_offsets.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, joining words with a separator to save tokenizer calls."""
        separator_ids = self._encode(_SEPARATOR)
        ids, lengths = [separator_ids[:0]], []
        for batch in itertools.batched(words.to_pylist(), _WORDS_PER_CALL):
            joined_ids = self._encode(f" {_SEPARATOR} ".join([*batch, ""]))
            end_offsets = (
                np.flatnonzero(joined_ids == separator_ids)
                if len(separator_ids) == 1
                else []
            )
            if len(end_offsets) == len(batch):
                ids.append(joined_ids[joined_ids != separator_ids])
                lengths += (np.diff(end_offsets, prepend=-1) - 1).tolist()
            else:
                ids += (ids_per_word := [self._encode(word) for word in batch])
                lengths += map(len, ids_per_word)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )

    def _encode(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)
