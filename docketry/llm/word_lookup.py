"""Word counts and vocabulary lookups for a vocabulary that is too large to broadcast.

Words are deduplicated within each chunk of texts, then shuffled as one block per hash bucket to the
tasks that hold those vocabulary buckets, so a frequent word is shuffled only once per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, monotonically_increasing_id

from docketry.llm.arrays import (
    iter_rows,
    hash_words,
    pack,
    iter_runs,
    split_words,
    rebatch_by_text_size,
    unpack_matrix,
)
from docketry.llm.corpus import prepare_texts

# Words never contain whitespace, so a newline is safe to use as the end-of-text token.
_END_TOKEN = "\n"


def tokenize_chunks(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk: its distinct `words` (end token first) and `tokens` indexing them."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, chunk_bytes):
            words = split_words(pc.ascii_lower(chunk["text"].cast(pa.string())))
            tokens = np.insert(words.places + 1, np.cumsum(words.per_text), 0)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "words": _join_words(
                        pa.concat_arrays([pa.array([_END_TOKEN]), words.distinct]), [0]
                    ),
                    "tokens": [pack(tokens[None])],
                    "n_tokens": [len(tokens)],
                }
            )

    schema = "doc_ids array<long>, words string, tokens binary, n_tokens long"
    texts = prepare_texts(documents).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(tokenize, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )


def bucket_words(chunks: DataFrame, num_buckets: int) -> DataFrame:
    """Hash-partition each chunk's `words` into buckets, with their indices and counts in `uses`."""

    def split_into_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            words = _split_joined_words(pa.array([chunk["words"]]))
            buckets = (hash_words(words) % num_buckets).astype(np.int64)
            word_indices = np.argsort(buckets, kind="stable")
            word_stats = np.stack(
                [
                    word_indices,
                    np.bincount(unpack_matrix(chunk["tokens"])[0])[word_indices],
                ]
            )
            bucket_ids, spans = zip(*iter_runs(buckets[word_indices]))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "chunk": [chunk["chunk"]] * len(spans),
                    "words": _join_words(
                        words.take(word_indices), [span.start for span in spans]
                    ),
                    "uses": [pack(word_stats[:, span]) for span in spans],
                }
            )

    schema = "bucket long, chunk long, words string, uses binary"
    return chunks.select("chunk", "words", "tokens").mapInArrow(
        split_into_buckets, schema
    )


def count_words(blocks: DataFrame) -> DataFrame:
    """Aggregate the output of `bucket_words` into `bucket`, `word` and `count` per distinct word."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        words = _split_joined_words(rows["words"].combine_chunks()).dictionary_encode()
        partial_counts = np.concatenate(
            [unpack_matrix(block)[1] for block in rows["uses"].to_pylist()]
        )
        counts = np.bincount(words.indices.to_numpy(), partial_counts).astype(np.int64)
        bucket = pa.repeat(rows["bucket"][0], len(counts))
        return pa.table({"bucket": bucket, "word": words.dictionary, "count": counts})

    return blocks.groupBy("bucket").applyInArrow(
        sum_counts, "bucket long, word string, count long"
    )


def look_up_vocabulary(
    blocks: DataFrame, vocabulary: DataFrame, *fields: str
) -> DataFrame:
    """Return each `chunk` with its `entries`: one packed row per field, with 0 for unknown words."""

    def look_up_bucket(requests: pa.Table, vocab: pa.Table) -> pa.Table:
        vocab_indices = pc.index_in(
            _split_joined_words(requests["words"].combine_chunks()), vocab["word"]
        )
        values = np.stack(
            [
                vocab[field].take(vocab_indices).fill_null(0).to_numpy()
                for field in fields
            ]
        )
        word_indices = [
            unpack_matrix(block)[0] for block in requests["uses"].to_pylist()
        ]
        block_values = np.split(
            values,
            np.cumsum([len(indices) for indices in word_indices], dtype=int),
            axis=1,
        )
        results = pa.array(
            [pack(np.vstack(pair)) for pair in zip(word_indices, block_values)],
            pa.binary(),
        )
        return pa.table({"chunk": requests["chunk"], "block": results})

    def merge_results(results: pa.Table) -> pa.Table:
        merged = np.concatenate(
            [unpack_matrix(block) for block in results["block"].to_pylist()], axis=1
        )
        entries = pack(merged[1:, np.argsort(merged[0])])
        return pa.table({"chunk": results["chunk"][:1], "entries": [entries]})

    return (
        blocks.groupBy("bucket")
        .cogroup(vocabulary.select("bucket", "word", *fields).groupBy("bucket"))
        .applyInArrow(look_up_bucket, "chunk long, block binary")
        .groupBy("chunk")
        .applyInArrow(merge_results, "chunk long, entries binary")
    )


def _join_words(words: pa.Array, offsets: list[int]) -> pa.Array:
    """Join each slice of words into one string, far cheaper for Spark than one value per word."""
    return pc.binary_join(pa.ListArray.from_arrays([*offsets, len(words)], words), " ")


def _split_joined_words(joined: pa.Array) -> pa.Array:
    return pc.split_pattern(joined, " ").flatten()
