"""A word n-gram model with interpolated absolute discounting, stored in sharded Elias-Fano tries.

The model retains every word and n-gram in its corpus, so it is never broadcast. Instead, texts are
split into chunks that exchange one compressed block with each model partition. A chunk first looks
up IDs for its distinct words in the vocabulary buckets, then looks up its distinct n-grams in the
trie shards. Shards return quantized probabilities, which are interpolated per chunk. The chunks are
never shuffled: they are stored in bucketed tables, and only the lookup results are shuffled to them.

Tokens are whitespace-delimited words with A-Z lowercased, followed by one end-of-text token, which
also serves as the context for a text's first word.
"""

import dataclasses
import itertools
import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2

from docketry.llm import ngram_trie
from docketry.llm.arrays import (
    changes,
    iter_rows,
    lengths_to_offsets,
    pack,
    iter_runs,
    unpack_matrix,
)
from docketry.llm.layout import assign_row_numbers
from docketry.llm.staging import staging, staging_by, store
from docketry.llm.word_lookup import (
    count_words,
    look_up_vocabulary,
    tokenize_chunks,
    bucket_words,
)
from docketry.operators.rows import estimate_source_bytes, get_task_count
from docketry.sources import filesystem
from docketry.sources.scratch import create_scratch_folder

# Additive smoothing for the unigram distribution, applied to every word and one unknown word.
PSEUDO_COUNT = 0.1

# Maximum number of leading words whose n-grams are spread across shards. Their counts are broadcast.
_MAX_SPREAD_WORDS = 1 << 20
_SHARDS_PER_BUCKET = 4
_LOOKUP_BYTES = 1 << 19
_BLOCK_SCHEMA = "shard long, chunk long, block binary"


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Metadata for a model stored in `folder` as a Parquet vocabulary and a trie file per shard."""

    folder: str
    order: int
    discount: float
    n_tokens: int
    n_words: int
    shards: int

    @property
    def spread_words(self) -> int:
        """Highest word ID spread across shards. Words above it are too rare to skew a shard."""
        return min(16 * self.shards, _MAX_SPREAD_WORDS)


def train(
    documents: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.75,
    shard_tokens: int = 1_500_000,
    chunk_bytes: int = 8 << 20,
) -> LanguageModel:
    """Train a model on all n-grams and write it to a new folder accessible to every executor.

    The default folder is temporary and lasts until the application ends. Each task holds about
    `shard_tokens` n-grams or `chunk_bytes` of text at a time; for a large corpus, raise both as far
    as memory allows. Input edge cases are handled as in `score`. A model trained on empty input
    assigns probability 1 to every token.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    spark = documents.sparkSession
    folder = folder or create_scratch_folder(spark)
    if filesystem.exists(spark, f"{folder}/vocabulary"):
        raise FileExistsError(f"{folder} already holds a model")
    with staging(spark) as stage:
        with staging_by(
            spark, "chunk", _estimate_num_partitions(documents, chunk_bytes)
        ) as stage_by_chunk:
            chunks = stage_by_chunk(tokenize_chunks(documents, chunk_bytes))
            (n_tokens,) = chunks.selectExpr("coalesce(sum(n_tokens), 0)").first()
            num_shards = max(1, math.ceil(n_tokens / shard_tokens))
            num_buckets = math.ceil(num_shards / _SHARDS_PER_BUCKET)
            num_tasks = max(get_task_count(spark), num_buckets)
            with staging(spark) as stage_temp, staging_by(
                spark, "bucket", num_tasks
            ) as stage_by_bucket:
                # Shuffle the words once and reuse the result for both counting and lookup.
                words = stage_by_bucket(
                    bucket_words(chunks, num_buckets).repartition(num_tasks, "bucket")
                )
                counts = stage_temp(count_words(words))
                # Frequent words get small IDs, which take fewer bits in blocks and in the tries.
                numbered = assign_row_numbers(
                    counts, -floor(log2("count")), ["word"], "id"
                )
                vocabulary = stage(numbered.withColumn("id", col("id") + 1))
                model = LanguageModel(
                    folder, order, discount, n_tokens, counts.count(), num_shards
                )
                entries = stage_by_chunk(look_up_vocabulary(words, vocabulary, "id"))
            chunks = stage(chunks.select("chunk", "tokens").join(entries, "chunk"))
        successors = stage(_build_tries(model, chunks, vocabulary))
        store(vocabulary.join(successors, "id"), f"{folder}/vocabulary")
    filesystem.write_atomically(
        spark, f"{folder}/model.json", json.dumps(dataclasses.asdict(model))
    )
    return model


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `train` wrote to a folder."""
    metadata = filesystem.read_last_matching_file(
        spark, f"{filesystem.escape_glob(folder)}/model.json"
    )
    if metadata is None:
        raise FileNotFoundError(f"{folder} holds no finished model")
    return LanguageModel(**json.loads(metadata) | {"folder": folder})


def score(
    model: LanguageModel, documents: DataFrame, chunk_bytes: int = 8 << 20
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` per text.

    `unigram_score` and `score` are log10 probabilities of the whole text under the unigram model
    and the full model, respectively. A null or empty text consists of only the end-of-text token,
    long texts are not truncated, and identical texts get identical scores. Null and duplicate IDs
    are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    vocabulary = spark.read.parquet(
        f"{filesystem.escape_glob(model.folder)}/vocabulary"
    )
    tries_uri = filesystem.qualified_uri(spark, f"{model.folder}/tries")
    num_partitions = _estimate_num_partitions(documents, chunk_bytes)
    with staging(spark) as stage, staging_by(
        spark, "chunk", num_partitions
    ) as stage_by_chunk:
        with staging_by(spark, "chunk", num_partitions) as stage_temp:
            chunks = stage_temp(tokenize_chunks(documents, chunk_bytes))
            words = bucket_words(chunks, math.ceil(model.shards / _SHARDS_PER_BUCKET))
            entries = stage_temp(
                look_up_vocabulary(words, vocabulary, "id", "count", "successors")
            )
            chunks = stage_by_chunk(
                chunks.select("chunk", "doc_ids", "tokens").join(entries, "chunk")
            )
        lookup_results = stage(
            chunks.mapInArrow(
                lambda batches: _build_ngram_blocks(model, batches, with_counts=False),
                _BLOCK_SCHEMA,
            )
            # Any task can memory-map any shard, so a hot shard can be split across tasks.
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                lambda batches: _look_up_blocks(batches, tries_uri), _BLOCK_SCHEMA
            )
        )
        cogrouped = chunks.groupBy("chunk").cogroup(lookup_results.groupBy("chunk"))
        scores = cogrouped.applyInArrow(
            lambda chunk, results: _score_chunk(model, chunk, results),
            "doc_id long, n_tokens long, n_known long, unigram_score double, score double",
        )
        return store(
            scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
        )


def _estimate_num_partitions(documents: DataFrame, chunk_bytes: int) -> int:
    """Return a partition count that gives a few chunks per partition if the input size is known."""
    spark = documents.sparkSession
    size_bytes = estimate_source_bytes(documents)
    is_size_known = size_bytes < spark._jconf.defaultSizeInBytes()
    return max(get_task_count(spark), size_bytes // chunk_bytes if is_size_known else 0)


def _build_tries(
    model: LanguageModel, chunks: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Write the trie shards while counting the distinct `successors` of each word `id`."""
    spark = chunks.sparkSession
    frequent_words = vocabulary.filter(col("id") <= model.spread_words).select(
        "id", "count"
    )
    word_counts = np.append(
        0, frequent_words.toArrow().sort_by("id")["count"].to_numpy()
    )
    broadcast_counts = spark.sparkContext.broadcast(word_counts)
    filesystem.make_folder(spark, f"{model.folder}/tries")
    tries_uri = filesystem.qualified_uri(spark, f"{model.folder}/tries")

    def build_shard(shard: int, rows: Iterator[dict]) -> pa.RecordBatch:
        ngrams, counts = _sum_ngram_counts(unpack_matrix(row["block"]) for row in rows)
        levels = ngram_trie.build(
            ngrams, counts, broadcast_counts.value, model.discount
        )
        ngram_trie.save(levels, f"{tries_uri}/{shard}")
        first_words = ngrams[0, changes(ngrams[0]) | changes(ngrams[1])]
        ids, successors = np.unique(first_words.astype(np.int64), return_counts=True)
        return pa.record_batch({"id": ids, "successors": successors})

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = itertools.groupby(iter_rows(batches), lambda row: row["shard"])
        return itertools.starmap(build_shard, shards)

    # Add an empty block per shard so that shards with no n-grams are still written.
    empty_block = lit(pack(np.zeros((model.order + 1, 0))))
    return (
        chunks.mapInArrow(
            lambda batches: _build_ngram_blocks(model, batches, with_counts=True),
            _BLOCK_SCHEMA,
        )
        .union(
            spark.range(model.shards, numPartitions=1).select(
                "id", lit(None), empty_block
            )
        )
        .repartition(get_task_count(spark), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(build_partition, "id long, successors long")
        .groupBy("id")
        .agg(F.sum("successors").alias("successors"))
    )


def _grams(
    model: LanguageModel, ids: np.ndarray, is_end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a chunk's sorted distinct n-grams and the index of each token's n-gram.

    Each n-gram is a matrix column, with its shard ID in the first row. A token's n-gram starts at
    the preceding token and is zero-padded past the end of the text.
    """
    ids = ids.astype(np.min_scalar_type(max(2 * model.n_words, model.shards)))
    words = [np.roll(ids, 1), ids]
    is_past_end = np.zeros(len(ids), bool)
    for lookahead in range(1, model.order - 1):
        is_past_end |= np.roll(is_end, 1 - lookahead)
        words.append(np.roll(ids, -lookahead) * ~is_past_end)
    shards = (words[0] + (words[0] <= model.spread_words) * words[1]) % model.shards
    return _unique_columns([shards, *words])


def _build_ngram_blocks(
    model: LanguageModel, chunks: Iterator[pa.RecordBatch], with_counts: bool
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's distinct n-grams into one block per shard."""

    def partition_by_shard(chunk: dict) -> pa.RecordBatch:
        (tokens,) = unpack_matrix(chunk["tokens"])
        ngrams, ngram_indexes = _grams(
            model, unpack_matrix(chunk["entries"])[0][tokens], tokens == 0
        )
        rows = [*ngrams[1:], np.bincount(ngram_indexes)] if with_counts else ngrams[1:]
        shards, spans = zip(*iter_runs(ngrams[0]))
        blocks = [pack([row[span] for row in rows]) for span in spans]
        chunk_ids = [chunk["chunk"]] * len(blocks)
        return pa.record_batch({"shard": shards, "chunk": chunk_ids, "block": blocks})

    return map(partition_by_shard, iter_rows(chunks))


def _score_chunk(
    model: LanguageModel, chunks: pa.Table, lookup_results: pa.Table
) -> pa.Table:
    """Score the texts in one chunk using its word counts and the shard lookup results."""
    (chunk,) = chunks.select(["tokens", "entries"]).to_pylist()
    (tokens,), (ids, counts, successors) = unpack_matrix(
        chunk["tokens"]
    ), unpack_matrix(chunk["entries"])
    ngram_indexes = _grams(model, ids[tokens], tokens == 0)[1]
    blocks = lookup_results.sort_by("shard")["block"].to_pylist()
    codes = np.concatenate(
        [unpack_matrix(block).astype(np.uint8) for block in blocks], axis=1
    )

    total = model.n_tokens + PSEUDO_COUNT * (model.n_words + 1)
    probs = unigram_probs = ((counts + PSEUDO_COUNT) / total)[tokens]
    for level, level_codes in enumerate(np.split(codes, model.order - 1)):
        discounted_probs, backoff = ngram_trie.PROBABILITY_CODEBOOK[
            level_codes.take(np.roll(ngram_indexes, level), axis=1)
        ]
        if level == 0:
            # A single word's successors can span shards, so their count comes from the vocabulary.
            discounted_mass = model.discount * successors / np.maximum(counts, 1)
            backoff = np.where(counts > 0, discounted_mass, 1)[np.roll(tokens, 1)]
        probs = discounted_probs + backoff * probs

    offsets = np.append(0, np.flatnonzero(tokens == 0) + 1)
    return pa.table(
        {
            "doc_id": chunks["doc_ids"][0].values,
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(lengths_to_offsets(counts[tokens] > 0)[offsets]),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
            "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), offsets[:-1]),
        }
    )


def _look_up_blocks(
    batches: Iterator[pa.RecordBatch], tries_uri: str
) -> Iterator[pa.RecordBatch]:
    """Replace each block of n-grams with the quantized probabilities from its shard's trie."""
    for shard, rows in itertools.groupby(iter_rows(batches), lambda row: row["shard"]):
        levels = ngram_trie.load(f"{tries_uri}/{shard}")
        while batch := _next_lookup_batch(rows):
            blocks = [unpack_matrix(row["block"]) for row in batch]
            ngrams, inverse = _unique_columns(np.concatenate(blocks, axis=1))
            ends = np.cumsum([block.shape[1] for block in blocks])
            codes = np.split(
                ngram_trie.look_up(levels, ngrams).take(inverse, 1), ends[:-1], axis=1
            )
            results = [row | {"block": pack(part)} for row, part in zip(batch, codes)]
            yield pa.RecordBatch.from_pylist(results)


def _next_lookup_batch(rows: Iterator[dict]) -> list[dict]:
    """Consume rows until their blocks total at least `_LOOKUP_BYTES` or the input is exhausted."""
    batch, batch_bytes = [], 0
    while batch_bytes < _LOOKUP_BYTES and (row := next(rows, None)):
        batch.append(row)
        batch_bytes += len(row["block"])
    return batch


def _sum_ngram_counts(blocks: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-grams and their total counts from blocks whose last row holds counts."""

    def merge_blocks(buffer: list[np.ndarray]) -> np.ndarray:
        *words, counts = np.concatenate(buffer, axis=1)
        buffer.clear()
        ngrams, inverse = _unique_columns(words)
        return np.vstack([ngrams, _downcast(np.bincount(inverse, counts))])

    # Merge incrementally so that n-grams common to every chunk do not accumulate in memory.
    buffer, num_buffered, merge_threshold = [], 0, 1 << 21
    for block in blocks:
        buffer.append(_downcast(block))
        if (num_buffered := num_buffered + block.shape[1]) > merge_threshold:
            buffer = [merge_blocks(buffer)]
            num_buffered = buffer[0].shape[1]
            merge_threshold = max(merge_threshold, 2 * num_buffered)
    merged = merge_blocks(buffer)
    return merged[:-1], merged[-1]


def _unique_columns(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's sorted distinct columns and the inverse indexes, as in `np.unique`."""
    order = _argsort_columns(rows)
    sorted_matrix = np.stack([row.take(order) for row in rows])
    is_new = np.any([changes(row) for row in sorted_matrix], axis=0)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_matrix.compress(is_new, axis=1), inverse


def _argsort_columns(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indexes that sort the columns lexicographically, four times as fast as `lexsort`.

    Uses an LSD radix sort over wide digits. Each digit is packed with its position, which makes a
    plain sort stable.
    """
    positions = np.arange(len(rows[0]), dtype=np.uint32)
    index_bits = len(positions).bit_length()
    digits = [np.zeros(len(positions), np.uint64)]
    used_bits = 0
    for row in reversed(rows):
        width = int(row.max(initial=0)).bit_length()
        digits[-1] |= row.astype(np.uint64) << used_bits
        if (used_bits := used_bits + width) > 64 - index_bits:
            used_bits -= 64 - index_bits
            digits.append(row.astype(np.uint64) >> width - used_bits)
    order = positions.astype(np.int64)
    while digits:
        keys = digits.pop(0).take(order) << index_bits | positions
        keys.sort()
        order = order.take(keys.view(np.int64) & (1 << index_bits) - 1)
    return order


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
