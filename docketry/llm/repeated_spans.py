"""Exact substring deduplication across documents using sharded suffix arrays.

A window is a byte string of the minimum length that counts as a repeat. Identical windows must end
up in the same shard, so the data is partitioned by content:

1. A window's anchor (minimizer) is the minimum hash of its k-grams. Identical windows have the same
   anchor and adjacent windows usually share one, so there are far fewer anchors than bytes.
2. Anchors are compared across the corpus. If an anchor occurs in only one document, its windows
   cannot be repeats. Every other anchor is assigned one corpus-wide route (partition key).
3. Runs of consecutive windows (passages) are shuffled by route, and a suffix array is built for
   each shard. Identical windows are then adjacent suffixes with a long enough common prefix.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from docketry.llm.arrays import (
    to_binary_array,
    changes,
    combine_hashes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    iter_runs,
    concat_text_bytes,
    rebatch_by_text_size,
    unpack_matrix,
)
from docketry.llm.corpus import prepare_texts
from docketry.llm.suffix_array import (
    read_uint64_words,
    compute_permuted_lcp,
    build_suffix_array,
)
from docketry.operators.rows import get_task_count

# Rare anchors are routed to the region where they first occur, so copied text stays contiguous.
# Frequent anchors each get their own route, and those that would fill a shard are split by window.
_NOWHERE, _BY_WINDOW, _BY_ANCHOR, _FIRST_REGION = range(4)
_REGION_BYTES = 2048
_REGIONS_PER_CHUNK = 1 << 20
_SLAB_BYTES = 1 << 15

# A passage occurs in its document at each offset in `starts`. A null `text` marks a known repeat.
_PASSAGE_SCHEMA = (
    "route long, doc_id long, starts array<long>, length long, text binary"
)
_SPAN_SCHEMA = "doc_id long, start long, end long"


def remove_repeated_spans(
    documents: DataFrame, window: int = 50, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each document.

    A byte of the UTF-8 text is removed if it is part of a `window`-byte substring that also occurs
    in a document with a smaller id. Spans are maximal removed ranges `[start, end)` and may split a
    multi-byte character. Matching is exact: every repeat is found and verified byte for byte.

    Null text is treated as empty, text shorter than the window is unchanged, and long text is never
    truncated. Repeats within a single document are kept, as is the first of any identical texts.
    Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty
    input returns no rows.
    """
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    texts = prepare_texts(documents).withColumn("text", col("text").cast("binary"))
    (total_bytes,) = texts.selectExpr(
        f"coalesce(sum(length(text) + {window}), 1)"
    ).first()
    num_chunks = math.ceil(total_bytes / (2 * shard_bytes))
    num_tasks = get_task_count(texts.sparkSession)
    num_buckets = math.ceil(num_chunks / 4)
    chunked = texts.withColumn("chunk", pmod(xxhash64("doc_id"), lit(num_chunks)))
    chunks = chunked.repartition(num_tasks, "chunk").groupBy("chunk")

    block_schema = "chunk long, bucket long, block binary"
    routes = (
        chunks.applyInArrow(
            lambda rows: _build_anchor_blocks(rows, window, num_buckets), block_schema
        )
        .groupBy("bucket")
        .applyInArrow(lambda rows: _assign_routes(rows, shard_bytes), block_schema)
    )
    passages = chunks.cogroup(routes.groupBy("chunk")).applyInArrow(
        lambda rows, route_blocks: _extract_candidate_passages(
            rows, route_blocks, window, num_buckets
        ),
        _PASSAGE_SCHEMA,
    )
    repeats = (
        passages.mapInArrow(
            lambda batches: _split_skewed_passages(batches, window, shard_bytes),
            _PASSAGE_SCHEMA,
        )
        .repartition(num_tasks, "route")
        .sortWithinPartitions("route")
        .mapInArrow(
            lambda batches: _find_repeated_spans(batches, window, shard_bytes),
            _SPAN_SCHEMA,
        )
        .withColumn("chunk", pmod(xxhash64("doc_id"), lit(num_chunks)))
    )
    return chunks.cogroup(repeats.groupBy("chunk")).applyInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )


class _ConcatenatedTexts:
    """Texts concatenated into one buffer, each followed by a separator byte invalid in UTF-8."""

    def __init__(self, texts: pa.Array, window: int):
        self.sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.sizes + 1)
        self.data = np.insert(concat_text_bytes(texts), np.cumsum(self.sizes), 0xFF)
        window_counts = np.maximum(self.sizes - window + 1, 0)
        run_lengths = np.stack(
            [window_counts, self.sizes + 1 - window_counts], axis=1
        ).ravel()
        self.starts_window = np.repeat(np.tile([True, False], len(texts)), run_lengths)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map buffer positions to text indices and offsets within those texts."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


def _find_anchor_runs(
    texts: _ConcatenatedTexts, window: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor of each run of windows that share an anchor.

    An anchor is a bucket id followed by 32 hash bits. Hash collisions only add candidate passages
    to the shards.
    """
    kgram_size = max(8, window // 16 * 8)
    starts, anchors = [], []
    for slab_start in range(0, len(texts.data), _SLAB_BYTES):
        is_window_start = texts.starts_window[slab_start : slab_start + _SLAB_BYTES]
        words = np.zeros(len(is_window_start) + window + 1, np.uint64)
        slab_words = read_uint64_words(
            texts.data[slab_start : slab_start + len(is_window_start) + window]
        )
        words[: len(slab_words)] = slab_words
        hashes = np.uint64(1)
        num_covered = 1
        num_kgrams = window - kgram_size + 1
        for offset in range(0, kgram_size, 8):
            hashes = combine_hashes(
                hashes, words[offset : offset + len(is_window_start) + num_kgrams - 1]
            )
        while step := min(num_covered, num_kgrams - num_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered = num_covered + step
        hashes = (hashes | np.uint64(1)) * is_window_start
        run_starts = np.flatnonzero(changes(hashes))
        starts.append(slab_start + run_starts)
        anchors.append(hashes[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    lengths = np.diff(starts, append=len(texts.data))
    is_valid = anchors > 0
    anchors = (anchors[is_valid] >> np.uint64(1)).astype(np.int64) % (num_buckets << 32)
    return starts[is_valid], lengths[is_valid], anchors


def _build_anchor_blocks(rows: pa.Table, window: int, num_buckets: int) -> pa.Table:
    """Pack a chunk's distinct anchors into one block per bucket.

    Each anchor is stored with its first region, its estimated data volume and whether it occurs in
    more than one of the chunk's documents.
    """
    texts = _ConcatenatedTexts(rows.sort_by("doc_id")["text"].combine_chunks(), window)
    starts, lengths, anchors = _find_anchor_runs(texts, window, num_buckets)
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(changes(anchors[order]))
    doc_indices = texts.locate(starts)[0][order]
    is_shared = np.minimum.reduceat(doc_indices, group_starts) != np.maximum.reduceat(
        doc_indices, group_starts
    )
    regions = np.minimum.reduceat(starts[order], group_starts) // _REGION_BYTES
    volumes = np.add.reduceat(
        np.minimum(lengths[order], _REGION_BYTES) // window + 2, group_starts
    )
    columns = np.stack(
        [anchors[order[group_starts]], regions, volumes * window, is_shared]
    )
    blocks = {
        bucket: pack(columns[:, run] % 2**32)
        for bucket, run in iter_runs(columns[0] >> 32)
    }
    return _build_block_table(
        pa.repeat(rows["chunk"][0], len(blocks)), blocks, blocks.values()
    )


def _assign_routes(rows: pa.Table, shard_bytes: int) -> pa.Table:
    """Assign routes to one bucket's anchors, returning one block per chunk in the input order."""
    blocks = [unpack_matrix(block) for block in rows["block"].to_pylist()]
    block_sizes = [block.shape[1] for block in blocks]
    anchors, regions, volumes, is_shared = np.concatenate(blocks, axis=1)
    regions += (
        _FIRST_REGION
        + np.repeat(rows["chunk"].to_numpy(), block_sizes) * _REGIONS_PER_CHUNK
    )
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(changes(anchors[order]))
    chunk_counts = np.diff(group_starts, append=len(order))
    volumes = np.add.reduceat(volumes[order], group_starts)
    is_unique = (chunk_counts == 1) & (is_shared[order[group_starts]] == 0)
    anchor_routes = np.select(
        [is_unique, volumes > shard_bytes, volumes > shard_bytes // 128],
        [_NOWHERE, _BY_WINDOW, _BY_ANCHOR],
        np.minimum.reduceat(regions[order], group_starts),
    )
    routes = np.empty((1, len(order)), np.int64)
    routes[0, order] = np.repeat(anchor_routes, chunk_counts)
    route_blocks = map(pack, np.split(routes, np.cumsum(block_sizes)[:-1], axis=1))
    return _build_block_table(rows["chunk"], rows["bucket"].to_pylist(), route_blocks)


def _build_block_table(chunks: pa.Array, buckets, blocks) -> pa.Table:
    columns = [
        chunks,
        pa.array(list(buckets), pa.int64()),
        pa.array(list(blocks), pa.binary()),
    ]
    return pa.table(columns, ["chunk", "bucket", "block"])


def _extract_candidate_passages(
    rows: pa.Table, route_blocks: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    """Return the passages in a chunk that may be repeats, along with their routes."""
    rows = rows.sort_by("doc_id")
    texts = _ConcatenatedTexts(rows["text"].combine_chunks(), window)
    starts, lengths, anchors = _find_anchor_runs(texts, window, num_buckets)
    routes = [
        unpack_matrix(block)[0]
        for block in route_blocks.sort_by("bucket")["block"].to_pylist()
    ]
    routes = np.concatenate([anchors[:0], *routes])[
        np.unique(anchors, return_inverse=True)[1]
    ]
    routes = np.where(routes == _BY_ANCHOR, ~anchors, routes)

    is_group_start = changes(routes) | (starts != np.roll(starts + lengths, 1))
    group_starts = np.flatnonzero(
        is_group_start | (routes == _BY_WINDOW) & changes(anchors)
    )
    starts = starts[group_starts]
    lengths = np.add.reduceat(lengths, group_starts)
    routes = routes[group_starts]
    split_counts = np.where(routes == _NOWHERE, 0, -(-lengths // _REGION_BYTES))
    split_offsets = concat_ranges(0, split_counts) * _REGION_BYTES
    starts = np.repeat(starts, split_counts) + split_offsets
    sizes = (
        np.minimum(np.repeat(lengths, split_counts) - split_offsets, _REGION_BYTES)
        + window
        - 1
    )
    doc_indices, doc_offsets = texts.locate(starts)
    contents = to_binary_array(
        texts.data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )
    doc_ids = rows["doc_id"].to_numpy()[doc_indices]
    return _combine_duplicate_passages(
        _build_passage_table(
            np.repeat(routes, split_counts), doc_ids, doc_offsets, sizes, contents
        )
    )


def _split_skewed_passages(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Replace passages routed `_BY_WINDOW` with their deduplicated individual windows."""
    for batch in rebatch_by_text_size(batches, shard_bytes):
        is_skewed = pc.and_(
            pc.equal(batch["route"], _BY_WINDOW), batch["text"].is_valid()
        )
        yield batch.filter(pc.invert(is_skewed))
        windows = _explode_windows(pa.table(batch.filter(is_skewed)), window)
        yield from _combine_duplicate_passages(windows).cast(batch.schema).to_batches()


def _combine_duplicate_passages(passages: pa.Table) -> pa.Table:
    """Replace later duplicates with known repeats, which need no text or suffix array lookup."""
    distinct_passages, duplicate_spans = _deduplicate_passages(passages)
    doc_ids, starts, ends = (column.to_numpy() for column in duplicate_spans.columns)
    known_repeats = _build_passage_table(
        doc_ids, doc_ids, starts, ends - starts, pa.nulls(len(ends), "binary")
    )
    return pa.concat_tables([distinct_passages, known_repeats])


def _build_passage_table(
    routes, doc_ids, starts, sizes, contents, start_counts=None
) -> pa.Table:
    offsets = (
        np.arange(len(starts) + 1)
        if start_counts is None
        else lengths_to_offsets(start_counts)
    )
    columns = [
        routes,
        doc_ids,
        pa.ListArray.from_arrays(offsets, starts),
        sizes,
        contents,
    ]
    return pa.table(columns, ["route", "doc_id", "starts", "length", "text"])


def _explode_windows(passages: pa.Table, window: int) -> pa.Table:
    """Explode passages into one passage per window, routed by a hash of the whole window."""
    texts = _ConcatenatedTexts(passages["text"].combine_chunks(), window)
    positions = np.flatnonzero(texts.starts_window)
    words = read_uint64_words(texts.data)
    hashes = np.uint64(1)
    contents = np.empty((len(positions), window), np.uint8)
    for offset in (*range(0, window - 8, 8), window - 8):
        hashes = combine_hashes(hashes, window_words := words[positions + offset])
        contents[:, offset : offset + 8] = window_words.view(np.uint8).reshape(-1, 8)
    passage_indices, passage_offsets = texts.locate(positions)
    start_lists = passages["starts"].combine_chunks().take(passage_indices)
    sizes = np.full(len(positions), window)
    start_counts = start_lists.value_lengths().to_numpy()
    starts = start_lists.flatten().to_numpy() + np.repeat(passage_offsets, start_counts)
    doc_ids = passages["doc_id"].take(passage_indices)
    contents = to_binary_array(contents, lengths_to_offsets(sizes))
    return _build_passage_table(
        hashes.view(np.int64), doc_ids, starts, sizes, contents, start_counts
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans from passages sorted by route, never splitting a route across shards."""
    carryover = []
    for batch in rebatch_by_text_size(batches, shard_bytes):
        rows = pa.concat_tables([*carryover, pa.table(batch)])
        yield _build_full_spans(rows.filter(rows["text"].is_null()))
        passages, duplicate_spans = _deduplicate_passages(
            rows.filter(rows["text"].is_valid())
        )
        yield duplicate_spans
        is_last_route = pc.equal(passages["route"], batch["route"][-1])
        yield _find_repeated_windows(passages.filter(pc.invert(is_last_route)), window)
        carryover = [passages.filter(is_last_route)]
    for passages in carryover:
        yield _find_repeated_windows(passages, window)


def _deduplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.RecordBatch]:
    """Return each distinct passage from its earliest document, plus spans of later duplicates."""
    text_codes = (
        passages["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort([passages["doc_id"].to_numpy(), text_codes])
    passages = passages.take(order)
    is_group_start = changes(text_codes[order])
    doc_ids = passages["doc_id"].to_numpy()
    is_first_doc = doc_ids == doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
    start_lists = passages["starts"].combine_chunks().filter(is_first_doc)
    offsets = lengths_to_offsets(start_lists.value_lengths().to_numpy())[
        np.append(is_group_start[is_first_doc], True)
    ]
    starts = pa.ListArray.from_arrays(offsets, start_lists.flatten(), start_lists.type)
    distinct_passages = passages.filter(is_group_start).set_column(
        2, passages.field("starts"), starts
    )
    return distinct_passages, _build_full_spans(passages.filter(~is_first_doc))


def _find_repeated_windows(passages: pa.Table, window: int) -> pa.RecordBatch:
    """Return the spans of a shard's windows that also occur in an earlier document."""
    shard = _ConcatenatedTexts(passages["text"].combine_chunks(), window)
    suffix_array = build_suffix_array(shard.data)
    group_ids = np.cumsum(
        (compute_permuted_lcp(shard.data, suffix_array) < window)[suffix_array],
        dtype=np.int32,
    )
    is_window = shard.starts_window[suffix_array]
    suffix_array = suffix_array[is_window]
    group_starts = np.flatnonzero(changes(group_ids[is_window]))
    doc_ids = np.repeat(passages["doc_id"].to_numpy(), shard.sizes + 1)[suffix_array]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_repeat = np.zeros(len(shard.data), bool)
    is_repeat[suffix_array[doc_ids > min_doc_ids]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    passage_indices, passage_offsets = shard.locate(starts)
    matched_passages = passages.select(["doc_id", "starts"]).take(passage_indices)
    return _to_document_spans(
        matched_passages, passage_offsets, ends - starts + window - 1
    )


def _build_full_spans(passages: pa.Table) -> pa.RecordBatch:
    sizes = passages["length"].to_numpy()
    return _to_document_spans(passages, np.zeros_like(sizes), sizes)


def _to_document_spans(
    passages: pa.Table, passage_offsets: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Convert one byte range per passage to document spans at every occurrence of the passage."""
    start_lists = passages["starts"].combine_chunks()
    passage_indices = start_lists.value_parent_indices().to_numpy()
    starts = start_lists.flatten().to_numpy() + passage_offsets[passage_indices]
    return _merge_spans(
        passages["doc_id"].to_numpy()[passage_indices],
        starts,
        starts + sizes[passage_indices],
    )


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Sort spans and merge those that overlap or are adjacent within a document."""
    order = np.lexsort([starts, doc_ids])
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    base_offsets = np.cumsum(changes(doc_ids)) << 32
    is_new_span = changes(doc_ids) | (
        base_offsets + starts > np.roll(np.maximum.accumulate(base_offsets + ends), 1)
    )
    ends = np.maximum.reduceat(ends, np.flatnonzero(is_new_span))
    return pa.record_batch(
        {"doc_id": doc_ids[is_new_span], "start": starts[is_new_span], "end": ends}
    )


def _remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove the repeated spans from a chunk's texts."""
    rows = rows.sort_by("doc_id")
    texts = rows["text"].combine_chunks()
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    spans = _merge_spans(
        *(repeats[name].to_numpy() for name in ("doc_id", "start", "end"))
    )
    doc_ids, starts, ends = (column.to_numpy() for column in spans.columns)
    doc_indices = np.searchsorted(rows["doc_id"].to_numpy(), doc_ids)
    text_offsets = lengths_to_offsets(sizes)
    kept_bytes = np.delete(
        concat_text_bytes(texts),
        concat_ranges(text_offsets[doc_indices] + starts, ends - starts),
    )
    span_offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(sizes)))
    span_structs = spans.drop_columns("doc_id").to_struct_array()
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": sizes,
            "spans": pa.ListArray.from_arrays(span_offsets, span_structs),
            "kept": to_binary_array(
                kept_bytes,
                text_offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
