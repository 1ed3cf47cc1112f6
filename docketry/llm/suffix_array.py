"""Vectorized suffix array and longest common prefix (LCP) construction for one shard of text.

The suffix array is built by induced sorting (SA-IS; Nong, Zhang and Chan). The permuted LCP array
is computed in text order from the irreducible LCP values (Kärkkäinen, Manzini and Puglisi).
"""

import numpy as np

from docketry.llm.arrays import changes, lengths_to_offsets, concat_ranges

_PENDING = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte string's suffixes in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=text[:-1], dtype=np.int16)
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the
    pair starting one position earlier. Only the remaining (irreducible) pairs are compared, eight
    bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    positions = np.arange(size)
    is_irreducible = changes(predecessors - positions)
    is_irreducible[1:] |= data[:-1] != data[predecessors[1:] - 1]
    words = read_uint64_words(data)
    match_ends = np.zeros(size, np.int64)
    pending = np.flatnonzero(is_irreducible)
    offset = 0
    while len(pending):
        previous = predecessors[pending]
        max_lcp = size - np.maximum(pending, previous)
        diff_bits = words[pending + offset] ^ words[previous + offset]
        matched_bytes = (
            np.bitwise_count((diff_bits - 1) & ~diff_bits).astype(np.int64) // 8
        )
        match_ends[pending] = pending + np.minimum(offset + matched_bytes, max_lcp)
        offset += 8
        pending = pending[(matched_bytes == 8) & (max_lcp > offset)]
    return np.maximum.accumulate(match_ends) - positions


def read_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on a symbol array terminated by a unique 0 sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        suffix_array = np.empty(len(text), np.int64)
        suffix_array[lengths_to_offsets(bucket_sizes)[text]] = np.arange(len(text))
        return suffix_array
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    initial_order = _induced_sort(
        text,
        is_s_type,
        bucket_sizes,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    lms_ranks = _rank_lms_substrings(
        text, lms_positions, initial_order[is_lms[initial_order]]
    )
    del initial_order
    return _induced_sort(
        text, is_s_type, bucket_sizes, lms_positions[_sort_suffixes(lms_ranks)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes; a run of one symbol takes the type of its last position."""
    run_starts = np.flatnonzero(changes(text))
    is_s_type_run = np.append(np.diff(text[run_starts]) > 0, True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring, in text order."""
    lookup = np.ones(len(text), np.int32)
    lookup[lms_positions[:-1]] = np.diff(lms_positions) + 1
    lengths = lookup[sorted_lms]
    is_new_rank = changes(lengths)
    ties = np.flatnonzero(~is_new_rank)
    tie_lengths = lengths[ties]
    is_mismatch = (
        text[concat_ranges(sorted_lms[ties], tie_lengths)]
        != text[concat_ranges(sorted_lms[ties - 1], tie_lengths)]
    )
    is_new_rank[ties] = np.logical_or.reduceat(
        is_mismatch, lengths_to_offsets(tie_lengths)[:-1]
    )
    lookup[sorted_lms] = np.cumsum(is_new_rank) - 1
    return lookup[lms_positions]


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Induce L-type suffixes from the sorted LMS suffixes, then S-type suffixes from L-type."""
    size = len(text)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    run_lengths = np.stack(
        [bucket_sizes - s_type_counts, s_type_counts], axis=1
    ).ravel()
    is_s_type_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), run_lengths)
    # Position 0 has no predecessor, so it is a safe placeholder for slots the first pass leaves empty.
    suffix_array = np.where(is_s_type_slot, 0, _PENDING)
    lms_counts = np.bincount(text[sorted_lms], minlength=len(bucket_sizes))
    suffix_array[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        sorted_lms
    )
    prev_symbols = np.full(size, -1, text.dtype)
    prev_symbols[1:] = np.where(is_s_type[:-1], -1, text[:-1])
    _induce_pass(suffix_array, bucket_offsets[:-1].copy(), prev_symbols)
    suffix_array[is_s_type_slot] = _PENDING
    suffix_array[0] = size - 1
    prev_symbols[1:] = np.where(is_s_type[:-1], text[:-1], -1)
    _induce_pass(suffix_array[::-1], size - bucket_offsets[1:], prev_symbols)
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan the suffixes, appending each one's predecessor to its `prev_symbols` bucket, if any.

    All slots before the next pending one are final, so they are processed as one batch.
    """
    cursor, lookahead = 0, 64
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + lookahead]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        cursor = cursor + len(batch)
        lookahead = max(2 * len(batch), lookahead * 7 // 8, 64)
        buckets = prev_symbols.take(batch)
        selected = (buckets >= 0).nonzero()[0]
        selected = selected.take(buckets.take(selected).argsort(kind="stable"))
        buckets = buckets.take(selected).astype(np.int64)
        indices = np.arange(len(selected))
        slots = (
            bucket_heads.take(buckets)
            + indices
            - np.maximum.accumulate(indices * changes(buckets))
        )
        suffix_array[slots] = batch[selected] - 1
        bucket_heads[buckets] = slots + 1
