"""Small vectorised steps that tasks apply to their Arrow batches."""

import itertools
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row costs beside its text, so that a chunk of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64
_HEADER_FORMAT = "<BBI"


class TokenizedTexts(NamedTuple):
    """The words of some texts, one text after another, as places in a list of distinct words."""

    distinct: pa.Array
    places: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at spaces, tabs and line breaks (U+0009 to U+000D)."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(filled).dictionary_encode()
    per_text = np.diff(lengths_to_offsets(filled)[pieces.offsets.to_numpy()])
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), per_text)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    hashes = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(words))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes after taking in one more value each."""
    hashes = (hashes ^ values) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `chunk_bytes` of `text`; no text is cut."""

    def numbered() -> Iterator[tuple[int, pa.RecordBatch]]:
        passed = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                + _ROW_OVERHEAD_BYTES
            )
            before = passed + lengths_to_offsets(sizes)
            passed = before[-1]
            for number, rows in iter_runs(before[:-1] // chunk_bytes):
                yield number, batch[rows]

    for _, parts in itertools.groupby(numbered(), lambda part: part[0]):
        _release_memory()
        yield pa.concat_batches([part for _, part in parts])
    _release_memory()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows that are few and large, such as packed blocks, one at a time."""
    for batch in batches:
        _release_memory()
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def concat_text_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of non-null texts, one after another."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    first, last = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between byte offsets, as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and then their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each pair, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The value and extent of each run of equal values."""
    bounds = [*np.flatnonzero(changes(values)).tolist(), len(values)]
    for start, end in itertools.pairwise(bounds):
        yield int(values[start]), slice(start, end)


def union_components(
    leaders: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Each item's lowest connected item, after linking pairs in the groups that `leaders` gives."""
    while not np.array_equal(left := leaders[left], right := leaders[right]):
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := leaders[leaders], leaders):
            leaders = above
    return leaders


def pack(columns: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers for a shuffle, like bytes next to each other."""
    values = np.ascontiguousarray(columns, "<i8")
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = (
        values.view(np.uint8).reshape(*values.shape, 8)[:, :, :width].transpose(0, 2, 1)
    )
    body = b"".join(
        pa.compress(row.copy().tobytes(), "zstd", asbytes=True) for row in planes
    )
    return struct.pack(_HEADER_FORMAT, len(values), width, values.shape[1]) + body


def unpack_matrix(packed: bytes) -> np.ndarray:
    """The matrix that was given to `pack`."""
    count, width, length = struct.unpack_from(_HEADER_FORMAT, packed)
    body = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], count * width * length, "zstd"
    )
    planes = np.frombuffer(body, np.uint8).reshape(count, width, length)
    values = np.zeros((count, length, 8), np.uint8)
    for plane in range(width):
        values[:, :, plane] = planes[:, plane]
    return values.view("<i8").reshape(count, length)


def _release_memory() -> None:
    """Workers are reused, and Arrow's and numpy's allocators would each hold on to their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
