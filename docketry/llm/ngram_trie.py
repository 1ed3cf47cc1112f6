"""Elias-Fano trie (Pibiri and Venturini) that stores one shard of an n-gram model.

Each level stores the last words of all n-grams of one length, grouped by context. Each word id is
offset by the last value of the previous group, so the level is monotonic and a word is found by a
successor search relative to its context. Monotonic pointers map each node to its children in the
next level. Word ids start at 1; 0 marks an unknown word or padding after the end of a text.
"""

import uuid
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from docketry.llm.arrays import changes, lengths_to_offsets
from docketry.llm.elias_fano import EliasFano

# Maps one-byte codes to probabilities: 1 down to 1e-16 in increasing log-scale steps, then 0.
PROBABILITY_CODEBOOK = np.append(10 ** -((np.arange(255) / 63.5) ** 2), 0)
_ONE, _ZERO = 0, 255


class TrieLevel(NamedTuple):
    """The trie nodes at one depth, with their quantized probabilities and backoff weights."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    context_backoffs: np.ndarray


def build(
    ngrams: np.ndarray, counts: np.ndarray, word_counts: np.ndarray, discount: float
) -> list[TrieLevel]:
    """Build the trie levels from distinct, sorted n-grams, given as one row per word position.

    A node's probability is its discounted count divided by its context's count, and a context's
    backoff weight is the probability mass freed by discounting. N-grams that start with the most
    frequent words are split across shards, so `word_counts` gives those words' global counts by id.
    """
    levels = []
    contexts = np.zeros(len(counts), np.int32)
    context_counts = np.array([counts.sum()])
    for depth in range(len(ngrams)):
        is_valid = ngrams[0] > 0
        words = ngrams[0, is_valid]
        ngrams = ngrams[1:].compress(is_valid, axis=1)
        counts = counts[is_valid]
        contexts = contexts[is_valid]
        is_new = changes(contexts) | changes(words)
        node_counts = np.add.reduceat(counts, np.flatnonzero(is_new), dtype=np.int64)
        levels.append(
            _build_level(
                words[is_new], contexts[is_new], node_counts, context_counts, discount
            )
        )
        contexts = np.cumsum(is_new, dtype=np.int32) - 1
        context_counts = node_counts
        if depth == 0:
            frequent_words = words[is_new & (words < len(word_counts))]
            context_counts[: len(frequent_words)] = word_counts[frequent_words]
    return levels


def look_up(levels: list[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Look up sorted n-grams, returning two rows of codes per prefix of two or more words.

    The first row encodes the probability of the prefix's last word, or 0 if it is unseen in that
    context. The second encodes the context's backoff weight, or 1 if the context is unseen.
    """
    codes = np.empty((len(ngrams), 2, ngrams.shape[1]), np.uint8)
    codes[:, 0], codes[:, 1] = _ZERO, _ONE
    active = np.arange(ngrams.shape[1])
    nodes = np.zeros(ngrams.shape[1], np.int64)
    for level, words, (probabilities, backoffs) in zip(levels, ngrams, codes):
        backoffs[active] = level.context_backoffs[nodes]
        is_new = changes(nodes)
        contexts = nodes[is_new]
        context_indices = np.cumsum(is_new) - 1
        keys = (
            level.words.take(level.pointers.take(contexts))[context_indices]
            + words[active]
        )
        is_new = changes(keys)
        key_indices = np.cumsum(is_new) - 1
        positions, is_equal = (
            column[key_indices] for column in level.words.successor(keys[is_new])
        )
        # The sequence starts with a sentinel 0, so a node's index is its position minus one.
        in_context = positions <= level.pointers.take(contexts + 1)[context_indices]
        found = is_equal & in_context & (words[active] > 0)
        active = active[found]
        nodes = positions[found] - 1
        probabilities[active] = level.probabilities[nodes]
    return codes[1:].reshape(-1, ngrams.shape[1])


def save(levels: list[TrieLevel], uri: str) -> None:
    """Write the levels as 64-bit words via a temporary file, so a retry leaves a complete file."""
    arrays = [
        array
        for pointers, words, *codes in levels
        for array in (*pointers, *words, *codes)
    ]
    arrays = [
        np.pad(array.view(np.uint8), (0, -array.nbytes % 8)).view("<u8")
        for array in arrays
    ]
    header = np.array([len(arrays), *map(len, arrays)], "<u8")
    filesystem, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(np.concatenate([header, *arrays]).tobytes())
    filesystem.move(temp_path, path)


def load(uri: str) -> list[TrieLevel]:
    """Load a saved shard, memory-mapping local files and reading remote ones in full."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        data = np.asarray(np.memmap(path, "<u8", "r"))
    else:
        with filesystem.open_input_stream(path) as stream:
            data = np.frombuffer(stream.read(), "<u8")
    sizes, body = np.split(data[1:], [int(data[0])])
    arrays = np.split(body, np.cumsum(sizes, dtype=np.int64)[:-1])
    return [
        TrieLevel(
            EliasFano(*arrays[start : start + 4]),
            EliasFano(*arrays[start + 4 : start + 8]),
            *(codes.view(np.uint8) for codes in arrays[start + 8 : start + 10]),
        )
        for start in range(0, len(arrays), 10)
    ]


def _build_level(
    words: np.ndarray,
    contexts: np.ndarray,
    node_counts: np.ndarray,
    context_counts: np.ndarray,
    discount: float,
) -> TrieLevel:
    n_children = np.bincount(contexts, minlength=len(context_counts))
    deltas = np.where(changes(contexts), words, words - np.roll(words, 1))
    return TrieLevel(
        EliasFano.encode(lengths_to_offsets(n_children)),
        EliasFano.encode(lengths_to_offsets(deltas)),
        _quantize((node_counts - discount) / context_counts[contexts]),
        _quantize(
            np.where(
                n_children > 0, discount * n_children / np.maximum(context_counts, 1), 1
            )
        ),
    )


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(63.5 * np.sqrt(-np.log10(probabilities))), 254).astype(
        np.uint8
    )
