"""Sample a corpus to match target proportions using iterative proportional fitting (raking).

Tokens are summed per cell, a combination of source, language and topic. Each value of each
dimension has a scaling factor, and a cell's sampling probability is the product of its factors,
capped at 1. The factors are adjusted one dimension at a time until the expected token counts meet
all targets.
"""

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from docketry.llm.arrays import changes, hash_words, split_words, rebatch_by_text_size
from docketry.llm.corpus import deduplicate_by_id, prepare_texts
from docketry.llm.staging import store

# Maximum number of cells to fit on the driver and broadcast.
MAX_CELLS = 1_000_000

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 2_000
_CHUNK_BYTES = 1 << 20
_KEYWORD_LENGTH = 6


@dataclass(frozen=True)
class TemperatureWeights:
    """Weight each value by its token count raised to `power`: 1 is proportional, 0 is uniform."""

    power: float


MixTarget = Mapping[object, float] | TemperatureWeights


def profile_documents(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Return `doc_id`, `source` and `lang` with derived `n_tokens` and `topic` columns.

    The token count is the word count plus one end-of-document token. A document's keyword is its
    most frequent word of six or more characters, with ties broken by hash, and its topic is that
    keyword hashed into `topics` buckets. A text with no keyword, such as a null or empty text, has
    a null topic.
    """
    texts = prepare_texts(documents, "source", "lang")

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            words = split_words(pc.ascii_lower(chunk["text"]))
            doc_indices = np.repeat(np.arange(len(chunk)), words.per_text)
            is_long = (pc.utf8_length(words.distinct).to_numpy() >= _KEYWORD_LENGTH)[
                words.places
            ]
            hashes = (hash_words(words.distinct) >> np.uint64(32)).astype(np.int64)
            doc_word_keys = (doc_indices << 32 | hashes[words.places])[is_long]
            unique_keys, counts = np.unique(doc_word_keys, return_counts=True)
            doc_starts = np.flatnonzero(changes(unique_keys >> 32))
            top_keywords = np.zeros(len(chunk), np.int64)
            top_keywords[unique_keys[doc_starts] >> 32] = np.maximum.reduceat(
                counts << 32 | unique_keys % 2**32, doc_starts
            )
            topic = pa.array(top_keywords % 2**32 % topics, mask=top_keywords == 0)
            profiled = chunk.drop_columns("text").append_column(
                "n_tokens", words.per_text + 1
            )
            yield profiled.append_column("topic", topic)

    return texts.selectExpr(
        "doc_id", "string(source)", "string(lang)", "text"
    ).mapInArrow(
        profile_batches,
        "doc_id long, source string, lang string, n_tokens long, topic long",
    )


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, MixTarget],
    token_share: float,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the dimensions, `probability` and `selected` per document.

    `targets` maps each column to be balanced to the weights of its values; unlisted values get zero
    weight. The expected sample size is `token_share` of all tokens. Sampling is without
    replacement: a value with too few tokens is included in full and its shortfall is redistributed
    to the others. If the targets conflict, a warning is issued and the last dimension fits best.

    Null is treated as a regular value, and null `n_tokens` count as 0. Selection uses a hash of the
    id and seed, so it is deterministic and duplicate texts are sampled independently. Null and
    duplicate ids are handled as in `deduplicate_by_id`, other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must lie above 0 and at most at 1")
    rows = store(documents.select("doc_id", "n_tokens", *targets))
    rows = deduplicate_by_id(rows, content="n_tokens")
    token_sum = F.sum(greatest("n_tokens", lit(0))).cast("double").alias("n_tokens")
    cells = (
        rows.groupBy(*targets)
        .agg(token_sum)
        .orderBy(*targets)
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if cells.num_rows > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} cells; group the values more coarsely")

    fitted_cells = cells.drop_columns("n_tokens").append_column(
        "probability", [_rake(cells, targets, token_share)]
    )
    sampling_rates = rows.sparkSession.createDataFrame(fitted_cells)
    cell_key = struct(*targets).alias("_cell")
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    return (
        rows.select("*", cell_key)
        .join(broadcast(sampling_rates.select(cell_key, "probability")), "_cell")
        .drop("_cell")
        .withColumn("selected", uniform_draw < col("probability"))
    )


def _rake(
    cells: pa.Table, targets: Mapping[str, MixTarget], token_share: float
) -> np.ndarray:
    """Fit the sampling probability of each cell to the target marginals."""
    tokens = cells["n_tokens"].to_numpy()
    budget, marginals = token_share * tokens.sum(), []
    for dimension, target in targets.items():
        encoded = (
            cells[dimension].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        codes = encoded.indices.to_numpy()
        available = np.bincount(codes, tokens)
        if isinstance(target, TemperatureWeights):
            weights = available**target.power
        else:
            weights = np.array(
                [target.get(v, 0) for v in encoded.dictionary.to_pylist()], float
            )
        marginals.append((codes, _allocate_budget(weights, available, budget)))

    factors = np.full(len(tokens), float(token_share))
    max_error = 0
    for _ in range(_MAX_ITERATIONS):
        max_error = 0
        for codes, allocation in marginals:
            expected = np.bincount(codes, tokens * np.minimum(factors, 1))
            max_error = max(max_error, np.abs(expected - allocation).sum())
            ratios = np.divide(
                allocation, expected, out=np.ones(len(allocation)), where=expected > 0
            )
            # Cap the factors, since conflicting targets would drive some to infinity.
            factors = np.minimum(factors * ratios[codes], 1e100)
        if max_error <= _TOLERANCE * budget:
            break
    if max_error > 0.01 * budget:
        warnings.warn(
            f"the targets conflict; {max_error / budget:.0%} of the tokens are misplaced"
        )
    return np.minimum(factors, 1)


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, capping each value at its available tokens."""
    allocation = np.zeros(len(available))
    uncapped = weights > 0
    while uncapped.any():
        remaining = budget - allocation[~uncapped].sum()
        allocation[uncapped] = remaining * weights[uncapped] / weights[uncapped].sum()
        if not (over_capacity := allocation > available).any():
            break
        allocation[over_capacity] = available[over_capacity]
        uncapped &= ~over_capacity
    return allocation
