"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from docketry.llm.arrays import (
    lengths_to_offsets,
    concat_text_bytes,
    rebatch_by_text_size,
)
from docketry.llm.corpus import prepare_texts
from docketry.llm.staging import frugally

UNDETERMINED = "und"
# Upper limit on languages * buckets. The broadcast matrix uses four bytes per weight.
MAX_MODEL_WEIGHTS = 1 << 26

_PSEUDO_COUNT = 0.1
_CHUNK_BYTES = 1 << 18
# A task flushes its counts once it has buffered this many languages.
_MAX_BUFFERED_LANGUAGES = 32


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model with a log prior and n-gram bucket log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int

    @classmethod
    def fit(
        cls, documents: DataFrame, longest_gram: int = 4, num_buckets: int = 1 << 18
    ):
        """Train on all n-grams of the documents that have a `lang` and a letter in their `text`.

        Counts are pre-aggregated in each task, so the shuffle and model sizes are bounded by
        languages * buckets regardless of corpus size. Null and duplicate IDs are handled by
        `deduplicate_by_id`.
        """
        labeled = (
            prepare_texts(documents, "lang")
            .dropna()
            .filter(col("text").rlike(r"\p{L}"))
        )
        if (
            documents.select("lang").dropna().distinct().count() * num_buckets
            > MAX_MODEL_WEIGHTS
        ):
            raise ValueError(
                f"languages times buckets must not exceed {MAX_MODEL_WEIGHTS}"
            )
        bucket_counts = (
            labeled.selectExpr("make_valid_utf8(text) AS text", "string(lang) AS lang")
            .mapInArrow(
                lambda batches: _count_ngrams(batches, longest_gram, num_buckets),
                "lang string, bucket long, count long",
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
        )
        with frugally(documents.sparkSession):
            totals = bucket_counts.toArrow()
        languages = totals["lang"].unique().sort()
        counts = np.zeros((len(languages), num_buckets + 1))
        counts[pc.index_in(totals["lang"], languages), totals["bucket"]] = totals[
            "count"
        ]
        doc_counts = counts[:, -1]
        ngram_counts = counts[:, :-1]
        # Buckets unseen in training get equal weight in all languages to avoid favoring rare ones.
        seen_buckets = np.flatnonzero(ngram_counts.any(axis=0))
        smoothed = ngram_counts[:, seen_buckets] + _PSEUDO_COUNT
        weights = np.zeros(counts.shape, np.float32)
        weights[:, :-1] = np.log(_PSEUDO_COUNT / (1 + smoothed.sum()))
        weights[:, seen_buckets] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return cls(
            languages.to_pylist(),
            np.log(doc_counts / doc_counts.sum()),
            weights,
            longest_gram,
        )

    def predict(
        self, documents: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Return `passthrough_cols`, `lang_pred` and its posterior probability `score` per row.

        The posterior includes a uniform background class, so text that resembles no known language
        scores low. Prediction uses only `text`, reads it in full and needs no shuffle. Text that is
        null or has no letters gets "und" with score 0, as does all text if there was no training
        data. Ties are broken alphabetically. Empty input returns no rows.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        max_n = self.longest_gram

        @arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = broadcast_weights.value
            letter_mask = _build_letter_mask()
            for texts in batches:
                predictions = []
                for chunk in rebatch_by_text_size(
                    [pa.record_batch({"text": texts})], _CHUNK_BYTES
                ):
                    features = _hash_ngrams(
                        chunk["text"], letter_mask, max_n, weights.shape[1] - 1
                    )
                    predictions.append(
                        _predict_best_language(*features, weights, log_priors)
                    )
                label_indexes, scores = map(np.concatenate, zip(*predictions))
                yield pa.StructArray.from_arrays(
                    [pa.array(labels).take(label_indexes), scores],
                    ["lang_pred", "score"],
                )

        text = expr("make_valid_utf8(coalesce(string(text), ''))")
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
        prediction = predict_language.asNondeterministic()(text).alias("_guess")
        return (
            documents.select(*passthrough_cols, prediction)
            .select("*", "_guess.*")
            .drop("_guess")
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_n: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts by language and bucket. Bucket `num_buckets` holds the document count."""
    letter_mask, counts = _build_letter_mask(), {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            language, row = counts.popitem()
            nonzero = np.flatnonzero(row)
            labels = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"lang": labels, "bucket": nonzero, "count": row[nonzero]}
            )

    for chunk in rebatch_by_text_size(batches, 4 * _CHUNK_BYTES):
        for language in chunk["lang"].unique().to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            ngram_buckets, _ = _hash_ngrams(texts, letter_mask, max_n, num_buckets)
            chunk_counts = sum(
                np.bincount(row, minlength=num_buckets + 1) for row in ngram_buckets
            )
            chunk_counts[num_buckets] = len(texts)
            counts[language] = counts.get(language, 0) + chunk_counts
            if len(counts) >= _MAX_BUFFERED_LANGUAGES:
                yield from flush_counts()
    yield from flush_counts()


def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _hash_ngrams(
    texts: pa.Array, letter_mask: np.ndarray, max_n: int, num_buckets: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return sparse features: for each n, the n-gram bucket at every position, plus text offsets.

    Texts are lowercased and padded with spaces, and runs of non-letters collapse to one space.
    N-grams that would extend past the end of their text go to the sentinel bucket `num_buckets`.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    code_points = np.frombuffer(
        concat_text_bytes(padded).tobytes().decode().encode("utf-32-le"), "<u4"
    )
    starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    is_letter = letter_mask.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))

    def iter_ngram_buckets() -> Iterator[np.ndarray]:
        hashes = np.ones(len(code_points), np.uint32)
        for lookahead in range(max_n):
            hashes = (hashes ^ np.roll(code_points, -lookahead)) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            buckets = (hashes.astype(np.int64) * num_buckets) >> 32
            buckets[np.maximum(offsets[1:, None] - np.arange(1, lookahead + 1), 0)] = (
                num_buckets
            )
            yield buckets

    return iter_ngram_buckets(), offsets


def _predict_best_language(
    ngram_buckets: Iterator[np.ndarray],
    offsets: np.ndarray,
    weights: np.ndarray,
    log_priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best language index (`len(log_priors)` if none) and its posterior."""
    has_letter = np.diff(offsets) > 1
    if not len(log_priors):
        return np.zeros(len(has_letter), np.int64), np.zeros(len(has_letter))
    log_joint = np.repeat(log_priors[:, None], len(has_letter), axis=1)
    num_ngrams = np.zeros(len(has_letter))
    for lookahead, buckets in enumerate(ngram_buckets):
        num_ngrams += np.maximum(np.diff(offsets) - lookahead, 0)
        for lang_scores, lang_weights in zip(log_joint, weights):
            lang_scores += np.add.reduceat(
                lang_weights.take(buckets), offsets[:-1], dtype=np.float64
            )
    class_scores = np.vstack(
        [log_joint, log_priors.min() - num_ngrams * np.log(weights.shape[1] - 1)]
    )
    odds = np.exp(class_scores - class_scores.max(axis=0))
    posterior = odds[:-1].max(axis=0) / odds.sum(axis=0)
    return (
        np.where(has_letter, log_joint.argmax(axis=0), len(log_priors)),
        posterior * has_letter,
    )
