"""Queries that run each corpus operator over a full table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docketry.llm import language_model
from docketry.llm.block_naming import find_exact_duplicates
from docketry.llm.corpus import is_held_out, read_table, prepare_texts
from docketry.llm.language_id import LanguageClassifier
from docketry.llm.line_dedup import drop_duplicate_lines
from docketry.llm.lsh_forest import LshForestConfig, find_near_duplicates
from docketry.llm.mixing import TemperatureWeights, sample_mixture, profile_documents
from docketry.llm.packing import Vocabulary, assign_sequences, split_into_segments
from docketry.llm.range_join import find_near_duplicate_vectors
from docketry.llm.repeated_spans import remove_repeated_spans
from docketry.llm.url_filter import classify_urls, create_rule_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Square-root weighting boosts small groups without letting them dominate.
MIX_TARGETS = {
    "source": TemperatureWeights(0.5),
    "lang": TemperatureWeights(0.5),
    "topic": TemperatureWeights(0.5),
}
MIX_TOKEN_SHARE = 0.5


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in `folder`, which defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path, end_id=2, ignores_white_space=True)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a trigram model fit on 90% of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    model = language_model.train(documents.filter(~is_held_out(10)))
    return language_model.score(model, documents).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbor count and duplicate group at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 50+ bytes; return per-document counts and a cleaned-text hash."""
    return remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), window=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, directly or through an alias."""
    return classify_urls(
        read_table(spark, sf_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 80% of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    classifier = LanguageClassifier.fit(documents.filter(~is_held_out(5)))
    return classifier.predict(
        prepare_texts(documents), "doc_id", is_held_out(5).alias("held_out")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a balanced 50% sample."""
    return sample_mixture(
        profile_documents(read_table(spark, sf_dir, "documents")),
        MIX_TARGETS,
        MIX_TOKEN_SHARE,
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's position and checksum after packing at up to 4096 tokens."""
    segments = split_into_segments(
        read_table(spark, sf_dir, "documents"), load_word_vocabulary(), max_length=4096
    )
    checksums = segments.selectExpr(
        "doc_id", "start", "length", "crc32(ids) ids_crc32", "doc_tokens"
    )
    return assign_sequences(checksums).select(
        *checksums.columns, "sequence_id", "offset", "bucket"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    documents = read_table(spark, sf_dir, "documents")
    digests = prepare_texts(documents).selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256"
    )
    return find_exact_duplicates(documents).drop("identity").join(digests, "doc_id")


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document; return line counts and a cleaned-text hash."""
    cleaned = drop_duplicate_lines(
        read_table(spark, sf_dir, "documents"), 2, min_length=10
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 85% on three-word shingles."""
    config = LshForestConfig(shingle_words=3, min_percent=85)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), config)
