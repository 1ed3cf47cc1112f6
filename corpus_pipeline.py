"""Training data pipeline: filter, deduplicate, mix and pack raw documents into token sequences.

Each stage takes `(spark, docs, sf_dir)` and reads only `docs`. All but the last return a subset of
the rows and preserve every input column, regardless of its name. Every stage drops rows with a
null id, deduplicates by id, processes long texts without truncation, and returns no rows for an
empty input.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from docketry.llm.block_naming import find_exact_duplicates
from docketry.llm.corpus import deduplicate_by_id, read_table
from docketry.llm.language_id import LanguageClassifier
from docketry.llm.layout import split_by_bloom_filter
from docketry.llm.lsh_forest import LshForestConfig, find_near_duplicates
from docketry.llm.mixing import sample_mixture, profile_documents
from docketry.llm.packing import pack
from docketry.llm.queries import MIX_TARGETS, MIX_TOKEN_SHARE, load_word_vocabulary
from docketry.llm.staging import staging, store
from docketry.operators.rows import repartition_if_small
from docketry.session import get_spark_session

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a known language.

    The classifier is trained on the labelled rows, and a null `lang` is filled with its prediction.
    If no row is labelled there is no training data, so only texts without letters are dropped.
    """
    classifier = LanguageClassifier.fit(docs)
    deduplicated_df = repartition_if_small(deduplicate_by_id(docs))
    if not classifier.languages:
        return deduplicated_df.filter(col("text").rlike(r"\p{L}"))
    row_with_lang = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        classifier.predict(deduplicated_df, struct("*").alias("row"))
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(row_with_lang.alias("row"))
        .select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id; null and empty texts count as equal."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Texts are linked at 80% similarity of their five-word shingles. Texts without words are kept.
    """
    lsh_config = LshForestConfig(shingle_words=5, min_percent=80)
    return _exclude_documents(
        docs, find_near_duplicates(docs, lsh_config).filter("NOT kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic; null is its own group."""
    return _exclude_documents(
        docs,
        sample_mixture(profile_documents(docs), MIX_TARGETS, MIX_TOKEN_SHARE).filter(
            "NOT selected"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack texts into sequences; a null or empty text yields only the EOS token."""
    return pack(docs, load_word_vocabulary(), max_length=4096)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result in shared storage.

    Each intermediate result is deleted once the next is written, so at most two exist at a time.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as staging_stack:
        for stage in filter_stages:
            with staging_stack.pop_all():
                materialize = staging_stack.enter_context(staging(spark))
                docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline and write the sequences to a new folder, partitioned by bucket."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to create")
    options = parser.parse_args(arguments)
    run(spark or get_spark_session(), options.inputs).write.parquet(
        options.output, partitionBy="bucket"
    )


def _exclude_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Anti-join `docs` with `dropped`; a Bloom filter lets most rows skip the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        deduplicate_by_id(docs), dropped
    )
    dropped_ids_df = dropped.select("doc_id").hint("merge")
    return unmatched_df.unionByName(
        candidates_df.join(dropped_ids_df, "doc_id", "left_anti")
    )


if __name__ == "__main__":
    main()
