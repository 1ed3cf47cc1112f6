"""Test that the language model shuffles only distinct words and n-grams, not individual tokens."""

from contextlib import nullcontext

import pytest

from docketry.llm import language_model
from docketry.llm.staging import staging_by
from tests.builders import values
from tests.costs import recorded_stages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
    random_text,
)
from tests.llm.test_language_model import COLUMNS, ReferenceModel


def total_shuffle_write_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_shuffle_size_barely_grows_with_text_length_for_same_ngrams(spark, as_if_large):
    def measure_shuffle_bytes(num_words):
        df = make_documents_df(
            spark, [random_text(seed, num_words, 8) for seed in range(20)]
        )
        with recorded_stages(spark) as stages:
            language_model.score(language_model.train(df), df)
        return total_shuffle_write_bytes(stages)

    assert measure_shuffle_bytes(50_000) < 1.5 * measure_shuffle_bytes(5_000)


def test_edge_case_scores_match_reference_with_many_chunks_and_buckets(
    spark, as_if_large
):
    df = make_edge_case_documents(spark)
    reference = ReferenceModel(EDGE_CASE_TEXTS.values())
    model = language_model.train(df, shard_tokens=5_000, chunk_bytes=100)
    scores_df = language_model.score(model, df, chunk_bytes=200)
    assert collect_by_id(scores_df, *COLUMNS) == {
        i: reference.score(text) for i, text in EDGE_CASE_TEXTS.items()
    }


def test_partition_count_scales_with_input_size(spark, tmp_path):
    def estimate_partitions(num_docs):
        path = str(tmp_path / str(num_docs))
        make_documents_df(
            spark, [random_text(seed, 500) for seed in range(num_docs)]
        ).write.parquet(path)
        return language_model._estimate_num_partitions(spark.read.parquet(path), 10_000)

    assert estimate_partitions(1_000) > 5 * estimate_partitions(100)


def test_bucketed_tables_join_without_shuffle_and_are_dropped_on_failure(
    spark, as_if_large
):
    tables_before = spark.catalog.listTables()
    with pytest.raises(OSError, match="stopped by the test"), staging_by(
        spark, "id", 5
    ) as stage:
        left_df = stage(spark.range(0, 30, 2))
        right_df = stage(spark.range(0, 30, 3))
        with recorded_stages(spark) as stages:
            assert values(left_df.join(right_df, "id")) == [0, 6, 12, 18, 24]
        raise OSError("stopped by the test")
    assert total_shuffle_write_bytes(stages) == 0
    assert spark.catalog.listTables() == tables_before


def test_staging_path_may_contain_glob_characters(spark, tmp_path, monkeypatch):
    staging_dir = nullcontext(str(tmp_path / "my [shared] {folder} 5%"))
    monkeypatch.setattr(
        "docketry.llm.staging.short_lived_folder", lambda _: staging_dir
    )
    with staging_by(spark, "id", 2) as stage:
        assert values(stage(spark.range(3))) == [0, 1, 2]
