import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from docketry.sources.filesystem import exists
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
)

STAGES = dict(corpus_pipeline.STAGES)

pytestmark = pytest.mark.filterwarnings("ignore:the targets conflict")


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {0, 1, 2, 5}),
        ("exact_dedup", {0, 6}),
        ("near_dedup", {4, 7, 10}),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_columns(spark, name, dropped):
    df = make_edge_case_documents(spark)
    filtered_df = STAGES[name](spark, df, "")
    assert filtered_df.dtypes == df.dtypes
    assert collect_by_id(filtered_df, "text", "kept", "score") == {
        i: (text, "other", "other")
        for i, text in EDGE_CASE_TEXTS.items()
        if i not in dropped
    }


def test_mixing_and_packing_handle_edge_case_rows(spark):
    df = make_edge_case_documents(spark)
    sample_df = STAGES["mixing"](spark, df, "")
    assert sample_df.dtypes == df.dtypes
    sampled_texts = collect_by_id(sample_df, "text")
    assert sampled_texts and all(
        text == EDGE_CASE_TEXTS[i] for i, (text,) in sampled_texts.items()
    )
    segments = STAGES["packing"](spark, df, "").collect()
    assert {segment.doc_id for segment in segments} == set(EDGE_CASE_TEXTS)


def test_language_id_fills_missing_labels_and_handles_unlabelled_corpus(spark):
    labelled = [
        (1, "the cat and the hat", "en", None),
        (2, "le chat et le chapeau", "fr", None),
    ]
    unlabelled = [(3, "the hat", None, None), (4, "404", None, None)]
    filtered_df = STAGES["language_id"](
        spark, spark.createDataFrame(labelled + unlabelled, SCHEMA), ""
    )
    assert collect_by_id(filtered_df, "lang") == {1: ("en",), 2: ("fr",), 3: ("en",)}
    filtered_df = STAGES["language_id"](
        spark, spark.createDataFrame(unlabelled, SCHEMA), ""
    )
    assert collect_by_id(filtered_df, "lang") == {3: (None,)}


def test_language_id_drops_only_gibberish_and_unknown_scripts(spark, data_dir):
    corpus_df = spark.read.parquet(str(data_dir / "sf0.001/documents.parquet")).drop(
        "n_chars"
    )
    # These texts are synthetic test data.
    outlier_texts = [
        "Совсем другой язык и другое письмо",
        "xkqzjvwp fgkxqzzv bkwqjxpf vvzkqjdw",
    ]
    unlabelled = [(-1 - i, text, None, "web") for i, text in enumerate(outlier_texts)]
    filtered_df = STAGES["language_id"](
        spark, corpus_df.union(spark.createDataFrame(unlabelled, SCHEMA)), ""
    )
    assert collect_by_id(filtered_df, "lang") == collect_by_id(corpus_df, "lang")


def test_all_stages_handle_empty_table(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        exists_by_stage.append([exists(spark, file) for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 4)
    make_documents_df(spark, ["one"]).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(corpus_pipeline.run(spark, str(tmp_path)), "text") == {
        0: ("one",)
    }
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [exists(spark, file) for file in input_files] == [True, False, False, False]


def test_pipeline_packs_about_half_of_distinct_texts_without_truncation(
    spark, data_dir, tmp_path
):
    table = pq.read_table(data_dir / "sf0.01/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    corpus_pipeline.main([str(data_dir / "sf0.01"), str(tmp_path / "sequences")], spark)
    segments_df = spark.read.parquet(str(tmp_path / "sequences"))
    packed_docs = segments_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in packed_docs
    )
    assert (
        0.35 * len(texts)
        < len({texts[row.doc_id] for row in packed_docs})
        == len(packed_docs)
    )
    assert len(packed_docs) < 0.6 * len(texts)
