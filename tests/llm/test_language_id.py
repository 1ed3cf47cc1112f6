import math
import re
from collections import Counter

import pytest

from docketry.llm import queries
from docketry.llm.corpus import read_table, prepare_texts
from docketry.llm.language_id import LanguageClassifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
)


def make_labelled_df(spark, examples):
    rows = [(i, text, lang, None) for i, (text, lang) in enumerate(examples)]
    return spark.createDataFrame(rows, SCHEMA)


def collect_predictions(classifier, df):
    return collect_by_id(classifier.predict(df, "doc_id"), "lang_pred", "score")


def char_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + n]
        for n in (1, 2, 3, 4)
        for i in range(len(normalized) - n + 1)
    ]


def test_scores_match_reference_naive_bayes_posteriors(spark):
    examples = [("The cat, the hat", "en"), ("a hat", "en"), ("Le chat a été là", "fr")]
    counts = {"en": Counter(), "fr": Counter()}
    for text, lang in examples:
        counts[lang].update(char_ngrams(text))
    vocabulary = counts["en"].keys() | counts["fr"].keys()

    def reference_predict(text):
        joint_probs = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 0.1)
                / (counts[lang].total() + 0.1 * len(vocabulary))
                for ngram in char_ngrams(text)
                if ngram in vocabulary
            )
            for lang, prior in [("en", 2), ("fr", 1)]
        }
        best_lang = max(joint_probs, key=joint_probs.get)
        return best_lang, pytest.approx(
            joint_probs[best_lang] / sum(joint_probs.values()), rel=1e-4
        )

    texts = ["a", "c", "at 3 e", "ÉTÉ", "the", "Ω"]
    classifier = LanguageClassifier.fit(
        make_labelled_df(spark, [*examples, ("42", "fr"), ("le", None)])
    )
    assert collect_predictions(classifier, make_documents_df(spark, texts)) == dict(
        enumerate(map(reference_predict, texts))
    )


def test_breaks_ties_alphabetically_by_language(spark):
    classifier = LanguageClassifier.fit(
        make_labelled_df(spark, [("same", "nb"), ("same", "da")])
    )
    assert collect_predictions(classifier, make_documents_df(spark, ["same"])) == {
        0: ("da", pytest.approx(0.5))
    }


def test_edge_case_documents(spark):
    df = make_edge_case_documents(spark)
    predictions = collect_predictions(LanguageClassifier.fit(df), prepare_texts(df))
    assert predictions.keys() == EDGE_CASE_TEXTS.keys()
    assert {i for i, prediction in predictions.items() if prediction == ("und", 0)} == {
        0,
        1,
        2,
        5,
    }
    assert {lang for lang, _ in predictions.values()} == {"en", "fr", "und"}


def test_predicts_undetermined_when_fit_on_empty_table(spark):
    classifier = LanguageClassifier.fit(make_documents_df(spark, []))
    assert collect_predictions(classifier, make_documents_df(spark, [])) == {}
    assert collect_predictions(classifier, make_documents_df(spark, ["words"])) == {
        0: ("und", 0)
    }


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages times buckets"):
        LanguageClassifier.fit(
            make_labelled_df(spark, [("text", f"l{i}") for i in range(300)])
        )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    documents_df = read_table(spark, data_dir / "sf0.01", "documents")
    masked_lang_expr = "if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang) AS lang"
    documents_df.selectExpr("doc_id", "text", masked_lang_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions_df = queries.predicted_languages(spark, str(tmp_path))
    held_out_df = predictions_df.filter("held_out").join(documents_df, "doc_id")
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 150 and accuracy > 0.97
