from docketry.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
)


def outcome(df):
    return collect_by_id(df, "text", "n_lines", "n_dropped")


def test_keeps_duplicate_line_only_in_first_document(spark, as_if_large):
    first_text = "All rights reserved\nshort one\nall rights reserved\nÉté à la plage"
    second_text = (
        "short one\n\v ALL RIGHTS RESERVED\r\nété à la plage\n\nall rights reserved"
    )
    df = make_documents_df(
        spark,
        [first_text, second_text, "all rights reserved", "said twice\nsaid twice"],
    )
    assert outcome(drop_duplicate_lines(df)) == {
        0: (first_text, 4, 0),
        1: ("short one\nété à la plage\n", 5, 2),
        2: ("", 1, 1),
        3: ("said twice\nsaid twice", 2, 0),
    }


def test_threshold_counts_documents_not_lines(spark):
    df = make_documents_df(spark, ["a\nb\nb", "a\nb\nb", "a"])
    deduped_df = drop_duplicate_lines(df, min_documents=3, min_length=1)
    assert outcome(deduped_df) == {
        0: ("a\nb\nb", 3, 0),
        1: ("b\nb", 3, 1),
        2: ("", 1, 1),
    }


def test_edge_case_documents(spark):
    first_doc_by_key, expected = {}, {}
    for doc_id, text in sorted(EDGE_CASE_TEXTS.items()):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line).strip(" \t\n\v\f\r") for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    assert outcome(drop_duplicate_lines(make_edge_case_documents(spark))) == expected


def test_empty_table(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).collect() == []
