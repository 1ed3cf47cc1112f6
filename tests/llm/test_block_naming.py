import itertools
import zlib

from docketry.llm import block_naming
from docketry.llm.block_naming import find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents,
)


def reference_exact_dedup(texts):
    groups = {
        i: [j for j in texts if (texts[j] or "") == (texts[i] or "")] for i in texts
    }
    return {i: (max(group), len(group), i == max(group)) for i, group in groups.items()}


def outcome(df):
    return collect_by_id(df, "keep_id", "group_size", "kept")


def test_distinguishes_texts_by_block_order_and_length_despite_bucket_collisions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(block_naming, "_BUCKETS", 5)
    short_texts = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("a\0", repeat=size)
    ]
    texts = dict(
        enumerate(
            short_texts
            + short_texts[::3]
            + ["aé" * 4] * 90
            + ["aé" * 4 + "a", "aè" * 4]
        )
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, texts), block_bytes=2, slice_rows=60
    )
    assert outcome(result_df) == reference_exact_dedup(texts)
    assert result_df.select("identity").distinct().count() == len(set(texts.values()))


def test_blocks_match_python_slices_at_split_boundaries(spark):
    digits = "".join(map(str, range(30_000)))
    sizes = [0, 1, 3, 4, 383, 384, 385, 49_151, 49_152, 49_153, 100_000]
    blocks_df = block_naming._split_into_blocks(
        make_documents_df(spark, {n: digits[:n] for n in sizes}), 3
    )
    assert sorted(blocks_df.collect()) == [
        (n, len(offsets), position, digits[offset : min(n, offset + 3)].encode())
        for n in sizes
        for offsets in [range(0, max(n, 1), 3)]
        for position, offset in enumerate(offsets)
    ]


def test_splits_40_mb_text_without_data_loss(spark):
    df = spark.range(1).selectExpr(
        "id AS doc_id", "repeat(concat(id, 'é!'), 10 << 20) AS text"
    )
    actual = (
        block_naming._split_into_blocks(df, 1024)
        .selectExpr("max(place)", "sum(crc32(value))")
        .first()
    )
    assert actual == (40_959, 40_960 * zlib.crc32("0é!".encode() * 256))


def test_edge_case_documents(spark):
    result_df = find_exact_duplicates(
        make_edge_case_documents(spark), block_bytes=30_000
    )
    assert outcome(result_df) == reference_exact_dedup(EDGE_CASE_TEXTS)


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
