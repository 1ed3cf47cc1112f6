"""Check that identity resolution keeps shuffle volume low without losing matches."""

import itertools
import random
import string
from unittest import mock

from docketry.operators import joins, similarity
from docketry.reports import identities
from tests.builders import document, make_input_df, make_party, values
from tests.costs import recorded_stages


def random_words(count, length):
    rng = random.Random(length)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for _ in range(count)
    ]


def test_similarity_join_shuffles_few_records_per_long_name(spark):
    names_df = spark.createDataFrame(
        [(word,) for word in random_words(500, 40)], "name string"
    )
    with recorded_stages(spark) as stages:
        assert similarity.find_similar_names(names_df, 1).collect() == []
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 5 * 500


def test_oversized_blocks_are_split_without_losing_pairs(spark):
    stems = [
        "".join(letters)
        for n in (3, 4, 5)
        for letters in itertools.product("abé", repeat=n)
    ]
    rows = [
        (template.format(stem),)
        for stem in stems
        for template in ("{} mutual bank", "county of {}")
    ]
    names_df = spark.createDataFrame(rows, "name string").coalesce(1)
    expected_df = (
        names_df.toDF("a")
        .crossJoin(names_df.toDF("b"))
        .filter("a < b AND levenshtein(a, b) = 1")
    )
    with mock.patch.object(similarity, "_GROUP_ROWS", 20):
        blocks_df = similarity._explode_edit_windows(names_df).selectExpr(
            f"{similarity._BLOCKING_KEY_SQL} AS digest"
        )
        assert max(values(blocks_df.groupBy("digest").count(), "count")) <= 20
        assert values(
            similarity.find_similar_names(names_df, 1), "a.name", "b.name"
        ) == values(expected_df)


def test_undersized_key_filter_keeps_all_rows_and_has_no_false_negatives(spark):
    df = spark.range(2_000).selectExpr("id", "nullif(id % 1000, 7) AS key")
    keys_df = spark.range(0, 1_000, 10).toDF("key")
    with mock.patch.object(joins, "_FILTER_CELLS", 8):
        candidate_ids, unmatched_ids = (
            values(part, "id")
            for part in joins.split_by_key_membership(df, keys_df, "key")
        )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2_000))
    assert set(range(0, 2_000, 10)) < set(candidate_ids)
    assert len(unmatched_ids) > 1_000


def test_similar_non_typo_pairs_are_not_materialized_or_shuffled(spark, as_if_large):
    # Synthetic person names, each at edit distance 1 from 25 others.
    names = [
        f"{x}andor {surname}"
        for x in string.ascii_lowercase
        for surname in random_words(40, 9)
    ]
    documents = [
        document(f"case {n}", parties=[make_party(name)])
        for n, name in enumerate(names)
    ]
    with recorded_stages(spark) as stages:
        resolved_df = identities.resolve_litigant_identities(
            make_input_df(spark, "case_documents", documents)
        )
        assert values(resolved_df, "canonical_name") == sorted(names)
    records_written = sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )
    assert len(names) < records_written < 12 * len(names)


def test_detects_typos_in_words_too_rare_to_broadcast(spark):
    # Synthetic company names.
    names = 9 * ["Norvane Freight Inc"] + ["Norvane Frieght Inc", "Norvane Freigt Inc"]
    documents = [
        document(f"case {n}", parties=[make_party(name)])
        for n, name in enumerate(names)
    ]
    with mock.patch.object(identities, "_COMMON_WORDS", 1):
        resolved_df = identities.resolve_litigant_identities(
            make_input_df(spark, "case_documents", documents)
        )
    assert values(resolved_df, "canonical_name") == 10 * ["norvane freight inc"] + [
        "norvane frieght inc"
    ]
