"""Data quality checks for input data that the build would silently skip, drop or ignore."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from docketry.functions.cases import suit_code
from docketry.functions.dates import lenient_date
from docketry.functions.json_text import is_json_object, top_level_types
from docketry.functions.text import is_blank, literal
from docketry.operators import judges
from docketry.operators.crawl import is_case_path
from docketry.operators.rows import repartition_if_small
from docketry.sources.schemas import CRAWLER_FIELDS
from docketry.sources.scratch import materialize

# Keys required in a valid case file in addition to the crawler fields, and the non-nullable keys.
REQUIRED_KEYS = (
    "ucid",
    "court",
    "case_type",
    "filing_date",
    "terminating_date",
    "download_timestamp",
    "nature_suit",
    "case_flags",
    "docket",
    "parties",
)
NON_NULL_KEYS = ("ucid", "case_flags", "docket", "parties")


def file_problems(
    case_files: DataFrame, crawler_fields: Sequence[str] = tuple(CRAWLER_FIELDS)
) -> DataFrame:
    """Validate crawl files and return one row per file and `problem`.

    An invalid file has `ignored_path`, `malformed`, or any number of `missing:<key>` and
    `null:<key>` problems.
    """
    required_keys = map(literal, dict.fromkeys([*REQUIRED_KEYS, *crawler_fields]))
    checks = [
        f"if(types[{key}] IS NULL, 'missing:' || {key}, null)" for key in required_keys
    ]
    checks += [
        f"if(types['{key}'] = 'null', 'null:{key}', null)" for key in NON_NULL_KEYS
    ]
    problems = (
        when(~is_case_path(), lit(["ignored_path"]))
        .when(isnull("types"), lit(["malformed"]))
        .otherwise(expr(f"array_compact(array({', '.join(checks)}))"))
    )
    return _extract_field_types(case_files).select(
        "file_path", explode(problems).alias("problem"), "received_at"
    )


def profile_json_fields(case_files: DataFrame) -> DataFrame:
    """Count well-formed files by top-level field and JSON type, with first and last arrival."""
    # Also count every file under a null field to get the total in the same pass.
    entries_sql = "array_append(map_entries(types), null)"
    counts_df = materialize(
        _extract_field_types(case_files)
        .selectExpr("received_at", f"inline({entries_sql}) AS (field, json_type)")
        .groupBy("field", "json_type")
        .agg(
            expr("count(*) AS files"),
            expr("min(received_at) AS first_received"),
            expr("max(received_at) AS last_received"),
        )
    )
    total_files = counts_df.filter("field IS NULL").select("files").scalar()
    return counts_df.filter("field IS NOT NULL").select(
        "field",
        "json_type",
        "files",
        (col("files") / total_files).alias("share"),
        "first_received",
        "last_received",
    )


def compute_field_quality(documents: DataFrame) -> DataFrame:
    """Count missing and unparseable values per court in the fields used for cohort membership."""
    parsers = {
        "filing_date": lenient_date,
        "terminating_date": lenient_date,
        "download_timestamp": lenient_date,
        "nature_suit": suit_code,
    }
    field_counts = [
        struct(
            lit(field).alias("field"),
            expr("count(*) AS documents"),
            count_if(is_blank(field)).alias("missing"),
            count(parse(field)).alias("usable"),
        )
        for field, parse in parsers.items()
    ]
    return (
        documents.groupBy("court")
        .agg(array(*field_counts).alias("tallies"))
        .selectExpr("court", "inline(tallies)")
        .selectExpr(
            "* EXCEPT (usable)",
            "documents - missing - usable AS unreadable",
            "usable / documents AS usable_share",
        )
    )


def check_referential_integrity(
    documents: DataFrame,
    courts: DataFrame,
    mentions: DataFrame,
    crosswalk: DataFrame,
    bios: DataFrame,
) -> DataFrame:
    """Return duplicate and orphaned keys, with the row count for each.

    Both tables in a comparison are aggregated to one row per key before they are compared, so
    skewed keys add no cost, and a single comparison finds all problems for that key.
    """
    check_results = [
        _compare_keys(
            documents.select("ucid"),
            mentions.select("ucid"),
            repeated_case="if(here > 1, here, null)",
            case_without_mention="if(there = 0, here, null)",
            mention_without_case="if(here = 0, there, null)",
        ),
        _compare_keys(
            documents.select("court"),
            courts.select("abbreviation"),
            unknown_court="if(there = 0, here, null)",
        ),
        _compare_keys(
            mentions.select("sjid"),
            crosswalk.select("sjid"),
            unknown_judge="if(there = 0, here, null)",
        ),
        _compare_keys(
            crosswalk.select("nid"),
            bios.select("fjc_nid"),
            missing_biography="if(there = 0, here, null)",
            shared_biography="if(here > 1, here, null)",
        ),
    ]
    return functools.reduce(DataFrame.union, check_results)


def find_label_conflicts(mentions: DataFrame) -> DataFrame:
    """Find judges with multiple labels in a case, and flag whether the first is the most frequent.

    Judges are counted under their first label, so these conflicts show which counts may be wrong.
    """
    label_counts_df = (
        mentions.dropna(subset=["ucid", "sjid", "judge_label"])
        .filter(judges.is_resolved())
        .groupBy("ucid", "sjid", judges.normalized_judge_label().alias("label"))
        .agg(expr("count(*) AS uses"), expr("min(mention_seq) AS first_seen"))
    )
    return (
        label_counts_df.groupBy("ucid", "sjid")
        .agg(
            expr("sum(uses) AS mentions"),
            expr("count(*) AS distinct_labels"),
            expr("min_by(label, first_seen) AS first_label"),
            expr("min_by(label, struct(-uses, first_seen)) AS majority_label"),
            expr("max(uses) AS majority_mentions"),
        )
        .filter("distinct_labels > 1")
        .selectExpr("*", "first_label = majority_label AS first_is_majority")
    )


def compute_intercoder_agreement(codings: DataFrame) -> DataFrame:
    """Compute each coder's pairwise agreement rate with other coders of the same cases.

    Duplicate and undecided codings are excluded. `comparisons` is derived from per-case vote
    counts, which avoids a self-join of the codings.
    """
    coder_votes_df = (
        codings.dropna(subset=["ucid", "coder", "settled"])
        .distinct()
        .groupBy("ucid", "coder")
        .agg(expr("count_if(settled) AS ayes"), expr("count_if(NOT settled) AS noes"))
    )
    case_votes_df = coder_votes_df.groupBy("ucid").agg(
        expr("sum(ayes) AS all_ayes"), expr("sum(noes) AS all_noes")
    )
    agreements_sql = "sum(ayes * (all_ayes - ayes) + noes * (all_noes - noes))"
    comparisons_sql = "sum((ayes + noes) * (all_ayes + all_noes - ayes - noes))"
    return (
        coder_votes_df.join(case_votes_df, "ucid")
        .groupBy("coder")
        .agg(
            expr("sum(ayes + noes) AS readings"),
            expr("sum(ayes) / sum(ayes + noes) AS settled_share"),
            expr(f"{comparisons_sql} AS comparisons"),
            expr(f"try_divide({agreements_sql}, {comparisons_sql}) AS agreement"),
        )
    )


def _extract_field_types(case_files: DataFrame) -> DataFrame:
    """Deduplicate files by path and extract `top_level_types` from well-formed case files."""
    field_types = when(
        is_case_path() & is_json_object("file_text"), top_level_types("file_text")
    )
    files_df = repartition_if_small(case_files).withColumn("types", field_types)
    return files_df.select("file_path", "received_at", "types").dropDuplicates(
        ["file_path"]
    )


def _compare_keys(
    left_keys: DataFrame, right_keys: DataFrame, **checks: str
) -> DataFrame:
    """Count each key on the left (`here`) and right (`there`), and evaluate the named checks.

    A check reports a problem wherever its SQL expression is not null.
    """
    keys_df = left_keys.toDF("key").selectExpr("key", "true AS is_here")
    keys_df = keys_df.union(right_keys.toDF("key").selectExpr("key", "false"))
    stack_args = ", ".join(
        f"'{problem}', {count_sql}" for problem, count_sql in checks.items()
    )
    return (
        keys_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(expr("count_if(is_here) AS here"), expr("count_if(NOT is_here) AS there"))
        .selectExpr(
            "key", f"stack({len(checks)}, {stack_args}) AS (problem, row_count)"
        )
        .filter("row_count IS NOT NULL")
        .selectExpr("problem", "string(key) AS key_value", "row_count")
    )
