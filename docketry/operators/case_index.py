"""Flatten nested case documents into index rows and deduplicate them to one row per case."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    when,
)

from docketry.functions import cases
from docketry.functions.dates import lenient_date, lenient_timestamp
from docketry.functions.text import is_blank
from docketry.operators.cohorts import UNFILTERED_SCOPE, Scope
from docketry.operators.joins import lookup_join
from docketry.operators.rows import first_row_per_key
from docketry.sources.schemas import CRAWLER_FIELDS

# SQL for each raw date string. The first and last entry dates are chosen by position, not by value.
RAW_DATE_EXPRESSIONS = {
    "filing_date": "filing_date",
    "terminating_date": "terminating_date",
    "first_entry_date": "try_element_at(docket.date_filed, 1)",
    "last_entry_date": "try_element_at(docket.date_filed, -1)",
    "download_timestamp": "download_timestamp",
}


class UnreadableDateError(ValueError):
    """Raised when a strict load finds a non-blank date string that cannot be parsed."""


def parse_case_dates() -> dict[str, Column]:
    """Parse the five date fields of a document; unparseable values become null."""
    return {
        name: (
            lenient_timestamp(sql)
            if name == "download_timestamp"
            else lenient_date(sql)
        )
        for name, sql in RAW_DATE_EXPRESSIONS.items()
    }


def find_unreadable_dates(documents: DataFrame) -> DataFrame:
    """Return one row per document and date `field` whose `raw_value` is present but unparseable."""
    invalid_values = [
        when(
            parsed.isNull() & ~is_blank(RAW_DATE_EXPRESSIONS[name]),
            expr(RAW_DATE_EXPRESSIONS[name]),
        )
        for name, parsed in parse_case_dates().items()
    ]
    errors = map_filter(
        map_from_arrays(lit(list(RAW_DATE_EXPRESSIONS)), array(*invalid_values)),
        lambda _, raw: raw.isNotNull(),
    )
    exploded = documents.select(
        "file_path", "ucid", explode(errors).alias("field", "raw_value")
    )
    return exploded.select("file_path", "field", "ucid", "raw_value")


def require_readable_dates(documents: DataFrame) -> DataFrame:
    """Return the documents unchanged, or raise `UnreadableDateError` if a date is unparseable."""
    if error := find_unreadable_dates(documents).first():
        raise UnreadableDateError(
            f"{error.file_path}: {error.field} is {error.raw_value!r}"
        )
    return documents


def with_case_features(documents: DataFrame) -> DataFrame:
    """Parse the dates and add the derived feature columns, preserving all other fields."""
    flags_type = documents.schema["case_flags"].dataType
    enriched = documents.withColumns(
        {
            **parse_case_dates(),
            # Counting one nested field lets the scan prune the docket texts, the bulk of an archive.
            "num_entries": cases.element_count("docket.date_filed"),
            "has_pro_se_party": cases.has_pro_se_party("parties"),
            "num_defendants": cases.party_count("parties", "defendant"),
            "num_plaintiffs": cases.party_count("parties", "plaintiff"),
            "num_parties": cases.element_count("parties.party_type"),
            "nature_suit_code": cases.suit_code("nature_suit"),
        }
    )
    is_closed = isnotnull("terminating_date") | cases.has_closed_flag(
        "case_flags", flags_type
    )
    return enriched.withColumns(
        {
            "is_closed": is_closed,
            "case_flags": cases.flags_to_array("case_flags", flags_type),
        }
    )


def build_index_rows(
    documents: DataFrame, drop_fields: Sequence[str] = tuple(CRAWLER_FIELDS)
) -> DataFrame:
    """Build one flat feature row per document, dropping the docket, parties and crawler fields."""
    return with_case_features(documents).drop("docket", "parties", *drop_fields)


def with_courts(index: DataFrame, courts: DataFrame) -> DataFrame:
    """Add the columns from `build_court_dimension`, which are null for unknown courts.

    A document field whose name collides with one of them is renamed to `document_<name>`.
    """
    court_cols = set(courts.columns) - {"court"}
    renames = {
        name: f"document_{name}" for name in index.columns if name.lower() in court_cols
    }
    return lookup_join(index.withColumnsRenamed(renames), courts, "court")


def get_latest_downloads(index: DataFrame) -> DataFrame:
    """Return the latest download per case. Null timestamps sort oldest; the greatest path wins ties."""
    newest_first = [desc("download_timestamp"), desc("file_path")]
    return first_row_per_key(index.filter("ucid IS NOT NULL"), ["ucid"], newest_first)


def get_newer_downloads(
    stored: DataFrame, crawled: DataFrame, *compare_cols: str
) -> DataFrame:
    """Return the crawled rows to upsert as their case's current row; the crawled row wins a tie.

    `stored` has one row per case. The `previous` struct holds the `compare_cols` of the row being
    replaced, and is null for a new case.
    """
    previous = stored.select(
        "ucid", struct("download_timestamp", *compare_cols).alias("previous")
    )
    return (
        get_latest_downloads(crawled)
        .join(previous, "ucid", "left")
        .filter(
            "previous.download_timestamp IS NULL"
            " OR download_timestamp >= previous.download_timestamp"
        )
    )


def get_current_cases(
    index: DataFrame, scope: Scope = UNFILTERED_SCOPE, **derived_cols: Column
) -> DataFrame:
    """Return the cases whose latest row matches the scope, with `duration_days` added.

    `derived_cols` are additional columns, computed before the shuffle and only for rows in scope,
    so a caller can extract what it needs from dockets and parties without shuffling them.
    """
    in_scope = scope.predicate()
    enriched = index.withColumns(
        {name: when(in_scope, c) for name, c in derived_cols.items()}
    )
    current = get_latest_downloads(enriched).filter(in_scope)
    return current.withColumn("duration_days", cases.duration_days())


def with_document_counts(current_cases: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `num_documents`, the number of documents for each case."""
    return current_cases.join(
        documents.groupBy("ucid").agg(expr("count(*) AS num_documents")), "ucid"
    )
