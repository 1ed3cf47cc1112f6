"""Lenient parsing of the mixed date formats in court records.

Every function takes a column name or any string-valued SQL expression. Each supported format is
rewritten to year-month-day and cast, so invalid dates are rejected without a per-row exception and
results never depend on the session time zone. UTC offsets are dropped, not applied.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from docketry.functions.text import WHITESPACE_PATTERN

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

_YEAR = r"((?!0000)\d{4})"
_MINUTES_SECONDS = r":[0-5]\d:[0-5]\d"
_US_TIME = rf"( (?:[01]?\d|2[0-3]){_MINUTES_SECONDS})?"
_ISO_TIME = (
    rf"(?:([ T](?:[01]\d|2[0-3]){_MINUTES_SECONDS}(?:\.\d+)?)(?:Z|[+-]\d\d:\d\d)?)?"
)

# (pattern, replacement) pairs for numeric formats, most frequent first. The first to yield a valid
# date is used, so day-first applies only when month-first is invalid.
_NUMERIC_FORMATS = (
    (rf"(\d\d?)/(\d\d?)/{_YEAR}{_US_TIME}", "$3-$1-$2$4"),
    (rf"{_YEAR}-(\d\d)-(\d\d){_ISO_TIME}", "$1-$2-$3$4"),
    (rf"(\d\d?)/(\d\d?)/{_YEAR}", "$3-$2-$1"),
    (r"(\d\d?)/(\d\d?)/([0-5]\d|6[0-8])", "20$3-$1-$2"),
    (r"(\d\d?)/(\d\d?)/(69|[7-9]\d)", "19$3-$1-$2"),
)
_NAMED_MONTH_FORMAT = rf"(?i:{'|'.join(_MONTHS + _SHORT_MONTHS)}) (\d\d?), {_YEAR}"


def lenient_date(column: str) -> Column:
    """Parse a string as a date, returning null if it is unparseable."""
    return expr(_build_parse_sql(column, "date"))


def lenient_timestamp(column: str) -> Column:
    """Parse a string as a `timestamp_ntz`, defaulting to midnight; null if it is unparseable."""
    return expr(_build_parse_sql(column, "timestamp_ntz"))


def lenient_dates(column: str) -> Column:
    """Apply `lenient_date` to each element of a string array, preserving order."""
    return expr(
        f"transform({column}, date_text -> {_build_parse_sql('date_text', 'date')})"
    )


def _build_parse_sql(text_sql: str, sql_type: str) -> str:
    month_name = f"lower(regexp_extract({text_sql}, '[A-Za-z]{{3}}', 0))"
    month_number = f"find_in_set({month_name}, '{','.join(_SHORT_MONTHS)}')"
    candidates = [
        _rewrite(text_sql, pattern, replacement)
        for pattern, replacement in _NUMERIC_FORMATS
    ]
    candidates.append(
        f"replace({_rewrite(text_sql, _NAMED_MONTH_FORMAT, '$2-M-$1')}, 'M', string({month_number}))"
    )
    return (
        f"coalesce({', '.join(f'try_cast({iso} AS {sql_type})' for iso in candidates)})"
    )


def _rewrite(text_sql: str, pattern: str, replacement: str) -> str:
    """Build SQL that reformats a date string in a single regex pass.

    Non-matching input leaves the capture groups empty, so the result is not a valid date.
    """
    return rf"regexp_replace({text_sql}, r'^(?:{WHITESPACE_PATTERN}*{pattern}{WHITESPACE_PATTERN}*\z|(?s:.+))', '{replacement}')"
