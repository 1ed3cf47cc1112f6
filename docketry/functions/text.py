"""String cleaning and quoting. Whitespace means space, tab, carriage return and line feed."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_replace, trim

WHITESPACE_PATTERN = r"[ \t\r\n]"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and parentheses are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; Spark's `trim` would leave tabs."""
    return regexp_replace(text, rf"^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z", "")


def is_blank(column: str) -> Column:
    """Return whether a string column is null, empty or only whitespace."""
    return expr(rf"coalesce({column} RLIKE r'^{WHITESPACE_PATTERN}*\z', true)")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a party or lawyer name, remove `.` and `,`, and collapse whitespace."""
    cleaned_name = regexp_replace(lower(name), "[.,]", "")
    return trim(regexp_replace(cleaned_name, f"{WHITESPACE_PATTERN}+", " "))


def whole_number(column: str) -> Column:
    """Parse a string column as a bigint, accepting `123.0`; null if it is not an integer.

    The value is never cast to a float, so long ids do not lose precision.
    """
    integer_pattern = (
        rf"^{WHITESPACE_PATTERN}*[+-]?\d+(?=(?:\.0*)?{WHITESPACE_PATTERN}*\z)"
    )
    return expr(f"try_cast(regexp_substr({column}, r'{integer_pattern}') AS bigint)")
