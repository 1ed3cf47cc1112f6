"""Column expressions for case document features. Columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    exists,
    expr,
    lower,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from docketry.functions.text import WHITESPACE_PATTERN


def element_count(array_col: str) -> Column:
    """Return the array length, or 0 for a null array."""
    return expr(f"bigint(coalesce(array_size({array_col}), 0))")


def party_count(parties_col: str, party_type: str) -> Column:
    """Count the parties whose type exactly matches `party_type`."""
    party_types = col(f"{parties_col}.party_type")
    match_count = array_size(party_types) - array_size(
        array_remove(party_types, party_type)
    )
    return zeroifnull(match_count).cast("bigint")


def is_pro_se(party: Column) -> Column:
    """Return whether a party is listed as its own counsel (case-insensitive); never null."""
    party_name = lower(party["name"])
    is_own_counsel = exists(
        party["counsel"], lambda lawyer: lower(lawyer["name"]) == party_name
    )
    return is_own_counsel.eqNullSafe(True)


def has_pro_se_party(parties_col: str) -> Column:
    """Return whether any party in the case is self-represented; never null."""
    return exists(parties_col, is_pro_se).eqNullSafe(True)


def suit_code(nature_suit: str) -> Column:
    """The first token of a nature of suit such as `440 Civil Rights`, if it is an integer."""
    code_pattern = rf"r'^{WHITESPACE_PATTERN}*([+-]?\d+)(?:{WHITESPACE_PATTERN}|\z)'"
    # `regexp_substr` would be shorter, but it adds a projection that blocks nested column pruning.
    code_sql = f"regexp_extract({nature_suit}, {code_pattern})"
    return expr(
        f"if({nature_suit} RLIKE {code_pattern}, try_cast({code_sql} AS bigint), null)"
    )


def has_closed_flag(flags_col: str, flags_type: DataType) -> Column:
    """Return whether the flags contain `CLOSED` as an array element or substring; never null."""
    array_sql, text_sql = _flag_array_and_text_sql(flags_col, flags_type)
    return expr(
        f"coalesce(array_contains({array_sql}, 'CLOSED'), contains({text_sql}, 'CLOSED'), false)"
    )


def flags_to_array(flags_col: str, flags_type: DataType) -> Column:
    """Normalize flags stored as an array or a comma-separated string to an array."""
    array_sql, text_sql = _flag_array_and_text_sql(flags_col, flags_type)
    return expr(
        f"coalesce({array_sql}, array_remove(split(trim({text_sql}), ' *, *'), ''))"
    )


def duration_days() -> Column:
    """Return the days from `filing_date` to `terminating_date`, or null if unknown or negative."""
    return expr(
        "if(terminating_date >= filing_date, bigint(datediff(terminating_date, filing_date)), null)"
    )


def _flag_array_and_text_sql(flags_col: str, flags_type: DataType) -> tuple[str, str]:
    """Return SQL for the flags as an array and as a string, one of which evaluates to null.

    A variant column can hold either type, so it is resolved per row.
    """
    if isinstance(flags_type, ArrayType):
        return flags_col, "string(null)"
    if isinstance(flags_type, VariantType):
        return (
            f"try_cast({flags_col} AS array<string>)",
            f"if(schema_of_variant({flags_col}) = 'STRING', string({flags_col}), null)",
        )
    return "cast(null AS array<string>)", flags_col
