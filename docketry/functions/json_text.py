"""Column expressions that validate and inspect raw JSON strings. Columns are passed by name."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    exists,
    expr,
    map_from_entries,
    map_values,
    reverse,
    struct,
    transform,
    transform_values,
    when,
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SCALAR_PATTERN = r"^(?:true|false|-?\d[\d.eE+-]*)\z"


def is_json_object(json_col: str) -> Column:
    """Return whether the string is exactly one valid JSON object; never null.

    Spark's JSON functions stop after the first value and ignore trailing content. To detect it,
    the string is parsed as the first element of an array, and is valid only if the second element
    is an appended sentinel containing the string's own hash.
    """
    wrapped_sql = (
        f"""concat('[', {json_col}, ',{{"end of text":', xxhash64({json_col}), '}}]')"""
    )
    parsed_sql = f"from_json({wrapped_sql}, 'array<struct<`end of text`:string>>', {_STRICT_JSON_OPTIONS})"
    markers_sql = f"transform({parsed_sql}, (m, i) -> if(i = 0, string(m IS NOT NULL), m.`end of text`))"
    return expr(f"{markers_sql} <=> array('true', string(xxhash64({json_col})))")


def top_level_types(json_col: str) -> Column:
    """Map each top-level key of a valid JSON object to the JSON type of its last value.

    Parsed as strings, `12` and `"12"` are indistinguishable, so a space is inserted after every
    quote. It is ignored after a closing quote, but after an opening quote it becomes the value's
    first character and marks it as a string.
    """
    values_sql = f"""map_values(from_json(replace({json_col}, '"', '" '), 'map<string,string>'))"""
    entries_sql = f"""zip_with(json_object_keys({json_col}), {values_sql}, (k, v) -> struct(k AS key, CASE
        WHEN v IS NULL THEN 'null'
        WHEN startswith(v, ' ') THEN 'string'
        WHEN startswith(v, '[') THEN 'array'
        WHEN startswith(v, '{{') THEN 'object'
        WHEN v IN ('true', 'false') THEN 'boolean'
        ELSE 'number' END AS value))"""
    return _last_value_per_key(expr(entries_sql))


def extract_unknown_fields(json_col: str, known_keys: Sequence[str]) -> Column:
    """Map each top-level key not in `known_keys` to the `kind` and `text` of its last value.

    `kind` is the narrowest of boolean, bigint, double and string that can represent the value, or
    null for a null value. Arrays and objects are returned as JSON strings.
    """
    entries = expr(f"map_entries(from_json({json_col}, 'map<string,string>'))")
    unknown_fields = _last_value_per_key(
        F.filter(entries, lambda entry: ~entry["key"].isin(*known_keys))
    )

    def infer_types(fields: Column) -> Column:
        # Reparse the JSON only if a value could be either a quoted string or a number/boolean.
        is_ambiguous = exists(
            map_values(fields), lambda value: value.rlike(_SCALAR_PATTERN)
        )
        return _bind_once(
            when(is_ambiguous, top_level_types(json_col)),
            lambda types: transform_values(
                fields, lambda key, value: _infer_value_type(types[key], value)
            ),
        )

    return _bind_once(unknown_fields, infer_types)


def _infer_value_type(json_type: Column, raw_value: Column) -> Column:
    is_bigint = raw_value.rlike(r"^-?\d+\z") & raw_value.try_cast("bigint").isNotNull()
    inferred_type = (
        when(json_type == "boolean", "boolean")
        .when(json_type == "number", when(is_bigint, "bigint").otherwise("double"))
        .when(raw_value.isNotNull(), "string")
    )
    return struct(inferred_type.alias("kind"), raw_value.alias("text"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def _last_value_per_key(entries: Column) -> Column:
    """Build a map with the last value per key; JSON allows duplicate keys but Spark maps do not."""

    def deduplicate_keys(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        return F.filter(
            reversed_entries, lambda e, i: array_position(keys, e["key"]) == i + 1
        )

    return map_from_entries(_bind_once(reverse(entries), deduplicate_keys))
