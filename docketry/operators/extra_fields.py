"""Schema evolution: promote top-level case file fields missing from the declared schema to columns.

Every such field gets a column, however sparse it is. The column's metadata records the field's key,
so a field maps to the same table column in every batch.
"""

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import DataType, StructType

from docketry.functions.text import literal, quoted
from docketry.sources.schemas import (
    CASE_DOCUMENTS_SCHEMA,
    CASE_INDEX_SCHEMA,
    CRAWLER_FIELDS,
)
from docketry.sources.tables import COMMIT_COLUMN

# Fail the job above this many distinct keys, since they are then data rather than field names.
MAX_FIELDS = 10_000

_METADATA_KEY = "case_file_key"
# The value types that each column type can hold, ordered from narrowest to widest.
_COMPATIBLE_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "string": {"boolean", "bigint", "double", "string"},
}
# Persisted and temporary columns that jobs add to index rows.
_RESERVED_COLUMNS = {
    *CASE_INDEX_SCHEMA.names,
    *(name for name in CASE_DOCUMENTS_SCHEMA.names if name not in CRAWLER_FIELDS),
    *(
        "",
        "batch",
        "cohort_name",
        "crawl",
        "merge_action",
        "previous",
        "received_at",
        COMMIT_COLUMN,
    ),
    *("_key", "_metadata", "_newest", "_rank", "_row", "_slice", "_slices"),
}


@dataclasses.dataclass(frozen=True)
class CrawlFields:
    """The crawler fields to drop (`dropped`) and declared SQL types for other fields (`types`)."""

    dropped: Sequence[str] = tuple(CRAWLER_FIELDS)
    types: Mapping[str, str] = dataclasses.field(default_factory=dict)


def with_extra_columns(
    df: DataFrame,
    field_config: CrawlFields = CrawlFields(),
    table_schema: StructType | None = None,
) -> DataFrame:
    """Expand the `extra_fields` map into one column per key. Schema inference scans the rows once.

    Each column is named after its key, prefixed with `extra_` on a case-insensitive name collision.
    Values that do not match their field's declared type become null. Undeclared fields get the
    narrowest type that holds all their values, unless `df` is a batch for a table with the given
    `table_schema`. In that case new fields are strings, since later batches may contain any type,
    and a value incompatible with its existing column fails the job rather than being lost.
    """
    key_rows = (
        df.selectExpr("explode(extra_fields)")
        .groupBy("key")
        .agg(collect_set("value.kind"))
        .take(MAX_FIELDS + 1)
    )
    if len(key_rows) > MAX_FIELDS:
        raise ValueError(
            f"the files have more than {MAX_FIELDS} different top-level keys"
        )
    types_by_key = {
        key: () for key in field_config.types if key not in field_config.dropped
    } | dict(key_rows)
    existing_cols = [
        column for column in table_schema or () if column.name not in _RESERVED_COLUMNS
    ]
    existing_by_key = {
        column.metadata.get(_METADATA_KEY, column.name): column
        for column in existing_cols
    }
    used_names = {
        name.lower()
        for name in (*_RESERVED_COLUMNS, *df.columns, *(c.name for c in existing_cols))
    }
    columns = []
    for key, seen_types in sorted(types_by_key.items()):
        if key in existing_by_key:
            name, dtype = (
                existing_by_key[key].name,
                existing_by_key[key].dataType.simpleString(),
            )
        else:
            candidates = [
                dtype
                for dtype, allowed in _COMPATIBLE_TYPES.items()
                if allowed.issuperset(seen_types)
            ]
            name, dtype = key, (
                candidates[0] if seen_types and table_schema is None else "string"
            )
            while name.lower() in used_names:
                name = f"extra_{name}"
            used_names.add(name.lower())
        if key in field_config.types:
            dtype = DataType.fromDDL(field_config.types[key]).simpleString()
        elif not _COMPATIBLE_TYPES.get(dtype, _COMPATIBLE_TYPES["string"]).issuperset(
            seen_types
        ):
            raise TypeError(
                f"{key} is stored as {dtype}; declare that type to drop other values"
            )
        columns.append(
            _cast_extra_value(key, dtype).alias(name, metadata={_METADATA_KEY: key})
        )
    return df.select("*", *columns).drop("extra_fields")


def unpivot_extra_fields(index: DataFrame) -> DataFrame:
    """Unpivot to one row per `file_path` and non-null extra `field`, with a value column per type."""
    value_types = ("string", "bigint", "double", "boolean")

    def build_struct_sql(key: str, dtype: str, value_sql: str) -> str:
        target_type = dtype if dtype in value_types else "string"
        values = (
            f"{name}({value_sql if name == target_type else 'null'}) AS {name}_value"
            for name in value_types
        )
        fields = f"{literal(key)} AS field, {literal(dtype)} AS column_type, {', '.join(values)}"
        return f"if({value_sql} IS NULL, null, struct({fields}))"

    struct_exprs = [
        build_struct_sql(
            column.metadata[_METADATA_KEY],
            column.dataType.simpleString(),
            quoted(column.name),
        )
        for column in index.schema
        if _METADATA_KEY in column.metadata
    ]
    structs_sql = ", ".join(struct_exprs or [build_struct_sql("", "string", "null")])
    return index.selectExpr("file_path", f"inline(array_compact(array({structs_sql})))")


def get_extra_field(index: DataFrame, key: str) -> Column:
    """Return the field with this key as a string, whatever its column name; null if it is absent."""
    names = [
        field.name
        for field in index.schema
        if field.metadata.get(_METADATA_KEY, field.name) == key
    ]
    return expr(f"string({quoted(names[0]) if names else 'null'})").alias(key)


def _cast_extra_value(key: str, dtype: str) -> Column:
    value_sql = f"extra_fields[{literal(key)}]"
    if dtype.startswith(("array", "map", "struct")):
        return expr(f"from_json({value_sql}.text, {literal(dtype)})")
    allowed_types = ", ".join(
        map(literal, sorted(_COMPATIBLE_TYPES.get(dtype, _COMPATIBLE_TYPES["string"])))
    )
    return expr(
        f"if({value_sql}.kind IN ({allowed_types}), try_cast({value_sql}.text AS {dtype}), null)"
    )
