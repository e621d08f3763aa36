"""Schema inference and schema drift reporting for JSON lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from layerflow.functions.json_values import JsonValue, parse_objects
from layerflow.sources.json_records import sanitize_column_names
from layerflow.sources.lines import file_keys

type Path = tuple[str, ...]
"""The field names leading to a nested value. An empty name denotes array elements."""

_NAME = JsonValue("key")
_VALUE = JsonValue("value")
_SCALAR_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}


def _members(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each line that is a JSON object into one row per top-level field."""
    parsed_df, record = parse_objects(lines, "line")
    members = parsed_df.selectExpr(*keep, f"explode({record.members})")
    return members.selectExpr(*keep, f"{_NAME.text} AS field_name", "value")


def _explode_children(values: DataFrame, name_column: str) -> DataFrame:
    """Explode each ``value`` into one row per object member or array element."""
    path_cols = values.columns[:-1]
    array_entries = (
        f"transform({_VALUE.elements}, element -> struct('' AS key, element AS value))"
    )
    inline_expr = (
        f"inline(coalesce(map_entries({_VALUE.as_object.members}), {array_entries}))"
    )
    children = values.selectExpr(*path_cols, inline_expr)
    return children.selectExpr(*path_cols, f"{_NAME.text} AS {name_column}", "value")


def _types(values: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and ``value_count`` of the non-null values at each path."""
    path_cols = values.columns[:-1]
    is_integer = f"value IS NULL OR {_VALUE.as_type(LongType())} IS NOT NULL"
    inferred_type = """CASE WHEN min(kind) != max(kind) THEN 'string'
                            WHEN min(kind) = 'number' THEN if(every(is_integer), 'bigint', 'double')
                            WHEN min(kind) = 'object' THEN 'struct'
                            ELSE coalesce(min(kind), 'string') END"""
    return (
        values.selectExpr(
            *path_cols, f"{_VALUE.kind} AS kind", f"{is_integer} AS is_integer"
        )
        .groupBy(*path_cols, "kind", "is_integer")
        .count()
        .withColumn("kind", F.expr("nullif(kind, 'null')"))
        .groupBy(*path_cols)
        .agg(
            F.expr(inferred_type).alias("inferred_type"),
            F.expr("sum(if(kind IS NULL, 0, count))").alias("value_count"),
        )
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return each top-level ``field_name`` with its ``inferred_type`` and ``value_count``.

    Nulls are ignored. Integers mixed with doubles widen to double, and any other type conflict
    falls back to string.
    """
    return _types(_members(lines))


def _build_struct_at(
    path: Path, types_by_path: Mapping[Path, Mapping[str, str]]
) -> StructType:
    """Build the struct at ``path`` from the inferred types, with fields sorted alphabetically."""

    def resolve_type(name: str, inferred_type: str) -> DataType:
        child_struct = _build_struct_at((*path, name), types_by_path)
        if inferred_type == "array" and (*path, name) in types_by_path:
            return ArrayType(child_struct[0].dataType if child_struct else StringType())
        # Parquet cannot store empty structs or names that differ only in case; keep these as JSON.
        if (
            inferred_type == "struct"
            and child_struct
            and sanitize_column_names(child_struct.names) == child_struct.names
        ):
            return child_struct
        return _SCALAR_TYPES.get(inferred_type, StringType())

    types = types_by_path.get(path, {})
    names = sorted(types, key=lambda name: (name.lower(), name.swapcase()))
    return StructType(
        [StructField(name, resolve_type(name, types[name])) for name in names]
    )


def build_schema(fields: DataFrame) -> StructType:
    """Build a schema from :func:`infer_fields` output. Objects and arrays stay JSON strings."""
    return _build_struct_at(
        (), {(): {row.field_name: row.inferred_type for row in fields.collect()}}
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer one column per top-level field in a single pass, regardless of width or nesting."""
    return build_schema(infer_fields(lines))


def infer_nested_schema(lines: DataFrame) -> StructType:
    """Infer a schema with structs and arrays at any depth, using one pass per nesting level.

    Every key becomes a field, so this is unsuitable for map-like objects with dynamic keys.
    """
    types_by_path: dict[Path, dict[str, str]] = {}
    values = _members(lines)
    while True:
        nested_names = set()
        for *parent, name, inferred_type, _ in _types(values).collect():
            types_by_path.setdefault(tuple(parent), {})[name] = inferred_type
            if inferred_type in ("struct", "array"):
                types_by_path[*parent, name] = {}
                nested_names.add(name)
        if not nested_names:
            return _build_struct_at((), types_by_path)
        *path_cols, _ = values.columns
        values = _explode_children(
            values.filter(F.col(path_cols[-1]).isin(nested_names)),
            f"name_{len(path_cols)}",
        )


def summarize_field_drift(
    lines: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Return line counts, file counts and first and last landing times per field and JSON type."""
    file_stats = (
        _members(lines, [*file_keys(lines), "landed_at"])
        .withColumn("value_kind", F.expr(_VALUE.kind))
        .groupBy("field_name", "value_kind", *file_keys(lines))
        .agg(
            F.count("*").alias("lines"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    return file_stats.groupBy("field_name", "value_kind").agg(
        F.col("field_name").isin(*declared_fields).alias("is_declared"),
        F.sum("lines").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )
