"""Parse JSON lines into rows, rescuing data that does not match the schema."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow.functions.columns import (
    any_of,
    column,
    columns,
    with_pushdown_barrier,
    quote,
)
from layerflow.functions.json_values import JsonValue, parse_objects
from layerflow.functions.scalars import ISO_FORMATS, TimeFormats
from layerflow.sources.lines import file_keys, has_content, numbered
from layerflow.sources.malformed import apply_mode

CORRUPT_RECORD = "_corrupt_record"
"""The column holding the raw text of a line or payload that is not a JSON object."""


def sanitize_column_names(
    names: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Add a numeric suffix to empty, reserved or duplicate names, compared case-insensitively."""
    seen = {name.lower() for name in reserved}
    sanitized = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen or not candidate:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        sanitized.append(candidate)
    return sanitized


def decode_objects(
    df: DataFrame,
    text_column: str,
    schema: StructType,
    formats: TimeFormats = ISO_FORMATS,
    keep: Sequence[str] = (),
    rescued_column: str | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Decode a column of JSON objects into one column per field, after the ``keep`` SQL expressions.

    Fields are matched by exact name, and values of the wrong type become null. ``rescued_column``
    holds a JSON object of the mistyped and undeclared values, or null if there are none. Text that
    is not a JSON object populates only ``_corrupt_record``. For ``mode``, both corrupt records and
    type mismatches count as malformed.
    """
    parsed_df, record = parse_objects(df, text_column)
    if mode != "PERMISSIVE":
        malformed_conditions = [
            record[field.name].misfits(field.dataType, formats) for field in schema
        ]
        malformed_conditions.append(
            f"{record.is_absent} AND {quote(text_column)} IS NOT NULL"
        )
        parsed_df = apply_mode(
            parsed_df,
            mode,
            any_of(map(F.expr, malformed_conditions)),
            column(text_column),
        )
    passthrough_cols = df.selectExpr(*keep).columns
    extra_exprs = {}
    if rescued_column:
        parsed_df = with_pushdown_barrier(
            parsed_df, "_surplus", F.expr(record.surplus(schema, formats).members)
        )
        extra_exprs[rescued_column] = replace(record, members="_surplus").json
    if CORRUPT_RECORD not in passthrough_cols:
        extra_exprs[CORRUPT_RECORD] = (
            f"if({record.is_absent}, {quote(text_column)}, NULL)"
        )
    names = sanitize_column_names(schema.names, [*passthrough_cols, *extra_exprs])
    field_exprs = {
        n: record[f.name].as_type(f.dataType, formats) for n, f in zip(names, schema)
    }
    aliased_exprs = [
        f"{sql} AS {quote(name)}" for name, sql in (field_exprs | extra_exprs).items()
    ]
    return parsed_df.selectExpr(*keep, *aliased_exprs)


def find_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not JSON objects, with their ``line_no`` in the file."""
    parsed_df, record = parse_objects(lines, "line")
    # Every line must be numbered, but only the text of corrupt lines needs to be shuffled.
    corrupt_text = F.when(
        has_content() & F.expr(record.is_absent), F.col("line")
    ).alias("line")
    numbered_df = numbered(
        parsed_df.select("line_id", *file_keys(lines), corrupt_text), sized_from=lines
    )
    return numbered_df.filter("line IS NOT NULL").select(
        "line_id", *file_keys(lines), "line_no", "line"
    )


def promote_rescued(
    df: DataFrame,
    rescued_column: str,
    fields: StructType,
    formats: TimeFormats = ISO_FORMATS,
) -> DataFrame:
    """Promote rescued values to new columns, so the schema can evolve without reloading files.

    Values that are not in ``fields``, or have the wrong type, stay in ``rescued_column``.
    """
    keep = columns(name for name in df.columns if name != rescued_column)
    return decode_objects(df, rescued_column, fields, formats, keep, rescued_column)


def explode_rescued_values(
    df: DataFrame,
    rescued_column: str,
    declared_fields: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Explode a rescued-data column into one row per value, with the reason it was rescued."""
    rescued_df = df.filter(f"{quote(rescued_column)} IS NOT NULL")
    parsed_df, record = parse_objects(rescued_df, rescued_column)

    def build_value_struct(value: JsonValue) -> str:
        return (
            f"struct({value.kind} AS kind, {value.text} AS text, {value.json} AS json)"
        )

    explode_expr = (
        f"explode_outer({record.as_map(build_value_struct)}) AS (field_name, value)"
    )
    is_declared = F.col("field_name").isin(*declared_fields)
    return parsed_df.selectExpr(*keep, explode_expr).select(
        *keep,
        "field_name",
        F.when(is_declared, "wrong_type").otherwise("unknown_field").alias("reason"),
        F.expr("value.kind AS value_kind"),
        F.expr(
            "if(value.kind IN ('object', 'array'), NULL, value.text) AS scalar_value"
        ),
        F.expr("value.json AS value_json"),
    )
