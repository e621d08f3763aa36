"""Match CSV columns by each file's own header, and infer their types.

Spark's CSV reader applies one file's header to every file in a folder, so values would silently
end up in the wrong columns if a producer added or reordered a column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    Row,
    StringType,
    StructType,
)

from layerflow.functions.columns import (
    any_of,
    with_pushdown_barrier,
    first_matching_label,
    is_true,
    fast_lower,
)
from layerflow.functions.scalars import try_cast_text
from layerflow.operators.skew import join_lookup
from layerflow.sources.csv_records import Dialect, cast_fields
from layerflow.sources.lines import file_keys, has_content
from layerflow.sources.malformed import apply_mode
from layerflow.storage import materialize

# Candidate types for inference, narrowest first.
_CANDIDATE_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


@dataclass(frozen=True)
class CsvFilesWithHeaders:
    """The lines of a set of CSV files, together with each file's column names.

    Attributes:
        lines: A line table.
        headers: A materialized table with one row per file: its ``_names``, its
            ``_header_landed_at``, and the ``_header_id`` of the header line to skip, if any.
        dialect: The CSV dialect used to parse the lines.
    """

    lines: DataFrame
    headers: DataFrame
    dialect: Dialect

    @classmethod
    def of(
        cls, lines: DataFrame, dialect: Dialect, headerless_df: DataFrame | None = None
    ) -> Self:
        """Read the column names from each file's first line and lowercase them.

        A field is unnamed if its header is empty or duplicates an earlier one. Readers that can
        skip headers may pass a second scan of the same files as ``headerless_df``.
        """
        first_line = F.min_by(F.struct("line_id", "landed_at", "line"), "line_id")
        fields = dialect.split(F.col("first.line"))
        names = F.transform(
            "written",
            lambda name, i: F.when(F.array_position("written", name) == i + 1, name),
        )
        headers = (
            lines.filter(has_content(dialect.comment))
            .groupBy(*file_keys(lines))
            .agg(first_line.alias("first"))
            .withColumn(
                "written", F.transform(fields, lambda f: fast_lower(dialect.value(f)))
            )
            .select(
                *file_keys(lines),
                F.col("first.line_id").alias("_header_id"),
                F.col("first.landed_at").alias("_header_landed_at"),
                names.alias("_names"),
            )
        )
        if headerless_df is not None:
            lines = headerless_df
            headers = headers.drop("_header_id")
        return cls(lines, materialize(headers, "headers"), dialect)

    @classmethod
    def numbered(cls, lines: DataFrame, dialect: Dialect) -> Self:
        """Assign Spark's default column names (``_c0``, ``_c1``, ...) to files without a header."""
        max_fields = F.max(F.size(dialect.split(F.col("line")))).alias("width")
        headers = (
            lines.filter(has_content(dialect.comment))
            .groupBy(*file_keys(lines))
            .agg(F.min("landed_at").alias("_header_landed_at"), max_fields)
            .withColumn(
                "_names", F.expr("transform(sequence(0, width - 1), i -> '_c' || i)")
            )
        )
        return cls(lines, materialize(headers.drop("width"), "headers"), dialect)

    def _split_records(self, headers: DataFrame) -> DataFrame:
        """Join each record to its file's row in ``headers`` and split it into ``_fields``."""
        content = self.lines.filter(has_content(self.dialect.comment))
        records = join_lookup(content, headers, file_keys(content))
        if "_header_id" in headers.columns:
            records = records.filter("line_id > _header_id")
        return with_pushdown_barrier(
            records, "_fields", self.dialect.split(F.col("line"))
        )

    def columns(self, by: Sequence[str] = ()) -> DataFrame:
        """Return each ``column_name`` in the headers with the time and position it was first seen.

        ``by`` lists file-level columns to group by, such as ``folder``.
        """
        exploded_df = self.headers.select(
            *by,
            "_header_landed_at",
            F.posexplode("_names").alias("position", "column_name"),
        )
        first_seen = F.min(
            F.struct(F.col("_header_landed_at").alias("first_landed_at"), "position")
        )
        return (
            exploded_df.filter("column_name IS NOT NULL")
            .groupBy(*by, "column_name")
            .agg(first_seen.alias("first"))
            .select(*by, "column_name", "first.*")
        )

    def typed_columns(self, by: Sequence[str] = ()) -> DataFrame:
        """Return :meth:`columns` plus ``value_count`` and the narrowest common ``inferred_type``.

        Each value maps to a bitmask of the types it can be cast to. The masks are aggregated
        map-side, so only one row per column and task is shuffled.
        """
        type_bits = {name: 1 << i for i, name in enumerate(_CANDIDATE_TYPES)}
        masks = type_bits | {"integer": type_bits["integer"] | type_bits["double"]}
        formats = self.dialect.time_formats
        mask_cases = [
            F.when(
                F.expr(try_cast_text("text", data_type, formats)).isNotNull(),
                masks[name],
            )
            for name, data_type in _CANDIDATE_TYPES.items()
        ]
        mask = F.coalesce(*mask_cases, F.lit(0))
        column_stats = (
            self._split_records(self.headers)
            .select(
                *by,
                F.inline(F.arrays_zip("_names", "_fields")).alias(
                    "column_name", "field"
                ),
            )
            .withColumn("text", self.dialect.value(F.col("field")))
            .filter("column_name IS NOT NULL AND text IS NOT NULL")
            .groupBy(*by, "column_name")
            .agg(F.count("*").alias("values"), F.bit_and(mask).alias("fit"))
        )
        type_cases = [
            F.when(F.col("fit").bitwiseAND(type_bits[name]) > 0, name)
            for name in _CANDIDATE_TYPES
        ]
        return (
            self.columns(by)
            .join(column_stats, [*by, "column_name"], "left")
            .withColumn("inferred_type", F.coalesce(*type_cases, F.lit("string")))
            .withColumn("value_count", F.coalesce("values", F.lit(0)))
            .drop("values", "fit")
        )

    def infer_schema(self, types: bool) -> StructType:
        """Build a schema from the headers, inferring types if ``types`` is set, else all strings."""
        return _build_schema(
            (self.typed_columns() if types else self.columns()).collect()
        )

    def records(
        self,
        schema: StructType,
        keep: Sequence[str] = (),
        rescued_column: str | None = None,
        mode: str = "PERMISSIVE",
    ) -> DataFrame:
        """Decode the records. Columns missing from a file's header are null.

        ``rescued_column`` holds a JSON object of the values that fail to cast or are not in the
        schema, keyed by header name, or by ``FIELD_<n>`` if unnamed. For ``mode``, a record is
        malformed if a cast fails or its field count differs from its header's.
        """
        schema_names = [name.lower() for name in schema.names]
        # Positions are looked up once per file, not once per record.
        header_positions = [
            (F.array_position("_names", name) - 1).cast("int") for name in schema_names
        ]
        headers = self.headers.withColumns(
            {
                "_positions": F.array(*header_positions),
                "_all_placed": F.forall(
                    "_names", lambda name: is_true(name.isin(schema_names))
                ),
            }
        )
        positions = [F.get("_positions", i) for i in range(len(schema))]
        split_df = self._split_records(headers)
        df, values, cast_failures = cast_fields(
            split_df, positions, schema, self.dialect
        )
        if rescued_column:
            values.append(
                self._rescued(schema_names, cast_failures).alias(rescued_column)
            )
        is_malformed = any_of(
            [F.size("_fields") != F.size("_names"), *cast_failures.values()]
        )
        return apply_mode(df, mode, is_malformed, F.col("line")).select(
            *map(F.expr, keep), *values
        )

    def _rescued(
        self, schema_names: Sequence[str], cast_failures: dict[str, Column]
    ) -> Column:
        def build_entry(field: Column, i: Column) -> Column:
            name = F.coalesce(F.get("_names", i), F.format_string("FIELD_%d", i + 1))
            return F.struct(name.alias("key"), self.dialect.value(field).alias("value"))

        def should_rescue(entry: Column) -> Column:
            cast_failed = any_of(
                (entry["key"] == name.lower()) & failed
                for name, failed in cast_failures.items()
            )
            return entry["value"].isNotNull() & (
                ~entry["key"].isin(schema_names) | cast_failed
            )

        rescued_json = F.to_json(
            F.map_from_entries(
                F.filter(F.transform("_fields", build_entry), should_rescue)
            )
        )
        rescue_conditions = [
            ~F.col("_all_placed"),
            F.size("_fields") > F.size("_names"),
            *cast_failures.values(),
        ]
        return F.when(any_of(rescue_conditions), F.nullif(rescued_json, F.lit("{}")))


def _build_schema(column_rows: Sequence[Row]) -> StructType:
    """Build a schema from ``columns`` or ``typed_columns`` rows, in first-seen order."""
    schema = StructType()
    for row in sorted(
        column_rows,
        key=lambda row: (row.first_landed_at, row.position, row.column_name),
    ):
        data_type = _CANDIDATE_TYPES.get(
            row.asDict().get("inferred_type"), StringType()
        )
        metadata = {"first_landed_at": row.first_landed_at.isoformat()}
        schema.add(row.column_name, data_type, metadata=metadata)
    return schema


def save_schemas(typed_columns: DataFrame, by: str, folder: str) -> None:
    """Write one schema per value of ``by`` to ``<folder>/<by>=<value>``, for flows to reference."""

    def to_schema_field(column_info: Column) -> Column:
        conditions = {
            data_type.typeName(): column_info["inferred_type"] == n
            for n, data_type in _CANDIDATE_TYPES.items()
        }
        type_name = first_matching_label(conditions, "string")
        return F.struct(
            column_info["column_name"].alias("name"), type_name.alias("type")
        )

    column_struct = F.struct(
        "first_landed_at", "position", "column_name", "inferred_type"
    )
    fields = F.transform(F.sort_array(F.collect_list(column_struct)), to_schema_field)
    schema = F.to_json(F.struct(F.lit("struct").alias("type"), fields.alias("fields")))
    typed_columns.groupBy(by).agg(schema).write.mode("overwrite").partitionBy(by).text(
        folder
    )
