"""Parse CSV lines into rows, rescuing data that does not match the schema.

Spark's CSV reader casts leniently, drops extra fields and cannot report which value in a record
was invalid. Flows that need this information read their files as lines and decode them here.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from layerflow.functions.columns import any_of, with_pushdown_barrier, is_true
from layerflow.functions.scalars import ISO_FORMATS, TimeFormats, try_cast_text
from layerflow.sources.malformed import apply_mode
from layerflow.sources.source import Source

_KEEP_WHITE_SPACE = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Dialect:
    """Format options of a CSV source. An empty ``quote`` disables quoting."""

    separator: str = ","
    quote: str = '"'
    escape: str = "\\"
    comment: str = ""
    null_marker: str = ""
    trim_start: bool = False
    trim_end: bool = False
    time_formats: TimeFormats = ISO_FORMATS

    @classmethod
    def of(cls, source: Source) -> "Dialect":
        """Build a dialect from a source's reader options, which use Spark's option names."""
        separator = source.option("sep") or source.option("delimiter", ",")
        return cls(
            separator=separator.replace("\\t", "\t"),
            quote=source.option("quote", '"').strip("\0"),
            escape=source.option("escape", "\\").strip("\0"),
            comment=source.option("comment", ""),
            null_marker=source.option("nullValue", ""),
            trim_start=source.flag("ignoreLeadingWhiteSpace"),
            trim_end=source.flag("ignoreTrailingWhiteSpace"),
            time_formats=source.time_formats,
        )

    @property
    def _marks(self) -> tuple[str, str, str]:
        """The regex-escaped separator, quote and escape characters."""
        escape = self.escape or self.quote
        return re.escape(self.separator), re.escape(self.quote), re.escape(escape)

    @property
    def _field_pattern(self) -> str:
        """The regex for one raw field. Quotes that do not enclose a whole field are literal text."""
        separator, quote, escape = self._marks
        is_single_char = len(self.separator) == 1
        unquoted = (
            rf"[^{separator}\n]*+" if is_single_char else rf"(?:(?!{separator})[^\n])*+"
        )
        if not self.quote:
            return unquoted
        escaped = quote * 2 if escape == quote else f"{escape}(?s:.)"
        leading, trailing = (
            " *+" if trim else "" for trim in (self.trim_start, self.trim_end)
        )
        quoted = (
            f"{leading}{quote}(?:[^{quote}{escape}]++|{escaped})*+{quote}{trailing}"
        )
        return rf"(?:{quoted}(?={separator}|\n|\z)|{unquoted})"

    def split(self, line: Column) -> Column:
        """Split a line into an array of all its raw fields."""
        separator = self._marks[0]
        simple_split = F.split(line, separator)
        if not self.quote:
            return simple_split
        pattern = F.lit(f"{separator}({self._field_pattern})")
        fields = F.regexp_extract_all(F.concat(F.lit(self.separator), line), pattern)
        return F.when(line.contains(self.quote), fields).otherwise(simple_split)

    def value(self, field: Column) -> Column:
        """Trim, unquote and unescape a raw field. Return null if it is empty or the null marker."""
        if self.trim_start:
            field = F.regexp_replace(field, r"\A[ \t]+", "")
        if self.trim_end:
            field = F.regexp_replace(field, r"(?<![ \t])[ \t]++\z", "")
        if self.quote:
            _, quote, escape = self._marks
            inner_length = F.length(field) - 2
            is_quoted = (
                field.startswith(self.quote)
                & field.endswith(self.quote)
                & (inner_length >= 0)
            )
            escaped = f"{escape}([{quote}{escape}])"
            text = F.regexp_replace(F.substring(field, 2, inner_length), escaped, "$1")
            field = F.when(is_quoted, text).otherwise(field)
        return F.when(~field.isin("", self.null_marker), field)


def cast_fields(
    split_df: DataFrame,
    positions: Sequence[Column],
    schema: StructType,
    dialect: Dialect,
) -> tuple[DataFrame, list[Column], dict[str, Column]]:
    """Extract each column from its position in ``_fields`` and cast it to its schema type.

    Returns the DataFrame to select from, the typed columns, and for each non-string column a
    condition that is true when a non-null value failed to cast.
    """
    text_cols = {
        f"_text{i}": dialect.value(F.get("_fields", pos))
        for i, pos in enumerate(positions)
    }
    values, cast_failures = [], {}
    for name, field in zip(text_cols, schema):
        value = F.expr(try_cast_text(name, field.dataType, dialect.time_formats))
        values.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            cast_failures[field.name] = F.col(name).isNotNull() & value.isNull()
    return split_df.withColumns(text_cols), values, cast_failures


def _decode_fields(
    split_df: DataFrame,
    has_wrong_field_count: Column,
    schema: StructType,
    dialect: Dialect,
    keep: Sequence[str],
    rescued_column: str | None,
    mode: str,
) -> DataFrame:
    positions = [F.lit(i) for i in range(len(schema))]
    df, values, cast_failures = cast_fields(split_df, positions, schema, dialect)
    is_malformed = any_of([has_wrong_field_count, *cast_failures.values()])
    if rescued_column:
        values.append(F.when(is_malformed, F.col("line")).alias(rescued_column))
    return apply_mode(df, mode, is_malformed, F.col("line")).select(
        *map(F.expr, keep), *values
    )


def decode_by_position(
    records: DataFrame,
    schema: StructType,
    dialect: Dialect,
    keep: Sequence[str] = (),
    rescued_column: str | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Decode CSV lines, matching fields to ``schema`` by position.

    Fields that are missing or fail to cast are null. ``rescued_column`` holds the whole line if it
    is malformed, meaning that a cast failed or the field count is wrong. ``keep`` lists SQL
    expressions to pass through to the output.
    """
    split_df = with_pushdown_barrier(records, "_fields", dialect.split(F.col("line")))
    has_wrong_field_count = F.size("_fields") != len(schema)
    return _decode_fields(
        split_df, has_wrong_field_count, schema, dialect, keep, rescued_column, mode
    )


def field_names(schema: StructType) -> list[str]:
    """Return the names of the raw field columns in a multi-line CSV scan."""
    return [f"_field{i}" for i in range(len(schema))]


def decode_multiline_by_position(
    raw_df: DataFrame,
    schema: StructType,
    dialect: Dialect,
    keep: Sequence[str] = (),
    rescued_column: str | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Like :func:`decode_by_position`, for records Spark's reader has split on LF and unquoted.

    A file may mix LF and CRLF, so carriage returns left over from CRLF are removed here.
    ``_uneven`` holds the raw text of records with the wrong field count.
    """
    raw_fields = [F.col(name) for name in field_names(schema)]
    fields = []
    for i, field in enumerate(raw_fields):
        has_trailing_cr = (F.col("_last") == i) & field.endswith("\r")
        value = F.when(has_trailing_cr, F.left(field, F.length(field) - 1)).otherwise(
            field
        )
        fields.append(F.replace(value, F.lit("\r\n"), F.lit("\n")))
    last_index = F.coalesce(
        *reversed([F.when(field.isNotNull(), i) for i, field in enumerate(raw_fields)])
    )
    raw_text = F.concat("_uneven", raw_fields[0]) if len(schema) > 1 else raw_fields[0]
    csv_options = {
        "sep": dialect.separator,
        "quote": dialect.quote,
        "escape": dialect.escape,
    }
    rebuilt_line = F.to_csv(F.struct(*fields), csv_options | _KEEP_WHITE_SPACE)
    line = F.coalesce(F.rtrim("_uneven", F.lit("\r\n")), rebuilt_line)
    records = raw_df.filter(~is_true(raw_text.rlike(r"\A[ \t\r\n]+\z"))).withColumn(
        "_last", last_index
    )
    split_df = records.withColumns({"_fields": F.array(*fields), "line": line})
    decode_args = schema, replace(dialect, quote=""), keep, rescued_column, mode
    return _decode_fields(split_df, F.col("_uneven").isNotNull(), *decode_args)
