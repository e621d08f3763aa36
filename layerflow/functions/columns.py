"""Helpers for columns whose names and conditions come from configuration or data."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
"""SQL expression for a row's source file path, URL-decoded so it can be passed to a reader."""


def quote(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Format text as a SQL string literal. Also escapes ``${`` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quote(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select``, ``groupBy`` and similar methods."""
    return [quote(name) for name in names]


def composite_sort_key(names: Sequence[str]) -> Column:
    """Build a single sort key equivalent to sorting by the given columns in order."""
    return column(names[0]) if len(names) == 1 else F.struct(*columns(names))


def is_true(condition: Column) -> Column:
    """Check whether a condition is true, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def is_missing(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def fast_lower(text: Column) -> Column:
    """Lowercase a string column.

    The ASCII fast path avoids ``lower``, whose first call in each JVM spends seconds initializing
    Unicode tables.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, lowercased).otherwise(F.lower(text))


def condition_labels(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, holding its name when true and null otherwise."""
    return [F.when(condition, name) for name, condition in conditions.items()]


def first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first true condition, or ``default`` if none is true."""
    return F.coalesce(*condition_labels(conditions), F.lit(default))


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so later filters reuse its value.

    Catalyst pushes a filter below a plain projection by inlining the expression, which parses
    every row twice. It does not push a filter below the generator that produces its input.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few dictionaries without starting Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
