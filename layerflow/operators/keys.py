"""Key operators: deduplicate by key and detect duplicate, conflicting and orphan keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.errors import DataError
from layerflow.functions.columns import all_of, column, columns, composite_sort_key


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Uses an aggregate instead of a window: each task shuffles only one row per key, so hot keys
    do not cause skew.
    """
    payload = F.struct(*columns(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*columns(keys))
        .agg(F.max_by(payload, composite_sort_key(order_by)).alias("_last"))
        .select(*columns(keys), "_last.*")
        .select(*columns(df.columns))
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_as: str = "row_count"
) -> DataFrame:
    """Return duplicate keys with their row counts. Null is treated as a regular key value."""
    key_counts = df.groupBy(*columns(keys)).agg(F.count("*").alias(count_as))
    return key_counts.filter(column(count_as) > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataError`` with a few examples if any key is duplicated."""
    if examples := find_duplicate_keys(df, keys).take(5):
        raise DataError(
            f"{list(keys)} is not unique, for example {[e.asDict() for e in examples]}"
        )


def find_key_conflicts(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], row_id_col: str
) -> DataFrame:
    """Return duplicate keys; ``variant_count`` is 1 for exact duplicates, higher for conflicts."""
    variants = df.groupBy(*columns([*keys, *value_cols])).agg(
        F.count("*").alias("_rows"),
        F.min(column(row_id_col)).alias("_first"),
        F.max(column(row_id_col)).alias("_last"),
    )
    return (
        variants.groupBy(*columns(keys))
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.min("_first").alias(f"first_{row_id_col}"),
            F.max("_last").alias(f"last_{row_id_col}"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return keys missing from ``parent_df``, with row counts and first and last ``time_col``.

    Keys containing a null reference no parent and are ignored. Both sides are reduced to one row
    per key first, so hot keys do not skew the join.
    """
    non_null_df = df.filter(all_of(column(name).isNotNull() for name in keys))
    key_stats = non_null_df.groupBy(*columns(keys)).agg(
        F.count("*").alias("row_count"),
        F.min(column(time_col)).alias(f"first_{time_col}"),
        F.max(column(time_col)).alias(f"last_{time_col}"),
    )
    return key_stats.join(
        parent_df.select(*columns(keys)).distinct(), list(keys), "anti"
    )
