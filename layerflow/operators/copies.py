"""Reconcile a loaded copy with its source without a row-level join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from layerflow.functions.columns import quote, union_all
from layerflow.operators.profile import count_nulls


def compare_copy(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Compare each source column's row count, null count and data type with the copy's."""
    source_stats = count_nulls(source).alias("source")
    copy_stats = count_nulls(copy).alias("copy")
    return source_stats.join(copy_stats, "column_name", "left").selectExpr(
        "column_name",
        "copy.row_count",
        "copy.null_count",
        "source.row_count AS source_row_count",
        "source.null_count AS source_null_count",
        "copy.data_type <=> source.data_type AS type_kept",
    )


def _row_hash(schema: StructType) -> Column:
    """Hash all values in a row, independent of column order."""
    hash_inputs = []
    for field in sorted(schema, key=lambda field: field.name):
        name = quote(field.name)
        # Spark's hash skips nulls, so add an explicit null indicator for each column.
        hash_inputs.append(f"{name} IS NULL")
        if isinstance(field.dataType, AtomicType):
            hash_inputs.append(name)
        else:
            # JSON distinguishes null from the string "null", and the cast preserves microseconds.
            hash_inputs += [
                f"to_json({name}, map('ignoreNullFields', 'false'))",
                f"string({name})",
            ]
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def compare_checksums(tables: Mapping[str, DataFrame], group_col: str) -> DataFrame:
    """Compare row counts and checksums across tables for each value of ``group_col``.

    Returns a ``<name>_rows`` count per table and an ``identical`` flag. The checksum is the sum of
    the row hashes, so it is order-independent and sensitive to duplicates. Only the aggregates are
    shuffled.
    """

    def compute_checksums(name: str, df: DataFrame) -> DataFrame:
        checksum = F.sum(_row_hash(df.schema).cast("decimal(28,0)")).alias("checksum")
        row_count = F.count("*").alias("size")
        return df.groupBy(quote(group_col)).agg(
            F.lit(name).alias("_table"), row_count, checksum
        )

    row_counts = [
        F.zeroifnull(F.max(F.when(F.col("_table") == name, F.col("size")))).alias(
            f"{name}_rows"
        )
        for name in tables
    ]
    identical = (
        f"count(*) = {len(tables)} AND min((size, checksum)) = max((size, checksum))"
    )
    checksums = union_all(compute_checksums(name, df) for name, df in tables.items())
    return checksums.groupBy(quote(group_col)).agg(
        *row_counts, F.expr(identical).alias("identical")
    )
