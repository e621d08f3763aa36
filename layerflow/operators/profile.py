"""Single-pass profiling of large sources using Spark's fixed-size sketches."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from layerflow.functions.columns import column, columns
from layerflow.storage import materialize

_SKETCH_MERGE_BUCKETS = 256
_HLL_BITS = 14


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group partitions into buckets so that no single task merges every partition's sketch."""
    return df.withColumn(
        "_lane", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
    ).groupBy("_lane")


def profile_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute each column's null count, empty count, maximum length and distinct count.

    Only the distinct count is approximate, with a standard error of about 0.8%.
    """
    partial_aggs = [F.count("*").alias("rows")]
    final_aggs = []
    for i, name in enumerate(column_names):
        value = column(name)
        text = value.cast("string")
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        partial_aggs.append(
            F.struct(
                F.count_if(value.isNull()).alias("nulls"),
                F.count_if(text == "").alias("empties"),
                F.max(F.length(text)).alias("longest"),
                F.hll_sketch_agg(hashed, _HLL_BITS).alias("sketch"),
            ).alias(f"c{i}")
        )
        final_aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.zeroifnull(F.sum("rows")).alias("row_count"),
                F.zeroifnull(F.sum(f"c{i}.nulls")).alias("null_count"),
                F.zeroifnull(F.sum(f"c{i}.empties")).alias("empty_count"),
                F.max(f"c{i}.longest").alias("max_length"),
                F.hll_sketch_estimate(F.hll_union_agg(f"c{i}.sketch")).alias(
                    "distinct_estimate"
                ),
            )
        )
    bucket_stats = _group_by_merge_bucket(df.select(*columns(column_names))).agg(
        *partial_aggs
    )
    return bucket_stats.agg(F.array(*final_aggs).alias("columns")).select(
        F.inline("columns")
    )


def find_hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the values of ``key`` that account for at least ``share`` of its non-null rows.

    No value below half that share is reported, and the error in ``row_estimate`` is under a quarter
    of that share. Only sketches are shuffled, regardless of cardinality.
    """
    # A frequent-items sketch tracking m values has an error of at most 3.5 / m of the row count.
    max_items = math.ceil(16 / share)
    non_null_df = df.select(column(key).alias("item")).filter("item IS NOT NULL")
    bucket_sketches = _group_by_merge_bucket(non_null_df).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(item, {max_items})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged_sketch = bucket_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
    )
    return (
        merged_sketch.selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {max_items}))"
        )
        .filter(F.col("count") >= F.col("total_rows") * share * 0.75)
        .select(
            F.col("item").alias(key), F.col("count").alias("row_estimate"), "total_rows"
        )
    )


def compute_approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``row_count`` and the named quantiles and exact maximum of ``value_col`` per group.

    The rank error of each quantile is at most 0.01% of the group's row count.
    """
    summary = df.groupBy(*columns(group_cols)).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(column(value_col), list(quantiles.values()), 10_000).alias(
            "quantiles"
        ),
        F.max(column(value_col)).alias(f"max_{value_col}"),
    )
    quantile_cols = [
        F.get("quantiles", i).alias(f"{name}_{value_col}")
        for i, name in enumerate(quantiles)
    ]
    return summary.select(
        *columns(group_cols), "row_count", *quantile_cols, column(f"max_{value_col}")
    )


def compute_exact_quantile(
    df: DataFrame, value: Column, quantile: Fraction
) -> int | None:
    """Return the exact nearest-rank quantile of an integer column, or None if it has no values.

    Uses radix selection over the value counts, 16 bits at a time, so the data is never sorted and
    at most 65,536 counts are collected per pass.
    """
    values = df.select(value.cast("long").alias("value")).dropna()
    counts = materialize(values.groupBy("value").count(), "counts")
    rank = None
    bucket = None
    for shift in (48, 32, 16, 0):
        prefix = F.shiftright("value", shift)
        histogram = sorted(counts.groupBy(prefix).sum("count").collect())
        rank = (
            math.ceil(quantile * sum(size for _, size in histogram))
            if rank is None
            else rank
        )
        for bucket, size in histogram:
            if rank <= size:
                break
            rank -= size
        counts = counts.filter(prefix == bucket)
    return bucket


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type`` and ``null_count``, with the total ``row_count``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
