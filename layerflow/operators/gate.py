"""All-or-nothing loads: reject an entire file or batch if any of its rows is invalid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import all_of, columns
from layerflow.operators.skew import join_lookup
from layerflow.sinks import catalog, tables
from layerflow.sinks.layout import Table
from layerflow.storage import materialize


def load_valid_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    is_invalid: Column,
    target: Table,
    evidence: Sequence[Column] = (),
) -> DataFrame:
    """Overwrite ``target`` with the rows of every group in which no row matches ``is_invalid``.

    All groups are validated before the write, and a rejected group does not block the others.

    Returns one row per group: ``row_count``, ``failing_count``, the ``evidence`` aggregates,
    ``accepted``, and ``loaded_count`` as read back from the target table.
    """
    counts = [
        F.count("*").alias("row_count"),
        F.count_if(is_invalid).alias("failing_count"),
    ]
    stats = df.groupBy(*columns(group_cols)).agg(*counts, *evidence)
    results = materialize(
        stats.withColumn("accepted", F.col("failing_count") == 0), "verdicts"
    )

    valid_groups = results.filter("accepted").select(*columns(group_cols))
    tables.overwrite(join_lookup(df, valid_groups, group_cols), target)

    loaded_counts = (
        catalog.read(df.sparkSession, target).groupBy(*columns(group_cols)).count()
    )
    join_condition = all_of(
        results[name].eqNullSafe(loaded_counts[name]) for name in group_cols
    )
    return results.join(loaded_counts, join_condition, "left").select(
        results["*"], F.coalesce(loaded_counts["count"], F.lit(0)).alias("loaded_count")
    )
