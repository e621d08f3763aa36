"""Derive a change feed from successive full snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions.columns import column, columns, is_true
from layerflow.operators.keys import get_latest_per_key
from layerflow.operators.skew import join_lookup
from layerflow.storage import materialize


def diff_snapshots(
    snapshots: DataFrame,
    date_col: str,
    keys: Sequence[str],
    values: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the INSERT, UPDATE and DELETE ``operation`` rows between consecutive snapshots.

    Each snapshot is deduplicated to the latest row per key by ``order_by``. A delete carries the
    key's last known values. All snapshots are compared in one pass, without pairwise joins.
    """
    date = column(date_col)
    date_window = Window.orderBy(date)
    # There is one row per snapshot date, which is small enough to sort in a single task.
    snapshot_dates = (
        snapshots.select(date)
        .distinct()
        .withColumns(
            {
                "_before": F.lag(date).over(date_window),
                "_after": F.lead(date).over(date_window),
            }
        )
    )
    projected = snapshots.select(
        *columns(dict.fromkeys([date_col, *keys, *values, *order_by]))
    )
    # Rows are deduplicated first, so each window partition has at most one row per snapshot.
    key_window = Window.partitionBy(*columns(keys)).orderBy(date)
    value_struct = F.struct(*columns(values))
    deduplicated = get_latest_per_key(projected, [date_col, *keys], order_by)
    joined = join_lookup(deduplicated, materialize(snapshot_dates, "dates"), [date_col])
    flagged = joined.withColumns(
        {
            "_stayed": is_true(F.lag(date).over(key_window) == F.col("_before")),
            "_altered": ~F.lag(value_struct).over(key_window).eqNullSafe(value_struct),
            "_leaves": ~F.lead(date).over(key_window).eqNullSafe(F.col("_after")),
        }
    )

    def make_event(event_date: Column, operation: Column) -> Column:
        return F.struct(event_date.alias("_on"), operation.alias("operation"))

    events = F.array(
        make_event(
            date, F.when(~F.col("_stayed"), "INSERT").when(F.col("_altered"), "UPDATE")
        ),
        make_event(F.col("_after"), F.when(F.col("_leaves"), "DELETE")),
    )
    return (
        flagged.select(*columns([*keys, *values]), F.inline(events))
        .filter("operation IS NOT NULL")
        .select(F.col("_on").alias(date_col), *columns([*keys, "operation", *values]))
    )
