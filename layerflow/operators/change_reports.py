"""Change feed reports: sequence conflicts, daily merge statistics and row outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions.columns import column, columns, first_matching_label, is_true
from layerflow.operators import quality
from layerflow.operators.changes import (
    ChangeSettings,
    build_validity_rules,
    with_parsed_timestamps,
)
from layerflow.operators.keys import get_latest_per_key
from layerflow.operators.quality import Action, Rule
from layerflow.session import shuffle_partitions
from layerflow.storage import materialize


def find_sequence_conflicts(
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    change_id: str,
    values: Sequence[str],
) -> DataFrame:
    """Find keys with multiple changes at the same ``time`` and count their distinct ``values``."""
    conflict_key = [*keys, time]
    change_id_col = column(change_id)
    variants = changes.groupBy(*columns([*conflict_key, *values])).agg(
        F.count_distinct(change_id_col).alias("_changes"),
        F.max(change_id_col).alias("_last"),
    )
    return (
        variants.groupBy(*columns(conflict_key))
        .agg(
            F.sum("_changes").alias("change_count"),
            F.count("*").alias("variant_count"),
            F.max("_last").alias(f"winning_{change_id}"),
        )
        .filter("change_count > 1")
    )


def summarize_daily_changes(
    changes: DataFrame, settings: ChangeSettings, date_col: str
) -> DataFrame:
    """Summarize the effect of merging valid changes into the target one day at a time.

    Counts each day's changes, stale changes, inserted, updated and deleted keys, and live keys
    after the merge. All days are computed at once; no merge is performed.
    """
    keys = columns(settings.keys)
    change = F.struct(
        settings.position.alias("position"), (~settings.is_delete).alias("live")
    )
    # Salt the key so that a hot key's changes for one day are spread across tasks.
    # Only the latest change in each salt bucket goes through the per-key window.
    salt = F.pmod(
        F.xxhash64(settings.position), F.lit(shuffle_partitions(changes.sparkSession))
    )
    salted_key = [*settings.keys, date_col, "_lane"]
    salted = changes.select(
        *keys, date_col, salt.alias("_lane"), change.alias("_change")
    )
    deduplicated = salted.distinct().repartition(*columns(salted_key))

    key_window = Window.partitionBy(*keys).orderBy(F.unix_date(date_col))
    prior_days_window = key_window.rangeBetween(Window.unboundedPreceding, -1)
    daily_states = (
        deduplicated.groupBy(*columns(salted_key))
        .agg(F.max("_change").alias("_best"))
        .select(
            *columns(salted_key),
            F.max("_best").over(prior_days_window).alias("_before"),
            F.max("_best").over(key_window).alias("_after"),
        )
    )
    is_latest = F.col("_change") == F.col("_after")
    was_live = is_true(F.col("_before.live"))
    is_live = F.col("_after.live")
    net_growth = F.sum(F.col("inserted_count") - F.col("deleted_count"))
    return (
        # Every change has a match, but a left join lets both sides share one scan and shuffle.
        deduplicated.join(daily_states, salted_key, "left")
        .groupBy(date_col)
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(F.col("_change") < F.col("_before")).alias("stale_count"),
            F.count_if(is_latest & ~was_live & is_live).alias("inserted_count"),
            F.count_if(is_latest & was_live & is_live).alias("updated_count"),
            F.count_if(is_latest & was_live & ~is_live).alias("deleted_count"),
        )
        # An unpartitioned window is safe here because there is only one row per day.
        .withColumn("live_count", net_growth.over(Window.orderBy(date_col)))
    )


def count_row_outcomes(
    feed: DataFrame, rules: Sequence[Rule], settings: ChangeSettings, group_col: str
) -> DataFrame:
    """Count feed rows by their outcome after quality rules and changes are applied.

    A row's ``outcome`` is the first match among dropped, quarantined, unusable, repeat, superseded,
    deleted and current. For each value of ``group_col``, the counts sum to the feed's row count.
    """
    outcome_conditions = {
        "dropped": quality.fails_any(quality.filter_by_action(rules, Action.DROP)),
        "quarantined": quality.fails_any(
            quality.filter_by_action(rules, Action.QUARANTINE)
        ),
        "unusable": quality.fails_any(build_validity_rules(settings)),
        "deleted": settings.is_delete,
    }
    is_applied = F.col("outcome").isin("deleted", "current")
    dedup_key = [
        F.when(is_applied, column(name)).alias(name) for name in settings.identity
    ]
    classified = with_parsed_timestamps(feed, settings).withColumn(
        "outcome", first_matching_label(outcome_conditions, "current")
    )
    counts = materialize(
        classified.groupBy(group_col, "outcome", *dedup_key).count(), "judged"
    )

    def make_count(outcome: Column, row_count: Column) -> Column:
        return F.struct(
            outcome.alias("outcome"), row_count.cast("bigint").alias("rows")
        )

    # Count every applied change as superseded, then reclassify the latest change for each key.
    outcome = F.col("outcome")
    occurrences = F.col("count")
    superseded = F.lit("superseded")
    initial_counts = F.when(
        is_applied,
        F.array(
            make_count(superseded, F.lit(1)),
            make_count(F.lit("repeat"), occurrences - 1),
        ),
    ).otherwise(F.array(make_count(outcome, occurrences)))
    adjustments = F.array(
        make_count(superseded, F.lit(-1)), make_count(outcome, F.lit(1))
    )
    latest = get_latest_per_key(
        counts.filter(is_applied), settings.keys, settings.sequence_by
    )
    return (
        counts.select(group_col, F.inline(initial_counts))
        .unionByName(latest.select(group_col, F.inline(adjustments)))
        .groupBy(group_col, "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter("row_count > 0")
    )
