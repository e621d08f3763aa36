"""Maintenance jobs for long-lived tables: compaction, tombstone purging and batch rollback."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.jobs.feeds import (
    CONTACT_CDC_SETTINGS,
    INVOICE_CDC_SETTINGS,
    IS_BEFORE_CUTOFF,
)
from layerflow.jobs.workspace import Workspace
from layerflow.operators import changes, merge, profile
from layerflow.plans import loading
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.plans.withdrawal import withdraw
from layerflow.sinks import data_files, folding, tables
from layerflow.sinks.layout import DELIVERY, Table
from layerflow.storage import materialize

WATERMARK_QUANTILE = Fraction(99, 100)
"""The arrival lag quantile that the tombstone retention period must cover."""

BAD_EXPORTS = ("2024-02-12", "2024-03-02", "2024-03-19")


def _append_daily_batches(df: DataFrame, batch_date: Column, table: Table) -> list[str]:
    """Append each day's rows as a batch identified by its date, and return the batch IDs."""
    batched_df = df.withColumn(DELIVERY, batch_date.cast("string"))
    batch_ids = sorted(
        batch_id for (batch_id,) in batched_df.select(DELIVERY).distinct().collect()
    ) or ["empty"]
    tables.append_deliveries(batched_df, table, batch_ids)
    return batch_ids


def compact_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a month of daily batches after an interrupted attempt, then resume loading.

    Returns daily counts and file statistics for the registered table at each stage.
    """
    workspace = Workspace(spark, sf_dir)
    landing_date = F.to_date("landed_at")
    feed_df = workspace.rows("sales_changes")
    table = workspace.table("raw", "contact_changes")

    def compute_stage_stats(stage: str) -> DataFrame:
        file_stats = data_files.summarize_data_files(
            spark, table, folding.ROWS_PER_FILE
        ).first()
        daily_groups = workspace.read(table).groupBy(
            F.lit(stage).alias("stage"), landing_date.alias("landed_on")
        )
        stats_df = daily_groups.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("change_id").alias("change_count"),
            F.count_distinct("id").alias("id_count"),
            *(
                F.lit(file_stats[name]).cast("long").alias(name)
                for name in ("file_count", "largest_file_rows")
            ),
        )
        return materialize(stats_df, stage)

    oldest_batch_id, *_ = _append_daily_batches(
        feed_df.filter(IS_BEFORE_CUTOFF), landing_date, table
    )
    loaded_stats_df = compute_stage_stats("loaded")
    folding.prepare_compaction(spark, table)
    interrupted_stats_df = compute_stage_stats("stopped")
    folding.compact(spark, table)
    compacted_stats_df = compute_stage_stats("compacted")
    tables.append(
        feed_df.filter(landing_date.cast("string") == oldest_batch_id),
        table,
        oldest_batch_id,
    )
    tables.append(feed_df.filter(f"NOT {IS_BEFORE_CUTOFF}"), table, "latest")
    return (
        loaded_stats_df.union(interrupted_stats_df)
        .union(compacted_stats_df)
        .union(compute_stage_stats("resumed"))
    )


def _compute_watermark(feed_df: DataFrame) -> str | None:
    """Return the contact feed's latest landing time minus its lag at ``WATERMARK_QUANTILE``."""
    truncated_landed_at = F.expr(
        "landed_at - make_dt_interval(0, 0, 0, extract(SECOND FROM landed_at) % 1)"
    )
    valid_df = changes.get_valid_changes(feed_df, CONTACT_CDC_SETTINGS)
    valid_df = valid_df.select(
        "change_id", "changed_at", truncated_landed_at.alias("landed_at")
    ).distinct()
    lag = profile.compute_exact_quantile(
        valid_df, F.expr("bigint(landed_at - changed_at)"), WATERMARK_QUANTILE
    )
    max_landed_at = valid_df.agg(F.max("landed_at")).first()[0]
    return max_landed_at and str(max_landed_at - timedelta(seconds=lag))


def cdc_forget_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge tombstones older than the lag-based watermark, then merge the next batch.

    Returns the changes in the final CDC state and those that arrived too late to apply safely.
    """
    workspace = Workspace(spark, sf_dir)
    feed_df = workspace.rows("sales_changes")
    target = workspace.table("intg", "contacts")
    spec = FlowSpec(workspace.source("sales_changes"), target, CONTACT_CDC_SETTINGS)
    loading.add(feed_df.filter(IS_BEFORE_CUTOFF), spec, "first")
    if watermark := _compute_watermark(feed_df.filter(IS_BEFORE_CUTOFF)):
        merge.forget_deletes(spark, target, watermark)
    loading.add(feed_df.filter(f"NOT {IS_BEFORE_CUTOFF}"), spec, "second")

    def select_with_outcome(df: DataFrame, outcome: Column) -> DataFrame:
        return df.select("change_id", "id", "changed_at", outcome.alias("outcome"))

    state_outcome = F.when(CONTACT_CDC_SETTINGS.is_delete, "deleted").otherwise("live")
    outcomes_df = select_with_outcome(merge.read_state(spark, target), state_outcome)
    if watermark:
        outcomes_df = outcomes_df.union(
            select_with_outcome(
                workspace.read(merge.get_late_changes_table(target)), F.lit("too_late")
            )
        )
    return outcomes_df.withColumn("cutoff", merge.read_cutoff(spark, target))


def withdraw_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back three bad invoice exports from both layers and report the effect on intg."""
    workspace = Workspace(spark, sf_dir)
    raw_spec = FlowSpec(
        workspace.source("invoice_exports"), workspace.table("raw", "invoices")
    )
    intg_spec = raw_spec.onward(
        workspace.table("intg", "invoices"), changes=INVOICE_CDC_SETTINGS
    )
    _append_daily_batches(
        workspace.rows("invoice_exports"), F.col("export_date"), raw_spec.target
    )
    run_flow(spark, intg_spec, overwrite=False)

    join_keys = list(intg_spec.changes.keys)
    before_df = workspace.read(intg_spec.target).selectExpr(
        *join_keys, "revision AS revision_before"
    )
    before_df = materialize(before_df, "before")
    withdraw(spark, raw_spec, intg_spec, BAD_EXPORTS)
    after_df = workspace.read(intg_spec.target).selectExpr(
        *join_keys, "revision revision_after", "status", "total"
    )
    effect_sql = """CASE WHEN revision_after IS NULL THEN 'removed'
                     WHEN revision_before IS NULL THEN 'restored'
                     WHEN revision_before != revision_after THEN 'reverted' ELSE 'unchanged' END"""
    return before_df.join(after_df, join_keys, "full").withColumn(
        "effect", F.expr(effect_sql)
    )
