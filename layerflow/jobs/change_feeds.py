"""Change data capture (CDC) jobs: current state, history, merges and reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.jobs.feeds import (
    CONTACT_CDC_SETTINGS,
    CONTACT_VALUES,
    CUSTOMER_FIELDS,
    CUSTOMER_MESSAGE_SCHEMA,
    CUSTOMER_VALUES,
    INVOICE_CDC_SETTINGS,
    IS_DELETE,
    IS_KNOWN_OPERATION,
    SECOND_INVOICE_BATCH_DATE,
    get_first_and_last_exports,
)
from layerflow.jobs.workspace import Workspace, split_by_period, source_table
from layerflow.operators import change_reports, changes, extracts, merge
from layerflow.operators.changes import ChangeSettings
from layerflow.operators.quality import FAILED_RULES
from layerflow.plans import loading
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.sinks import tables
from layerflow.sources.reading import read_source

CONTACT_COLUMNS = ["id", "change_id", "changed_at", *CONTACT_VALUES]


def _load_contact_changes(
    spark: SparkSession, sf_dir: str, layer: str, mode: str
) -> DataFrame:
    workspace = Workspace(spark, sf_dir)
    source = workspace.source("sales_changes")
    target = workspace.table(layer, "contacts")
    return workspace.load(
        FlowSpec(source, target, replace(CONTACT_CDC_SETTINGS, mode=mode))
    )


def _read_valid_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes.get_valid_changes(
        source_table(spark, sf_dir, "sales_changes"), CONTACT_CDC_SETTINGS
    )


def cdc_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the full contact feed during the raw load and return each contact's current row."""
    return _load_contact_changes(spark, sf_dir, "raw", "latest").select(
        *CONTACT_COLUMNS
    )


def cdc_partial_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the contact feed as partial updates, where null means the column is unchanged."""
    return _load_contact_changes(spark, sf_dir, "intg", "partial").select(
        *CONTACT_COLUMNS
    )


def cdc_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build SCD Type 2 contact history with validity periods for point-in-time lookups."""
    validity_columns = ["valid_from", "valid_to", "is_current"]
    history_df = _load_contact_changes(spark, sf_dir, "intg", "history")
    return history_df.select("change_id", "id", *CONTACT_VALUES, *validity_columns)


def cdc_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed in three batches, replay the last, and return the state with tombstones."""
    workspace = Workspace(spark, sf_dir)
    raw_spec = FlowSpec(
        workspace.source("sales_changes"), workspace.table("raw", "contact_changes")
    )
    intg_spec = raw_spec.onward(
        workspace.table("intg", "contacts"), changes=CONTACT_CDC_SETTINGS
    )
    batches = split_by_period(read_source(spark, raw_spec.source), "landed_at", 3)
    for batch_index, batch_df in enumerate(batches):
        loading.add(batch_df, raw_spec, f"delivery-{batch_index}")
        run_flow(spark, intg_spec, overwrite=False)
    loading.add(batches[-1], intg_spec, "repeated")

    is_delete = CONTACT_CDC_SETTINGS.is_delete
    return merge.read_state(spark, intg_spec.target).select(
        "id",
        "change_id",
        "changed_at",
        is_delete.alias("is_deleted"),
        *(F.when(~is_delete, F.col(name)).alias(name) for name in CONTACT_VALUES),
    )


def cdc_composite_key_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert two batches of invoice revisions into a partitioned table. VOID marks a delete."""
    workspace = Workspace(spark, sf_dir)
    target = workspace.table("intg", "invoices", "invoice_date")
    spec = FlowSpec(workspace.source("invoice_exports"), target, INVOICE_CDC_SETTINGS)
    exports_df = read_source(spark, spec.source)
    is_first_batch = F.col("export_date") < SECOND_INVOICE_BATCH_DATE
    loading.add(exports_df.filter(is_first_batch), spec, "first")
    loading.add(exports_df.filter(~is_first_batch), spec, "second")
    value_columns = [
        "cus_id",
        "status",
        "invoice_date",
        "updated_at",
        "currency",
        "total",
    ]
    return workspace.read(spec.target).select(*spec.changes.identity, *value_columns)


def cdc_initial_load_then_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap the customer table from the first snapshot, then merge in the CDC messages."""
    workspace = Workspace(spark, sf_dir)
    message_source = workspace.source(
        "topic_messages",
        "messages",
        schema=CUSTOMER_MESSAGE_SCHEMA,
        details={"subscribe": "crm.customers"},
    )
    # Origin 'extract' sorts before 'message', so every change takes precedence over the snapshot.
    sequence_columns = ["origin", "enqueued_at", "partition_no", "offset_no"]
    settings = ChangeSettings(
        ["cus_id"], sequence_columns, IS_DELETE, IS_KNOWN_OPERATION
    )
    spec = FlowSpec(message_source, workspace.table("intg", "customers"), settings)

    snapshot_df, _ = get_first_and_last_exports(workspace.rows("customer_extracts"))
    inserts_df = snapshot_df.selectExpr(
        *CUSTOMER_FIELDS,
        "'INSERT' AS operation",
        "'extract' AS origin",
        "CAST(extract_date AS timestamp_ntz) AS enqueued_at",
        "0L AS partition_no",
        "row_id AS offset_no",
    )
    loading.add(inserts_df, spec, "export")
    updates_df = read_source(spark, message_source).withColumn(
        "origin", F.lit("message")
    )
    loading.add(updates_df.select(*inserts_df.columns), spec, "messages")
    return workspace.read(spec.target).select(*CUSTOMER_FIELDS, "origin")


def cdc_changes_from_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive and save a customer change feed from a source that only provides full snapshots."""
    workspace = Workspace(spark, sf_dir)
    changes_df = extracts.diff_snapshots(
        workspace.rows("customer_extracts"),
        "extract_date",
        ["cus_id"],
        CUSTOMER_VALUES,
        ["row_id"],
    )
    target = workspace.table("raw", "customer_changes")
    tables.overwrite(changes_df, target)
    return workspace.read(target)


def cdc_feed_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid changes and list each once with all its rejection reasons."""
    workspace = Workspace(spark, sf_dir)
    target = workspace.table("quarantine", "rejected_changes")
    tables.overwrite(
        changes.get_rejected_changes(
            workspace.rows("sales_changes"), CONTACT_CDC_SETTINGS
        ),
        target,
    )
    reasons = F.col(FAILED_RULES).alias("reasons")
    grouped_rejects = workspace.read(target).groupBy(
        "change_id", "id", "operation", "operation_date", reasons
    )
    return grouped_rejects.agg(F.count("*").alias("copies"))


def cdc_sequence_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contacts with multiple changes at the same source timestamp, which need a tiebreaker."""
    return change_reports.find_sequence_conflicts(
        _read_valid_changes(spark, sf_dir),
        keys=["id"],
        time="changed_at",
        change_id="change_id",
        values=["operation", *CONTACT_VALUES],
    )


def cdc_merge_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count contact inserts, updates, deletes and stale late-arriving changes per day."""
    changes_df = _read_valid_changes(spark, sf_dir).withColumn(
        "landed_on", F.to_date("landed_at")
    )
    return change_reports.summarize_daily_changes(
        changes_df, CONTACT_CDC_SETTINGS, "landed_on"
    )
