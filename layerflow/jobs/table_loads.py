"""Jobs that write Parquet targets: full refreshes, partitioning, batch appends, writer options."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.errors import DataError
from layerflow.jobs.feeds import SECOND_INVOICE_BATCH_DATE, get_first_and_last_exports
from layerflow.jobs.workspace import Workspace
from layerflow.operators import copies
from layerflow.plans.flow import run_flow
from layerflow.plans.spec import FlowSpec
from layerflow.sinks import catalog, data_files, tables
from layerflow.sources.source import Source
from layerflow.storage import glob

ROWS_PER_FILE = 50_000
BACKFILL_DAYS = ("2024-02-22", "2024-03-07")


def _invoice_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), F.sum("total").alias("total_sum")]


def invoices_parquet_to_intg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load typed, nested invoice exports into raw and intg without data loss."""
    workspace = Workspace(spark, sf_dir)
    return workspace.load(
        *workspace.both_layers(workspace.source("invoice_exports"), "invoices")
    )


def full_refresh_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the first customer export, then overwrite both layers with the latest export."""
    workspace = Workspace(spark, sf_dir)
    flows = workspace.both_layers(
        Source("parquet", workspace.path("landing")), "customers"
    )
    for export_df in get_first_and_last_exports(workspace.rows("customer_extracts")):
        export_df.write.mode("overwrite").parquet(workspace.path("landing"))
        workspace.load(*flows)
        if len({workspace.read(flow.target).count() for flow in flows}) > 1:
            raise DataError("raw and intg differ in size after a full refresh")
    return workspace.read(flows[-1].target)


def write_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition raw by export date and intg by query columns; return totals per intg partition."""
    workspace = Workspace(spark, sf_dir)
    raw_spec = FlowSpec(
        workspace.source("invoice_exports"),
        workspace.table("raw", "invoices", "export_date"),
    )
    intg_spec = raw_spec.onward(
        workspace.table("intg", "invoices", "currency", "status")
    )
    return (
        workspace.load(raw_spec, intg_spec)
        .groupBy("currency", "status")
        .agg(*_invoice_aggregates())
    )


def layer_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the invoices and compare both layers with the source using per-day checksums."""
    workspace = Workspace(spark, sf_dir)
    raw_spec = FlowSpec(
        workspace.source("invoice_exports"), workspace.table("raw", "invoices")
    )
    intg_spec = raw_spec.onward(workspace.table("intg", "invoices", "export_date"))
    layer_dfs = {"raw": workspace.load(raw_spec), "intg": workspace.load(intg_spec)}
    source_dfs = {"source": workspace.rows("invoice_exports")}
    return copies.compare_checksums(source_dfs | layer_dfs, "export_date")


def partition_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a range of invoice dates, including late rows, without touching other partitions."""
    workspace = Workspace(spark, sf_dir)
    invoices_df = workspace.rows("invoice_exports")
    target = workspace.table("raw", "invoices", "invoice_date")
    tables.overwrite(
        invoices_df.filter(F.col("export_date") < SECOND_INVOICE_BATCH_DATE), target
    )
    tables.replace_partitions(
        invoices_df.filter(F.col("invoice_date").between(*BACKFILL_DAYS)), target
    )
    last_export_date = F.max("export_date").alias("last_export_date")
    return (
        workspace.read(target)
        .groupBy("invoice_date")
        .agg(*_invoice_aggregates(), last_export_date)
    )


def append_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each customer export to one table as a batch. Retrying a batch is idempotent."""
    workspace = Workspace(spark, sf_dir)
    extracts_df = workspace.rows("customer_extracts")
    target = workspace.table("raw", "customer_exports")
    landing_df = extracts_df.withColumn("delivered_on", F.col("extract_date"))
    landing_df.write.partitionBy("delivered_on").parquet(workspace.path("landing"))
    batch_dirs = glob(spark, workspace.path("landing", "delivered_on=*")) or [
        workspace.path("landing")
    ]
    for batch_dir in [*batch_dirs, batch_dirs[-1]]:
        source = Source("parquet", batch_dir, schema=extracts_df.schema)
        batch_id = f"export-{batch_dir.partition('/delivered_on=')[2]}"
        run_flow(spark, FlowSpec(source, target), overwrite=False, delivery=batch_id)
    batch_counts = workspace.read(target).groupBy("extract_date")
    batch_counts = batch_counts.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("cus_id").alias("customer_count"),
    )
    # The unpartitioned window is safe because there is only one row per batch.
    return batch_counts.withColumn(
        "table_rows", F.sum("row_count").over(Window.orderBy("extract_date"))
    )


def write_with_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a large table with the configured codec and file size limit, and check its files."""
    workspace = Workspace(spark, sf_dir)
    target = workspace.table(
        "raw", "lineitem", compression="gzip", maxRecordsPerFile=str(ROWS_PER_FILE)
    )
    run_flow(spark, FlowSpec(workspace.source("lineitem"), target))
    return data_files.summarize_data_files(spark, target, ROWS_PER_FILE)


def table_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the customer exports and preview the table's first 20 rows in export order."""
    workspace = Workspace(spark, sf_dir)
    target = workspace.table("raw", "customer_exports")
    run_flow(spark, FlowSpec(workspace.source("customer_extracts"), target))
    return catalog.preview(spark, target, order_by=["row_id"])
