"""Streaming jobs that incrementally ingest new files.

Each job replays its source in arrival order. The stream stops after each batch and resumes
from its checkpoint, simulating scheduled runs.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.columns import columns, create_small_dataframe
from layerflow.jobs.change_feeds import CONTACT_COLUMNS
from layerflow.jobs.feeds import CONTACT_CDC_SETTINGS, CONTACT_SCHEMA, CUSTOMER_SCHEMA
from layerflow.jobs.quality_checks import load_quality_rules
from layerflow.jobs.workspace import Workspace, split_by_period
from layerflow.operators import profile, quality
from layerflow.operators.quality import Action
from layerflow.plans.flow import run_flow
from layerflow.plans.runner import run
from layerflow.plans.spec import FlowSpec
from layerflow.sinks.layout import DELIVERY
from layerflow.sources import archive
from layerflow.sources.json_records import CORRUPT_RECORD
from layerflow.sources.lines import with_file_landed_at
from layerflow.sources.source import RESCUED_DATA
from layerflow.streaming.pinned_schema import PinnedSchema

STREAMING_CONTACT_CDC_SETTINGS = replace(CONTACT_CDC_SETTINGS, shards=8)
"""Shard the target so that each batch rewrites only the shards containing its keys."""

_FILE_NAME_OPTIONS = {"folderColumns": "file_name string", "originColumns": "file_name"}


def _stream_batches(
    workspace: Workspace, batches: Sequence[DataFrame], spec: FlowSpec
) -> None:
    for batch_df in batches:
        batch_df.write.mode("append").parquet(spec.source.path)
        run_flow(workspace.spark, spec)


def _split_files_by_arrival(workspace: Workspace, table_name: str) -> list[DataFrame]:
    return split_by_period(
        with_file_landed_at(workspace.rows(table_name)), "landed_at", 2
    )


def stream_json_files_to_intg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each JSON file once, load only new raw rows into intg, and return per-file counts."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.new_files("json", CONTACT_SCHEMA, **_FILE_NAME_OPTIONS)
    raw_spec, intg_spec = workspace.both_layers(source, "sales")
    for batch_df in split_by_period(workspace.rows("sales_json"), "landed_at", 2):
        archive.restore_lines(batch_df, source.path)
        workspace.load(raw_spec, intg_spec)
    return (
        workspace.read(intg_spec.target)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count(CORRUPT_RECORD).alias("corrupt_count"),
            F.count_distinct("id").alias("id_count"),
        )
    )


def stream_csv_rescued(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load customer files incrementally, preserving malformed lines in ``_rescued_data``."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.new_files(
        "csv",
        CUSTOMER_SCHEMA,
        header="true",
        rescuedDataColumn=RESCUED_DATA,
        **_FILE_NAME_OPTIONS
    )
    spec = FlowSpec(source, workspace.table("raw", "customers"))
    for batch_df in _split_files_by_arrival(workspace, "customer_csv"):
        archive.restore_lines(batch_df, source.path, header=True)
        run_flow(spark, spec)
    return workspace.read(spec.target).drop(DELIVERY)


def stream_inferred_csv_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an incremental flow from a control file, inferring column types on the first run.

    On later runs, type mismatches and new columns are preserved in ``_rescued_data``.
    Returns the intg table.
    """
    workspace = Workspace(spark, sf_dir)
    options = {
        "cloudFiles.inferColumnTypes": "true",
        "cloudFiles.rescuedDataColumn": RESCUED_DATA,
        "quote": "",
        "folderColumns": "folder string, file_name string",
        "originColumns": "folder AS _folder, file_name AS _file_name",
    }
    source = workspace.new_files("csv", **options)
    control_file = workspace.control_file(
        [workspace.control_entry("partner_customers", source, "prod")]
    )
    metadata = workspace.control_metadata()
    for run_index, batch_df in enumerate(
        _split_files_by_arrival(workspace, "partner_csv")
    ):
        archive.restore_lines(batch_df, source.path, header=True)
        run(spark, control_file, metadata, "prod", reload=run_index == 0)
    return workspace.read(workspace.table("intg", "partner_customers")).drop(DELIVERY)


def stream_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evolve the table schema as partner files add columns, and return per-column statistics."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.new_files(
        "csv",
        quote="",
        schemaEvolutionMode="addNewColumns",
        folderColumns="folder string, file_name string, landed_at timestamp_ntz",
        originColumns="file_name AS _file_name",
    )
    spec = FlowSpec(source, workspace.table("raw", "partner_customers"))
    for batch_df in _split_files_by_arrival(workspace, "partner_csv"):
        archive.restore_lines(batch_df, source.path, header=True, labels=["landed_at"])
        run_flow(spark, spec)
    evolved_schema = PinnedSchema(spark, spec).current()
    first_seen_df = create_small_dataframe(
        spark,
        [{"column_name": field.name, **field.metadata} for field in evolved_schema],
        "column_name string, first_landed_at timestamp_ntz",
    )
    null_counts_df = profile.count_nulls(
        workspace.read(spec.target).select(*columns(evolved_schema.names), DELIVERY)
    )
    return first_seen_df.join(null_counts_df, "column_name").selectExpr(
        "column_name",
        "first_landed_at",
        "row_count - null_count AS value_count",
        "null_count",
    )


def stream_cdc_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a CDC stream to the contacts table, handling late-arriving changes and restarts."""
    workspace = Workspace(spark, sf_dir)
    changes_df = workspace.rows("sales_changes")
    source = workspace.new_files("parquet", changes_df.schema)
    spec = FlowSpec(
        source, workspace.table("intg", "contacts"), STREAMING_CONTACT_CDC_SETTINGS
    )
    _stream_batches(workspace, split_by_period(changes_df, "landed_at", 3), spec)
    return workspace.read(spec.target).select(*CONTACT_COLUMNS)


def stream_quality_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream invoices into the raw and quarantine tables, and aggregate each by export date."""
    workspace = Workspace(spark, sf_dir)
    invoices_df = workspace.rows("invoice_exports")
    actions = (Action.WARN, Action.DROP, Action.QUARANTINE)
    spec = FlowSpec(
        workspace.new_files("parquet", invoices_df.schema),
        workspace.table("raw", "invoices"),
        rules=load_quality_rules(workspace, "prod", "invoice_exports", *actions),
        quarantine=workspace.table("quarantine", "invoices"),
    )
    _stream_batches(workspace, split_by_period(invoices_df, "export_date", 3), spec)

    def with_destination(destination: str, df: DataFrame) -> DataFrame:
        destination_col = F.lit(destination).alias("destination")
        return df.select(
            "export_date", destination_col, "total", quality.get_warnings_column(df)
        )

    return (
        with_destination("raw", workspace.read(spec.target))
        .unionByName(with_destination("quarantine", workspace.read(spec.quarantine)))
        .groupBy("export_date", "destination")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(quality.WARNINGS) != "").alias("warned_count"),
            F.sum("total").alias("total_sum"),
        )
    )
