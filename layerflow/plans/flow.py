"""Run a single flow: read its source, write its tables and register them in the catalog."""

from pyspark.sql import SparkSession

from layerflow import storage
from layerflow.operators.merge import merge
from layerflow.plans import loading
from layerflow.plans.new_files import load_new_files
from layerflow.plans.spec import FlowSpec, require_separate_folders
from layerflow.sinks import catalog, folders, markers, tables
from layerflow.sinks.layout import DELIVERY, Layout, Table, WriteMode, read_layout
from layerflow.sources.reading import read_source
from layerflow.streaming.ingest import drain_flow


def _load_upstream_deliveries(
    spark: SparkSession, spec: FlowSpec, upstream_layout: Layout
) -> None:
    """Load all unprocessed deliveries from an append-only upstream table in one batch."""
    path = spec.source.path
    progress = storage.Journal(spark, f"{spec.target.path}/_followed")
    progress_key = " ".join(
        [markers.get_log_id(spark, path), *(table.path for table in spec.outputs)]
    )
    start = (progress.latest() or {}).get(progress_key, 0)
    new_deliveries, end = markers.list_completed_since(spark, path, start)

    def get_pending_deliveries(table: Table) -> list[str]:
        return [
            name
            for name in new_deliveries
            if not markers.is_complete(spark, table.path, name)
        ]

    def read_and_split(deliveries: list[str]) -> loading.RecordSplit:
        return loading.split(
            folders.read_deliveries(spark, path, upstream_layout, deliveries), spec
        )

    if spec.quarantine and (pending := get_pending_deliveries(spec.quarantine)):
        tables.append_deliveries(read_and_split(pending).held, spec.quarantine, pending)
    if (pending := get_pending_deliveries(spec.target)) and spec.changes:
        merge(
            read_and_split(pending).kept.drop(DELIVERY),
            spec.target,
            spec.changes,
            pending,
        )
    elif pending:
        tables.append_deliveries(read_and_split(pending).kept, spec.target, pending)
    if end > start:
        progress.add({progress_key: end})


def run_flow(
    spark: SparkSession,
    spec: FlowSpec,
    *,
    overwrite: bool = True,
    delivery: str | None = None,
) -> None:
    """Bring a flow's tables up to date with its source.

    With ``overwrite``, the tables are fully refreshed from the source. Otherwise the source is
    loaded idempotently as the named ``delivery``; if no name is given, only new files are loaded.

    Two kinds of source ignore these options. Message brokers, new-file sources and append-only
    tables are always loaded incrementally. Any other table written by layerflow is a complete
    snapshot and always triggers a full refresh.
    """
    require_separate_folders(spark, spec)
    source = spec.source
    upstream_layout = (
        read_layout(spark, source.path) if source.stored_format == "parquet" else None
    )
    if upstream_layout and upstream_layout.upkeep == WriteMode.APPENDED:
        _load_upstream_deliveries(spark, spec, upstream_layout)
    elif source.is_incremental and not upstream_layout:
        drain_flow(spark, spec)
    elif overwrite or upstream_layout:
        loading.replace(read_source(spark, source), spec)
    elif delivery:
        loading.add(read_source(spark, source), spec, delivery)
    else:
        load_new_files(spark, spec)
    # A run with no new data still has to register its tables in a fresh catalog.
    for table in spec.outputs:
        if not catalog.is_registered(spark, table) and read_layout(spark, table.path):
            catalog.register(spark, table)
