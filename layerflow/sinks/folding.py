"""Compact or replace deliveries in an append-mode table.

Rows are staged in a new compacted folder that is not yet visible to readers. A single layout record
commits it in place of the old folders, then the catalog entry is swapped and the old folders are
cleaned up. The registered table therefore always shows each row exactly once, and an interrupted
operation can be completed by rerunning it. Completion markers are retained, so retrying a delivery
afterwards is still a no-op.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas, storage
from layerflow.errors import ConfigError
from layerflow.sinks import catalog, folders, tables
from layerflow.sinks.folders import COMPACTED_PREFIX, COMPACTED_FROM, folder_of
from layerflow.sinks.layout import DELIVERY, Layout, Table, WriteMode, write_layout

ROWS_PER_FILE = 500_000


def require_append_layout(spark: SparkSession, table: Table) -> Layout:
    layout = tables.require_write_mode(spark, table, WriteMode.APPENDED)
    if layout is None:
        raise ConfigError(f"nothing has been appended to {table.identifier}")
    return layout


def _sync_with_layout(spark: SparkSession, table: Table) -> Layout:
    """Sync the catalog and the table folder with the committed layout, and return the layout."""
    layout = require_append_layout(spark, table)
    compacted, replaced = (
        set(map(folder_of, names)) for names in (layout.folders, layout.replaced)
    )
    obsolete = [
        name
        for name in storage.list_names(spark, table.path)
        if name in replaced
        or (name.startswith(folder_of(COMPACTED_PREFIX)) and name not in compacted)
    ]
    catalog.swap_table(spark, table, layout)
    folders.clear_away(spark, table, table.path, obsolete)
    return layout


def _write_compacted(rows: DataFrame, table: Table, layout: Layout) -> Layout:
    """Write rows to a new compacted folder and return an uncommitted layout that includes it."""
    compacted_name = COMPACTED_PREFIX + uuid.uuid4().hex[:12]
    tables.write_folder(
        rows.withColumnRenamed(DELIVERY, COMPACTED_FROM),
        table,
        folder_of(compacted_name),
    )
    schema = schemas.merge_schemas(layout.schema, rows.schema.toNullable())
    return replace(layout, schema=schema, folders=[*layout.folders, compacted_name])


def commit(spark: SparkSession, table: Table, layout: Layout) -> None:
    write_layout(spark, table.path, layout)
    _sync_with_layout(spark, table)


def prepare_compaction(
    spark: SparkSession, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> Layout | None:
    """Stage compacted files. Return the layout to :func:`commit`, or None if nothing to compact."""
    layout = _sync_with_layout(spark, table)
    names = folders.list_uncompacted_deliveries(spark, table.path, layout)
    if not names:
        return None
    rows = folders.read_deliveries(spark, table.path, layout, names)
    if not table.partition_columns:
        rows = rows.coalesce(max(math.ceil(rows.count() / rows_per_file), 1))
    capped_table = replace(
        table, options={"maxRecordsPerFile": str(2 * rows_per_file), **table.options}
    )
    return _write_compacted(rows, capped_table, replace(layout, replaced=names))


def compact(
    spark: SparkSession, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the deliveries added since the last compaction into fewer files.

    Existing compacted folders are not rewritten, so each row is compacted only once. Unpartitioned
    tables need no shuffle. Each file holds at most twice ``rows_per_file`` rows.
    """
    if layout := prepare_compaction(spark, table, rows_per_file):
        commit(spark, table, layout)


def replace_deliveries(
    spark: SparkSession,
    table: Table,
    names: Sequence[str],
    rows: DataFrame | None = None,
) -> None:
    """Replace the data of the named deliveries with ``rows``, or remove it if ``rows`` is None.

    The delivery column assigns each row to a delivery. At most one write is needed, which also
    rewrites the remaining rows of any affected compacted folder.
    """
    layout = require_append_layout(spark, table)
    compacted_df = folders.read_compacted(spark, table.path, layout, layout.folders)
    is_replaced = F.col(COMPACTED_FROM).isin(*names)
    affected_folders = {
        folder
        for (folder,) in compacted_df.filter(is_replaced)
        .select(DELIVERY)
        .distinct()
        .collect()
    }
    if affected_folders:
        retained_df = folders.restore_delivery_names(
            compacted_df.filter(F.col(DELIVERY).isin(affected_folders) & ~is_replaced)
        )
        rows = (
            retained_df
            if rows is None
            else retained_df.unionByName(rows, allowMissingColumns=True)
        )
    candidates = sorted({*names, *layout.replaced})
    replaced = [
        n for n in candidates if storage.exists(spark, f"{table.path}/{folder_of(n)}")
    ]
    layout = replace(
        layout,
        folders=sorted(set(layout.folders) - affected_folders),
        replaced=replaced,
    )
    commit(
        spark, table, layout if rows is None else _write_compacted(rows, table, layout)
    )
