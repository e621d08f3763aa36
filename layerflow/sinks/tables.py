"""Idempotent write operations for target tables. Each also registers the table in the catalog."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas, storage
from layerflow.errors import ConfigError, DataError
from layerflow.functions.columns import column
from layerflow.sinks import catalog, folders, markers
from layerflow.sinks.layout import (
    DELIVERY,
    MERGE,
    Layout,
    Table,
    WriteMode,
    read_layout,
    write_layout,
)


def resolve_partition_columns(rows: DataFrame, table: Table) -> tuple[str, ...]:
    """Return the table's partition column names with the casing used in ``rows``."""
    columns_by_lower = {name.lower(): name for name in rows.columns}
    missing = [
        name for name in table.partition_columns if name.lower() not in columns_by_lower
    ]
    if missing:
        raise ConfigError(
            f"{table.identifier} is partitioned by unknown columns {missing}"
        )
    return tuple(columns_by_lower[name.lower()] for name in table.partition_columns)


def _build_writer(rows: DataFrame, table: Table) -> DataFrameWriter:
    partition_columns = resolve_partition_columns(rows, table)
    if partition_columns:
        # Rebalancing coalesces a small partition into one file and, unlike repartitioning by the
        # same columns, splits a large one across as many tasks as its size requires.
        rows = rows.hint("rebalance", *map(column, partition_columns))
    writer = rows.write.format("parquet").mode("overwrite").options(**table.options)
    return writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_columns
    )


def write_folder(rows: DataFrame, table: Table, folder: str) -> None:
    """Write one subfolder using the table's partitioning and options, without registering it."""
    storage.claim_folder(rows.sparkSession, f"{table.path}/{folder}")
    _build_writer(rows, table).save(f"{table.path}/{folder}")


def require_write_mode(
    spark: SparkSession, table: Table, upkeep: WriteMode
) -> Layout | None:
    """Return the table's layout, if any. Reject a write mode mismatch to prevent data loss."""
    layout = read_layout(spark, table.path)
    if layout and layout.upkeep != upkeep:
        raise ConfigError(
            f"{table.path} has been {layout.upkeep} so far and cannot be {upkeep}; "
            "check the overwrite flag, or give the flow a new target"
        )
    return layout


def overwrite(rows: DataFrame, table: Table) -> None:
    """Overwrite the table's data and schema."""
    spark = rows.sparkSession
    require_write_mode(spark, table, WriteMode.REPLACED)
    layout = Layout(rows.schema.toNullable(), resolve_partition_columns(rows, table))
    _build_writer(rows, table).save(table.path)
    write_layout(spark, table.path, layout)
    catalog.reset(spark, table, layout)


def get_existing_layout(
    spark: SparkSession, table: Table, upkeep: WriteMode
) -> Layout | None:
    """Validate a table for an incremental write and return its layout, or None if it is new."""
    layout = require_write_mode(spark, table, upkeep)
    if layout is None:
        # An interrupted first merge leaves its folder behind, but no layout.
        allowed_prefixes = ("_", ".", f"{MERGE}=")
        if any(
            not name.startswith(allowed_prefixes)
            for name in storage.list_names(spark, table.path)
        ):
            raise ConfigError(f"{table.path} holds files that layerflow did not write")
    return layout


def _evolve_layout(spark: SparkSession, table: Table, incoming: Layout) -> Layout:
    """Check that ``incoming`` is compatible with the stored layout and persist any new columns."""
    stored = get_existing_layout(spark, table, incoming.upkeep)
    layout = incoming
    if stored is not None:
        if stored.partition_columns != incoming.partition_columns:
            raise ConfigError(
                f"{table.path} is partitioned by {stored.partition_columns}"
            )
        if changed := schemas.find_type_changes(stored.schema, incoming.schema):
            raise DataError(
                f"columns {changed} of {table.identifier} would change their type"
            )
        layout = replace(
            stored, schema=schemas.merge_schemas(stored.schema, incoming.schema)
        )
    if layout != stored:
        write_layout(spark, table.path, layout)
    return layout


def _is_catalog_current(spark: SparkSession, table: Table, layout: Layout) -> bool:
    """Return whether the catalog entry matches the table's path and the layout's columns."""
    if not catalog.is_registered(spark, table):
        return False
    catalog_entry = catalog.describe(spark, table)
    same_location = storage.qualify(spark, catalog_entry.location) == storage.qualify(
        spark, table.path
    )
    return same_location and set(catalog_entry.columns) == set(layout.schema.names)


def replace_partitions(rows: DataFrame, table: Table) -> None:
    """Overwrite or add only the partitions present in ``rows`` (dynamic partition overwrite)."""
    if not table.partition_columns:
        raise ConfigError(f"{table.identifier} has no partitions to replace")
    spark = rows.sparkSession
    incoming = Layout(rows.schema.toNullable(), resolve_partition_columns(rows, table))
    layout = _evolve_layout(spark, table, incoming)
    _build_writer(rows, table).option("partitionOverwriteMode", "dynamic").save(
        table.path
    )
    if _is_catalog_current(spark, table, layout):
        spark.catalog.recoverPartitions(table.identifier)
    else:
        catalog.reset(spark, table, layout)


def _remove_incomplete_deliveries(
    spark: SparkSession, table: Table, layout: Layout
) -> None:
    """Remove an interrupted load's output, since its rows may be redelivered under another name."""
    incomplete_folders = map(folders.folder_of, markers.unfinished(spark, table.path))
    if orphaned := [
        folder
        for folder in incomplete_folders
        if storage.exists(spark, f"{table.path}/{folder}")
    ]:
        catalog.swap_table(spark, table, layout)
        folders.clear_away(spark, table, table.path, orphaned)


def append_deliveries(rows: DataFrame, table: Table, deliveries: Sequence[str]) -> None:
    """Append the given deliveries in one write, assigning rows by their delivery column.

    Each delivery gets its own partition and is marked complete as the final step. New columns are
    added to the table; earlier deliveries read them as null and are not rewritten.
    """
    spark = rows.sparkSession
    partition_columns = (DELIVERY, *resolve_partition_columns(rows, table))
    delivery_folders = [
        folders.folder_of(markers.validate_delivery_name(name)) for name in deliveries
    ]
    layout = _evolve_layout(
        spark,
        table,
        Layout(rows.schema.toNullable(), partition_columns, WriteMode.APPENDED),
    )
    _remove_incomplete_deliveries(spark, table, layout)
    markers.begin_deliveries(spark, table.path, deliveries)
    if len(deliveries) == 1:
        write_folder(rows.drop(DELIVERY), table, *delivery_folders)
    else:
        for folder in delivery_folders:
            storage.claim_folder(spark, f"{table.path}/{folder}")
        writer = _build_writer(
            rows, replace(table, partition_columns=partition_columns)
        )
        writer.option("partitionOverwriteMode", "dynamic").save(table.path)
    if not _is_catalog_current(spark, table, layout):
        catalog.reset(spark, table, layout)
    new_partitions = (
        folders.list_partitions(spark, table.path, f, len(partition_columns) - 1)
        for f in delivery_folders
    )
    catalog.add_partitions(
        spark, table, list(chain(*new_partitions)), len(partition_columns)
    )
    markers.mark(spark, table.path, deliveries)


def append(rows: DataFrame, table: Table, delivery: str) -> None:
    """Append a delivery to the table exactly once, even when retried."""
    if markers.is_complete(rows.sparkSession, table.path, delivery):
        catalog.register(rows.sparkSession, table)
    else:
        append_deliveries(rows.withColumn(DELIVERY, F.lit(delivery)), table, [delivery])
