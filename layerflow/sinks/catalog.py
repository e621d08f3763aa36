"""Manage databases and external tables in the Spark catalog without modifying data files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow import storage
from layerflow.errors import ConfigError
from layerflow.functions.columns import columns, sql_string_literal, quote
from layerflow.sinks.folders import list_current_partitions, parse_partition_values
from layerflow.sinks.layout import Layout, Table, WriteMode, read_layout

_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class TableDescription:
    """Catalog metadata for a table; ``columns`` maps names to types, in table order."""

    location: str
    table_type: str
    provider: str
    columns: dict[str, str]
    partition_columns: tuple[str, ...] = ()


def _join_quoted_names(names: Sequence[str]) -> str:
    return ", ".join(map(quote, names))


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{location_clause}")


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database if it exists. Raise ``ConfigError`` if it still contains tables."""
    if not spark.catalog.databaseExists(quote(database)):
        return
    if (
        not spark.sql(f"SHOW TABLES IN {quote(database)}")
        .filter("NOT isTemporary")
        .isEmpty()
    ):
        raise ConfigError(
            f"database {database} still has tables; deregister them first"
        )
    spark.sql(f"DROP DATABASE IF EXISTS {quote(database)} RESTRICT")


def is_registered(spark: SparkSession, table: Table) -> bool:
    return spark.catalog.tableExists(table.identifier)


def _create(
    spark: SparkSession, table: Table, schema: StructType | None, clause: str = ""
) -> None:
    create_database(spark, table.database)
    column_list = f"({schema.toNullable().toDDL()})" if schema else ""
    location = sql_string_literal(storage.qualify(spark, table.path))
    definition = (
        f"{table.identifier} {column_list} USING parquet {clause} LOCATION {location}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {definition}")


def register(spark: SparkSession, table: Table, layout: Layout | None = None) -> None:
    """Register a folder and its partitions as an external table, unless the table already exists.

    If no layout is provided or stored in the folder, Spark infers the schema from the files.
    """
    if is_registered(spark, table):
        return
    layout = layout or read_layout(spark, table.path)
    if layout is None:
        _create(spark, table, None)
        if any(c.isPartition for c in spark.catalog.listColumns(table.identifier)):
            spark.catalog.recoverPartitions(table.identifier)
    elif partition_columns := layout.partition_columns:
        _create(
            spark,
            table,
            layout.schema,
            f"PARTITIONED BY ({_join_quoted_names(partition_columns)})",
        )
        if layout.upkeep == WriteMode.REPLACED:
            spark.catalog.recoverPartitions(table.identifier)
        else:
            add_partitions(
                spark,
                table,
                list_current_partitions(spark, table.path, layout),
                len(partition_columns),
            )
    else:
        _create(
            spark,
            replace(table, path="/".join([table.path, *layout.folders])),
            layout.schema,
        )


def deregister(spark: SparkSession, table: Table) -> None:
    """Drop an external table from the catalog if it exists, leaving its files in place.

    Raise ``ConfigError`` for a managed table, because dropping it would delete its data.
    """
    if not is_registered(spark, table):
        return
    if spark.catalog.getTable(table.identifier).tableType != "EXTERNAL":
        raise ConfigError(f"{table.identifier} exists and is not an external table")
    spark.sql(f"DROP TABLE IF EXISTS {table.identifier}")


def reset(spark: SparkSession, table: Table, layout: Layout | None = None) -> None:
    """Re-register a table so that readers see its current location, schema and files."""
    deregister(spark, table)
    register(spark, table, layout)


def refresh(spark: SparkSession, table: Table) -> None:
    """Invalidate this session's cached file listing for a table, if it is registered."""
    if is_registered(spark, table):
        spark.catalog.refreshTable(table.identifier)


def swap_table(spark: SparkSession, table: Table, layout: Layout) -> None:
    """Like :func:`reset`, but keep the old entry until the new one has all its partitions."""
    staging_table = replace(table, name=f"{table.name}__next")
    reset(spark, staging_table, layout)
    deregister(spark, table)
    spark.sql(f"ALTER TABLE {staging_table.identifier} RENAME TO {table.identifier}")


def add_partitions(
    spark: SparkSession, table: Table, folders: Sequence[str], depth: int
) -> None:
    """Register the given partition folders without listing the rest of the table.

    ``depth`` is the number of partition columns, whose values are the last segments of each path.
    """
    root = storage.qualify(spark, table.path)

    def build_partition_clause(folder: str) -> str:
        values = parse_partition_values(folder, depth).items()
        spec = ", ".join(
            f"{quote(n)} = {'NULL' if v is None else sql_string_literal(v)}"
            for n, v in values
        )
        return f"PARTITION ({spec}) LOCATION {sql_string_literal(f'{root}/{folder}')}"

    for batch in batched(
        map(build_partition_clause, folders), _PARTITIONS_PER_STATEMENT
    ):
        spark.sql(f"ALTER TABLE {table.identifier} ADD IF NOT EXISTS {' '.join(batch)}")
    spark.catalog.refreshTable(table.identifier)


def describe_extended(spark: SparkSession, table: Table) -> DataFrame:
    """Return a table's full catalog metadata, one row per column or property."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table.identifier}")


def describe(spark: SparkSession, table: Table) -> TableDescription:
    """Look up a table's location, type, provider, columns and partitioning."""
    rows = describe_extended(spark, table).collect()
    column_types = dict(read(spark, table).dtypes)
    # Table properties are listed last, so they override any column with the same name.
    properties = {row.col_name: row.data_type for row in rows}
    # After the columns come two headers and the partition columns (if any), then a blank row.
    partition_section = [
        *takewhile(bool, (row.col_name for row in rows[len(column_types) :]))
    ]
    storage_info = (
        properties["Location"],
        properties["Type"],
        properties["Provider"].lower(),
    )
    return TableDescription(*storage_info, column_types, tuple(partition_section[2:]))


def read(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table by its catalog name."""
    return spark.table(table.identifier)


def preview(
    spark: SparkSession, table: Table, order_by: Sequence[str] = (), size: int = 20
) -> DataFrame:
    """Return the first rows of a registered table. Each task keeps only its top ``size`` rows."""
    df = read(spark, table)
    return (df.orderBy(*columns(order_by)) if order_by else df).limit(size)
