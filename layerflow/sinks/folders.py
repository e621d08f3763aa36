"""List and read a table's active data folders, and clean up obsolete ones.

An append-mode table has one folder per delivery, plus compacted folders (*folds*) that each replace
the folders of multiple deliveries. A merged table consists of the partitions listed in its layout.
"""

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow import schemas, storage
from layerflow.sinks import markers
from layerflow.sinks.layout import DELIVERY, MERGE, Layout, Table, WriteMode

COMPACTED_PREFIX = "_fold-"
"""The name prefix of compacted folders. No valid delivery name can start with it."""

COMPACTED_FROM = "layerflow_folded_from"
"""The column in compacted files that records each row's original delivery."""

# The folder name that Spark uses for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_values(folder: str, depth: int) -> dict[str, str | None]:
    """Parse partition values, as strings, from the last ``depth`` segments of a folder path."""
    segments = (
        segment.partition("=") for segment in folder.split("/")[::-1][:depth][::-1]
    )
    return {
        unquote(name): None if value == _NULL_PARTITION else unquote(value)
        for name, _, value in segments
    }


def list_partitions(
    spark: SparkSession, root: str, pattern: str, depth: int
) -> list[str]:
    """List partition folders ``depth`` levels below matches of ``pattern``, relative to ``root``."""
    paths = storage.glob(spark, f"{root}/{pattern}" + "/*=*" * depth)
    return ["/".join(path.split("/")[-depth - 1 :]) for path in paths]


def read_folders(
    spark: SparkSession,
    root: str,
    folders: Iterable[str],
    schema: StructType,
    *more: str,
) -> DataFrame:
    """Read folders under ``root`` using ``schema`` plus the string columns named in ``more``."""
    reader = spark.read.schema(schemas.merge_schemas(schema, schemas.text_schema(more)))
    return reader.option("basePath", root).parquet(
        *(f"{root}/{folder}" for folder in folders)
    )


def folder_of(delivery: str) -> str:
    return f"{DELIVERY}={delivery}"


def list_uncompacted_deliveries(
    spark: SparkSession, path: str, layout: Layout
) -> list[str]:
    """List the completed deliveries that are still stored in their original folders."""
    existing_folders = set(storage.list_names(spark, path)).difference(
        map(folder_of, layout.replaced)
    )
    return [
        name
        for name in markers.list_completed(spark, path)
        if folder_of(name) in existing_folders
    ]


def read_compacted(
    spark: SparkSession, path: str, layout: Layout, folds: Iterable[str]
) -> DataFrame:
    return read_folders(
        spark, path, map(folder_of, folds), layout.schema, COMPACTED_FROM
    )


def restore_delivery_names(compacted_df: DataFrame) -> DataFrame:
    """Restore each compacted row's original delivery name in the delivery column."""
    return compacted_df.withColumn(DELIVERY, F.col(COMPACTED_FROM)).drop(COMPACTED_FROM)


def read_deliveries(
    spark: SparkSession, path: str, layout: Layout, deliveries: Sequence[str]
) -> DataFrame:
    """Read the given deliveries from an append-mode table, whether compacted or not."""
    candidates = set(deliveries).difference(layout.replaced)
    uncompacted = {
        name
        for name in candidates
        if storage.exists(spark, f"{path}/{folder_of(name)}")
    }
    uncompacted_df = read_folders(
        spark, path, map(folder_of, sorted(uncompacted)), layout.schema
    )
    if not layout.folders or uncompacted.issuperset(deliveries):
        return uncompacted_df
    compacted_df = restore_delivery_names(
        read_compacted(spark, path, layout, layout.folders)
    )
    return uncompacted_df.unionByName(
        compacted_df.filter(F.col(DELIVERY).isin(set(deliveries) - uncompacted))
    )


def list_current_partitions(
    spark: SparkSession, path: str, layout: Layout
) -> Sequence[str]:
    """List the active leaf folders of an append-mode or merged table, relative to its root."""
    if layout.upkeep == WriteMode.MERGED:
        return layout.folders
    active_folders = set(
        map(
            folder_of,
            [*list_uncompacted_deliveries(spark, path, layout), *layout.folders],
        )
    )
    partitions = list_partitions(
        spark, path, folder_of("*"), len(layout.partition_columns) - 1
    )
    return [
        folder for folder in partitions if folder.partition("/")[0] in active_folders
    ]


def read_table(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a table's committed data by path, using the schema it was written with."""
    if layout.upkeep == WriteMode.REPLACED:
        return spark.read.schema(layout.schema).parquet(path)
    partitions = list_current_partitions(spark, path, layout)
    return read_folders(spark, path, partitions, layout.schema, MERGE).drop(MERGE)


def clear_away(
    spark: SparkSession, table: Table, root: str, folders: Iterable[str]
) -> None:
    """Remove obsolete folders from ``root`` so that direct Parquet readers see the correct rows.

    Only folders written by this run are deleted. Older ones are moved to ``retired`` in the
    table's state folder, where retention is left to the table's owner.
    """
    for folder in folders:
        path = f"{root}/{folder}"
        if not storage.remove_if_owned(spark, path):
            storage.move(
                spark, path, f"{table.state_path}/retired/{uuid.uuid4().hex}/{folder}"
            )
