"""Target tables and the layout metadata stored in each table's folder.

Parquet files alone do not preserve partition column types (a store code "007" would be read back
as the number 7), the schema of an empty partitioned table, or an evolved schema. The layout
metadata records these. Its folder name starts with an underscore, so Parquet readers skip it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from layerflow.functions.columns import quote
from layerflow.storage import Journal

DELIVERY = "layerflow_delivery"
"""The first partition column of an append-mode table: the delivery that the row arrived in."""

SHARD = "layerflow_shard"
"""The partition column of a sharded merged table: a hash of the row's key."""

MERGE = "layerflow_merge"
"""The first folder level of a merged table: the merge that wrote the files."""


@dataclass(frozen=True)
class Table:
    """An external Parquet table. ``options`` are passed to Spark's writer."""

    database: str
    name: str
    path: str
    partition_columns: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def identifier(self) -> str:
        return f"{quote(self.database)}.{quote(self.name)}"

    @property
    def state_path(self) -> str:
        """The sibling folder where the table's flow persists state between runs."""
        return self.path.rstrip("/") + "__state"


class WriteMode(StrEnum):
    """How data is written to a table."""

    REPLACED = "replaced"
    APPENDED = "appended"
    MERGED = "merged"


@dataclass(frozen=True)
class Layout:
    """A table folder's schema, including partition columns, and its write mode.

    Attributes:
        folders: The active folders produced by rewrites: the partitions of a merged table, or
            the compacted folders of an append-mode table.
        replaced: The deliveries whose original folders were superseded by the last rewrite.
        state: The merge state that a merged table persists in addition to its rows.
    """

    schema: StructType
    partition_columns: tuple[str, ...] = ()
    upkeep: WriteMode = WriteMode.REPLACED
    folders: Sequence[str] = ()
    replaced: Sequence[str] = ()
    state: Mapping = field(default_factory=dict)


def read_layout(spark: SparkSession, path: str) -> Layout | None:
    """Return a folder's layout, or None if the folder was not written by layerflow."""
    record = Journal(spark, f"{path}/_layout").latest()
    return record and replace(
        Layout(**record),
        schema=StructType.fromJson(record["schema"]),
        partition_columns=tuple(record["partition_columns"]),
        upkeep=WriteMode(record["upkeep"]),
    )


def write_layout(spark: SparkSession, path: str, layout: Layout) -> None:
    """Append a new layout record. This is the commit point for a merge or compaction."""
    Journal(spark, f"{path}/_layout").add(
        vars(layout) | {"schema": layout.schema.jsonValue()}
    )
