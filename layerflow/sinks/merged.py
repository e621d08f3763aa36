"""Storage for merged tables: a single copy of the rows, with internal merge state alongside.

A merge stages the changed partitions in a new folder inside the table, invisible to catalog
readers. A single layout record then commits them together with the merge state, the catalog entry
is swapped, and the superseded folders are cleaned up. An interruption at any point leaves either
the old or the new table registered, with consistent state.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow import schemas, storage
from layerflow.errors import ConfigError
from layerflow.sinks import catalog, folders, tables
from layerflow.sinks.layout import MERGE, SHARD, Layout, Table, WriteMode, write_layout

type Partition = tuple[str | None, ...]
"""String values of a table's leading partition columns; an empty tuple means the whole table."""


@dataclass(frozen=True)
class PartitionSet:
    """A dataset under ``table.path``, stored in partition ``folders`` written by various merges."""

    spark: SparkSession
    table: Table
    schema: StructType
    folders: Sequence[str] = ()

    def _folders_of(self, partitions: Collection[Partition]) -> list[str]:
        def matches_partition(folder: str) -> bool:
            values = (
                *folders.parse_partition_values(
                    folder, len(self.table.partition_columns)
                ).values(),
            )
            return any(
                values[:length] in partitions for length in range(len(values) + 1)
            )

        return list(filter(matches_partition, self.folders))

    def read(self, partitions: Collection[Partition] = ((),)) -> DataFrame:
        root = self.table.path
        matching_folders = self._folders_of(partitions)
        return folders.read_folders(
            self.spark, root, matching_folders, self.schema, MERGE
        ).drop(MERGE)

    def replacing(self, partitions: Collection[Partition], df: DataFrame) -> Self:
        """Stage ``df`` to replace the given partitions once the returned set is committed."""
        folder = f"{MERGE}=m{uuid.uuid4().hex[:12]}"
        depth = len(self.table.partition_columns)
        tables.write_folder(df, self.table, folder)
        new_folders = folders.list_partitions(
            self.spark, self.table.path, folder, depth
        )
        unchanged_folders = set(self.folders).difference(self._folders_of(partitions))
        schema = schemas.merge_schemas(self.schema, df.schema.toNullable())
        return replace(
            self, schema=schema, folders=sorted([*unchanged_folders, *new_folders])
        )

    def obsolete(self) -> list[str]:
        """List the folders that were superseded or never committed."""
        root = self.table.path
        depth = len(self.table.partition_columns)
        active_folders = set(self.folders)
        active_merges = {folder.partition("/")[0] for folder in self.folders}
        all_merges = {
            name
            for name in storage.list_names(self.spark, root)
            if name.startswith(MERGE)
        }
        candidates = [
            path
            for m in active_merges
            for path in folders.list_partitions(self.spark, root, m, depth)
        ]
        return [
            *(all_merges - active_merges),
            *(folder for folder in candidates if folder not in active_folders),
        ]


@dataclass(frozen=True)
class MergedTable:
    """A committed snapshot of a merged table.

    Attributes:
        target: The target table as defined by its flow.
        shape: The apply-changes settings that the state depends on.
        rows: The data visible to readers of the table.
        remembered: Internal merge state, such as tombstones for deleted keys.
        cutoff: The position, as a string, before which tombstones have been purged.
    """

    target: Table
    shape: dict
    rows: PartitionSet
    remembered: PartitionSet
    cutoff: str | None = None

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        target: Table,
        merge_settings: dict,
        partition_columns: Sequence[str],
    ) -> Self:
        shard_columns = (SHARD,) * (merge_settings["shards"] > 1)
        state_path = f"{target.state_path}/remembered"
        data_table = replace(
            target, partition_columns=(*shard_columns, *partition_columns)
        )
        state_table = replace(target, path=state_path, partition_columns=shard_columns)
        partition_sets = (
            PartitionSet(spark, table, StructType())
            for table in (data_table, state_table)
        )
        return cls(target, merge_settings, *partition_sets)

    @classmethod
    def find(cls, spark: SparkSession, target: Table) -> Self | None:
        layout = tables.get_existing_layout(spark, target, WriteMode.MERGED)
        if layout is None:
            return None
        state = layout.state
        partition_columns = [name for name in layout.partition_columns if name != SHARD]
        table = cls.empty(spark, target, state["shape"], partition_columns)
        state_schema = StructType.fromJson(state["schema"])
        return replace(
            table,
            rows=replace(table.rows, schema=layout.schema, folders=layout.folders),
            remembered=replace(
                table.remembered, schema=state_schema, folders=state["folders"]
            ),
            cutoff=state["cutoff"],
        )

    @classmethod
    def open(cls, spark: SparkSession, target: Table) -> Self:
        table = cls.find(spark, target)
        if table is None:
            raise ConfigError(f"nothing has been merged into {target.identifier}")
        return table

    @property
    def _layout(self) -> Layout:
        state = {"shape": self.shape, "cutoff": self.cutoff}
        state |= {
            "schema": self.remembered.schema.jsonValue(),
            "folders": self.remembered.folders,
        }
        partition_columns = self.rows.table.partition_columns
        return Layout(
            self.rows.schema,
            partition_columns,
            WriteMode.MERGED,
            self.rows.folders,
            state=state,
        )

    def commit(self) -> None:
        """Commit this snapshot as the table's current state and publish it."""
        write_layout(self.rows.spark, self.target.path, self._layout)
        self.publish()

    def publish(self) -> None:
        """Point the catalog at this committed snapshot and clean up obsolete folders."""
        catalog.swap_table(self.rows.spark, self.target, self._layout)
        for partition_set in (self.rows, self.remembered):
            folders.clear_away(
                partition_set.spark,
                self.target,
                partition_set.table.path,
                partition_set.obsolete(),
            )
