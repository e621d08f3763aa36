"""Merge deliveries of change records (CDC) into a plain Parquet table.

Only the keys in a delivery are merged with their stored state. Partitions that gain or lose changed
keys are rewritten with their other rows unchanged; all other partitions keep their files. The keys
of a small delivery are broadcast to avoid shuffling the table. All broadcasts in a merge share one
size limit; above it, the keys stay on the executors and a shuffle join is used.
"""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas, storage
from layerflow.errors import ConfigError, DataError
from layerflow.functions.columns import column, columns
from layerflow.operators.apply_changes import get_apply_mode
from layerflow.operators.changes import ChangeSettings
from layerflow.operators.skew import choose_join_hint
from layerflow.session import run_concurrently
from layerflow.sinks import folders, markers, tables
from layerflow.sinks.layout import SHARD, Table, read_layout
from layerflow.sinks.merged import MergedTable, Partition, PartitionSet

# Maximum number of actions per merge that join on its keys: reading their state, finding late
# changes, finding their current partitions, and rewriting the live and the ``remembered`` rows.
_KEY_BROADCAST_USES = 5


def _get_state_settings(settings: ChangeSettings) -> dict:
    """Return the settings that the stored state depends on."""
    identity = {"keys": [*settings.keys], "sequence_by": [*settings.sequence_by]}
    return identity | {"mode": settings.mode, "shards": settings.shards}


def _with_shard(df: DataFrame, settings: ChangeSettings) -> DataFrame:
    if settings.shards == 1:
        return df
    return df.withColumn(
        SHARD, F.pmod(F.hash(*columns(settings.keys)), F.lit(settings.shards))
    )


def _collect_partitions(df: DataFrame, partition_cols: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values, formatted as in partition directory names."""
    if not partition_cols:
        return {()}
    values = [
        F.nullif(column(name).cast("string"), F.lit("")) for name in partition_cols
    ]
    return set(map(tuple, df.select(*values).distinct().collect()))


def _load_compatible_table(
    df: DataFrame, target: Table, settings: ChangeSettings
) -> MergedTable:
    """Load the stored table, or an empty one, and validate the settings and new rows against it."""
    partition_cols = tables.resolve_partition_columns(df, target)
    expected = MergedTable.empty(
        df.sparkSession, target, _get_state_settings(settings), partition_cols
    )
    table = MergedTable.find(df.sparkSession, target) or expected
    if table.shape != expected.shape or table.rows.table != expected.rows.table:
        stored_settings = table.shape | {
            "partitions": table.rows.table.partition_columns
        }
        raise ConfigError(
            f"{target.identifier} has been merged with {stored_settings} so far"
        )
    if type_changes := schemas.find_type_changes(table.rows.schema, df.schema):
        raise DataError(
            f"columns {type_changes} of {target.identifier} would change their type"
        )
    for name in set(partition_cols).intersection(settings.identity):
        # Partition paths store an empty string as null, which would change the row's identity.
        if (
            dict(df.dtypes)[name] == "string"
            and not df.filter(column(name) == "").isEmpty()
        ):
            raise DataError(
                f"{name} partitions {target.identifier} and cannot be empty"
            )
    return table


def _materialize_keys(
    df: DataFrame, settings: ChangeSettings
) -> AbstractContextManager[DataFrame]:
    return storage.materialized(df.select(*columns(settings.keys)).distinct(), "keys")


def _collect_shards(keys_df: DataFrame, settings: ChangeSettings) -> set[Partition]:
    return _collect_partitions(
        _with_shard(keys_df, settings), [SHARD] * (settings.shards > 1)
    )


def _read_state_for_keys(
    table: MergedTable, keys_df: DataFrame, settings: ChangeSettings
) -> DataFrame:
    """Read the stored state for the given keys, scanning only their shards."""
    shards = _collect_shards(keys_df, settings)
    key_cols = list(settings.keys)
    parts = [
        dataset.read(shards).join(keys_df, key_cols, "semi")
        for dataset in (table.rows, table.remembered)
    ]
    return get_apply_mode(settings).restored(*(part.drop(SHARD) for part in parts))


def _commit(
    table: MergedTable,
    state: DataFrame,
    keys_df: DataFrame | None,
    settings: ChangeSettings,
) -> None:
    """Commit a checkpointed state, replacing any existing rows for the keys in ``keys_df``."""
    mode = get_apply_mode(settings)
    key_cols = list(settings.keys)
    shards = set() if keys_df is None else _collect_shards(keys_df, settings)

    def rewrite_partitions(
        dataset: PartitionSet, incoming_df: DataFrame
    ) -> PartitionSet:
        df = _with_shard(incoming_df, settings)
        partition_cols = dataset.table.partition_columns
        affected = shards
        if shards and set(partition_cols) - {SHARD}:
            matched_df = dataset.read(shards).join(keys_df, key_cols, "semi")
            affected = _collect_partitions(
                matched_df.unionByName(df, allowMissingColumns=True), partition_cols
            )
        if affected:
            unchanged_df = dataset.read(affected).join(keys_df, key_cols, "anti")
            df = unchanged_df.unionByName(df, allowMissingColumns=True)
        return dataset.replacing(affected, df)

    writes = [
        partial(rewrite_partitions, table.rows, mode.table_rows(state)),
        partial(rewrite_partitions, table.remembered, mode.remembered(state)),
    ]
    rows, remembered = run_concurrently(state.sparkSession, writes)
    replace(table, rows=rows, remembered=remembered).commit()


def get_late_changes_table(target: Table) -> Table:
    """Return the table for late changes that cannot be applied, as their tombstone may be purged."""
    return Table(
        target.database, f"{target.name}_too_late", f"{target.state_path}/too_late"
    )


def _get_cutoff(table: MergedTable) -> Column:
    return F.lit(table.cutoff).try_cast(
        table.rows.schema[table.shape["sequence_by"][0]].dataType
    )


def _divert_late_changes(
    changes: DataFrame, state: DataFrame, table: MergedTable, settings: ChangeSettings
) -> DataFrame:
    """Write pre-cutoff changes for keys without state to the late table and return the rest."""
    spark = changes.sparkSession
    late_table = get_late_changes_table(table.target)
    key_cols = [*settings.keys]
    is_before_cutoff = column(settings.sequence_by[0]) < _get_cutoff(table)
    pre_cutoff_df = changes.filter(is_before_cutoff).dropDuplicates(settings.identity)
    late_df = pre_cutoff_df.join(state, key_cols, "anti")
    if layout := read_layout(spark, late_table.path):
        existing_late_df = folders.read_table(spark, late_table.path, layout)
        late_df = late_df.join(existing_late_df, settings.identity, "anti")
    tables.append(
        late_df.select(*columns(changes.columns)), late_table, uuid.uuid4().hex
    )
    return changes.filter(~is_before_cutoff).unionByName(
        pre_cutoff_df.join(state, key_cols, "semi")
    )


def _advance(table: MergedTable, changes: DataFrame, settings: ChangeSettings) -> None:
    mode = get_apply_mode(settings)
    with _materialize_keys(changes, settings) as keys_df:
        hint = choose_join_hint(keys_df, _KEY_BROADCAST_USES)
        stored_state = _read_state_for_keys(table, keys_df.hint(hint), settings)
        applicable_df = (
            changes
            if table.cutoff is None
            else _divert_late_changes(changes, stored_state, table, settings)
        )
        state = storage.checkpointed(mode.advanced(stored_state, applicable_df))
    if not state.isEmpty():
        _commit(table, state, mode.keys_of(state).hint(hint), settings)
    else:
        # This may be a retry of a merge that was interrupted after its commit.
        table.publish()


def merge(
    changes: DataFrame,
    target: Table,
    settings: ChangeSettings,
    deliveries: Sequence[str] = (),
) -> None:
    """Merge valid changes into the target and publish it. The changes may add new columns.

    ``deliveries`` identifies the deliveries that the changes were read from. The merge is skipped
    if all of them have already been applied to the target.
    """
    spark = changes.sparkSession
    mode = get_apply_mode(settings)
    if deliveries and all(
        markers.is_complete(spark, target.path, name) for name in deliveries
    ):
        return
    table = _load_compatible_table(changes, target, settings)
    if table.rows.schema:
        _advance(table, changes, settings)
    else:
        _commit(
            table,
            storage.checkpointed(mode.combine(mode.as_state(changes))),
            None,
            settings,
        )
    markers.mark(spark, target.path, deliveries)


def rebuild_keys(
    affected_df: DataFrame, changes: DataFrame, target: Table, settings: ChangeSettings
) -> None:
    """Rebuild the state of the keys in ``affected_df`` from ``changes`` alone."""
    mode = get_apply_mode(settings)
    table = _load_compatible_table(changes, target, settings)
    with _materialize_keys(affected_df, settings) as keys_df:
        if not keys_df.isEmpty():
            keys_df = keys_df.hint(choose_join_hint(keys_df, _KEY_BROADCAST_USES))
            state = mode.as_state(changes.join(keys_df, list(settings.keys), "semi"))
            _commit(table, storage.checkpointed(mode.combine(state)), keys_df, settings)


def forget_deletes(spark: SparkSession, target: Table, cutoff: str) -> None:
    """Purge tombstones whose first sequence column is below ``cutoff``, given as a string.

    The cutoff is stored with the table and never decreases. Afterwards, an older change to a key
    without state could undo a purged delete, so it goes to the late changes table instead (see
    :func:`get_late_changes_table`). The table's live data files are not modified.
    """
    table = MergedTable.open(spark, target)
    if table.shape["mode"] != "latest":
        raise ConfigError("only a table in mode latest can forget its deletes")
    requested = _get_cutoff(replace(table, cutoff=cutoff))
    new_cutoff = F.when(
        requested.isNotNull(), F.greatest(requested, _get_cutoff(table))
    ).cast("string")
    table = replace(
        table, cutoff=spark.range(1, numPartitions=1).select(new_cutoff).first()[0]
    )
    if table.cutoff is None:
        raise ConfigError(f"{cutoff!r} is no value of {table.shape['sequence_by'][0]}")
    retained_df = table.remembered.read().filter(
        column(table.shape["sequence_by"][0]) >= _get_cutoff(table)
    )
    replace(table, remembered=table.remembered.replacing({()}, retained_df)).commit()


def read_cutoff(spark: SparkSession, target: Table) -> Column:
    """Return the table's tombstone retention cutoff, or null if it has never been purged."""
    return _get_cutoff(MergedTable.open(spark, target))


def read_state(spark: SparkSession, target: Table) -> DataFrame:
    """Read the committed state of a merged table, including deleted keys."""
    table = MergedTable.open(spark, target)
    parts = (dataset.read().drop(SHARD) for dataset in (table.rows, table.remembered))
    return get_apply_mode(ChangeSettings(**table.shape)).restored(*parts)
