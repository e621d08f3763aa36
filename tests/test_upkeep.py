"""Tests for table maintenance: compaction and batch rollback with `withdraw`."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from layerflow import (
    ChangeSettings,
    FlowSpec,
    Source,
    compact,
    run_flow,
    storage,
    withdraw,
)
from layerflow.sinks import catalog, folders, folding, tables
from tests.support import list_parquet_files, create_df, rows

CHANGE_SCHEMA = "id int, version int, gone boolean"
BATCHES = {
    "monday": [(1, 1, False), (2, 1, False), (2, 1, False)],
    "tuesday": [(1, 2, True), (2, 2, False), (3, 1, False)],
    "wednesday": [(4, 1, False)],
}


@pytest.fixture
def raw(table):
    return FlowSpec(Source("parquet", "unused"), table("raw"))


def append_batches(spark, target, *batch_ids):
    for batch_id in batch_ids:
        tables.append(
            create_df(spark, BATCHES[batch_id], CHANGE_SCHEMA), target, batch_id
        )


def held(spark, target):
    return rows(catalog.read(spark, target), "id", "version", "gone")


def get_batch_rows(*batch_ids):
    return sorted(row for batch_id in batch_ids for row in BATCHES[batch_id])


@pytest.mark.parametrize("partition_columns", [(), ("gone",)])
def test_compaction_interrupted_after_commit_does_not_lose_or_duplicate_rows(
    spark, table, stop_at, partition_columns
):
    target = table("raw", *partition_columns)
    append_batches(spark, target, "monday", "tuesday")
    pending_compaction = folding.prepare_compaction(spark, target)
    catalog.reset(spark, target)
    assert held(spark, target) == get_batch_rows("monday", "tuesday")
    with stop_at(folders, "clear_away"):
        folding.commit(spark, target, pending_compaction)
    append_batches(spark, target, "monday", "wednesday")
    assert held(spark, target) == get_batch_rows(*BATCHES)

    compact(spark, target)
    files_before = list_parquet_files(target.path)
    compact(spark, target)
    assert list_parquet_files(target.path) == files_before and len(
        files_before
    ) == 2 + len(partition_columns)
    assert (
        held(spark, target) == get_batch_rows(*BATCHES)
        and len(pq.read_table(target.path)) == 7
    )


def test_compaction_archives_files_from_earlier_runs(spark, raw, monkeypatch):
    append_batches(spark, raw.target, "monday")
    file_names = {file.name for file in list_parquet_files(raw.target.path)}
    monkeypatch.setattr(storage, "_own_folders", set())
    compact(spark, raw.target)
    assert {
        file.name for file in list_parquet_files(Path(raw.target.state_path, "retired"))
    } == file_names
    assert len(pq.read_table(raw.target.path)) == 3


def test_compacted_batches_are_loaded_downstream_exactly_once(spark, table, raw):
    intg = raw.onward(table("intg"))
    append_batches(spark, raw.target, "monday")
    run_flow(spark, intg)
    append_batches(spark, raw.target, "tuesday")
    compact(spark, raw.target)
    append_batches(spark, raw.target, "wednesday")
    run_flow(spark, intg)
    assert held(spark, intg.target) == get_batch_rows(*BATCHES)
    withdraw(spark, raw, intg, ["monday", "wednesday"])
    assert (
        held(spark, raw.target) == held(spark, intg.target) == get_batch_rows("tuesday")
    )


def test_interrupted_rollback_completes_on_retry_and_restores_deleted_keys(
    spark, table, raw, stop_at
):
    intg = raw.onward(
        table("intg"), changes=ChangeSettings(["id"], ["version"], "gone")
    )
    append_batches(spark, raw.target, "monday", "tuesday")
    run_flow(spark, intg)
    append_batches(spark, raw.target, "wednesday")
    with stop_at(folding, "commit"):
        withdraw(spark, raw, intg, ["tuesday", "unknown"])
    withdraw(spark, raw, intg, ["tuesday"])
    files_before = list_parquet_files(raw.target.path) | list_parquet_files(
        intg.target.path
    )
    withdraw(spark, raw, intg, ["tuesday"])
    append_batches(spark, raw.target, "tuesday")

    assert (
        list_parquet_files(raw.target.path) | list_parquet_files(intg.target.path)
        == files_before
    )
    assert held(spark, raw.target) == get_batch_rows("monday", "wednesday")
    assert held(spark, intg.target) == [(1, 1, False), (2, 1, False), (4, 1, False)]
