"""Tests for merging CDC batches into a target table."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from layerflow import ChangeSettings, ConfigError, DataError, storage
from layerflow.operators.changes import MODES
from layerflow.operators.merge import (
    forget_deletes,
    merge,
    read_state,
    get_late_changes_table,
)
from layerflow.operators.skew import BROADCAST_LIMIT
from layerflow.sinks import catalog, folders, markers, tables
from layerflow.sinks.layout import SHARD
from layerflow.storage import Journal
from tests.change_feed import CHANGE_SCHEMA, generate_random_feed, replay_feed, settings
from tests.support import list_parquet_files, create_df, rows, get_shuffle_row_counts

CHANGE_FEED = generate_random_feed(seed=2)
VERSIONS = "id int, version int, gone boolean"
CHANGE_SETTINGS = ChangeSettings(["id"], ["version"], delete_when="gone")


def read_published_rows(spark, target):
    return rows(catalog.read(spark, target).drop(SHARD))


@pytest.mark.parametrize(
    ("mode", "shards"), [*((mode, 1) for mode in MODES), ("latest", 5)]
)
def test_merge_handles_out_of_order_and_overlapping_batches(spark, table, mode, shards):
    target = table("contacts")
    for batch in (CHANGE_FEED[200:], CHANGE_FEED[:2], CHANGE_FEED[2:250]):
        merge(
            create_df(spark, batch, CHANGE_SCHEMA),
            target,
            settings(mode, shards=shards),
        )
    assert read_published_rows(spark, target) == replay_feed(CHANGE_FEED, mode)


@pytest.mark.parametrize("shards", [1, 3])
def test_late_change_does_not_restore_deleted_key(spark, table, shards):
    target = table("things")
    for batch in ([], [(1, 1, False)], [(1, 3, True)], [], [(1, 2, False)]):
        merge(
            create_df(spark, batch, VERSIONS),
            target,
            replace(CHANGE_SETTINGS, shards=shards),
        )
    assert read_published_rows(spark, target) == []
    assert rows(read_state(spark, target)) == [(1, 3, True)]


def test_rewrites_only_affected_shard(spark, table):
    target = table("things")
    sharded_settings = replace(CHANGE_SETTINGS, shards=6)
    merge(
        create_df(spark, [(n, 1, False) for n in range(100)], VERSIONS),
        target,
        sharded_settings,
    )
    files_before = list_parquet_files(target.path)
    merge(create_df(spark, [(7, 2, False)], VERSIONS), target, sharded_settings)
    assert (
        len(files_before) == 6
        and len(list_parquet_files(target.path) - files_before) == 1
    )
    assert read_published_rows(spark, target) == [
        (n, 1 + (n == 7), False) for n in range(100)
    ]
    assert sorted(pq.read_table(target.path)["id"].to_pylist()) == list(range(100))


def test_writes_active_rows_once_and_only_to_affected_partitions(
    spark, table, tmp_path
):
    target = table("things", "day")
    schema = f"{VERSIONS}, day string"
    days = ["a/b", None, "50%", "kept", "kept too"]
    initial_rows = [(n, 1, False, days[n // 200]) for n in range(1_000)]
    merge(create_df(spark, initial_rows, schema), target, CHANGE_SETTINGS)
    files_before = list_parquet_files(tmp_path)
    changes = [(n, 2, n < 10, "") for n in range(150)] + [
        (n, 2, True, "x") for n in range(400, 600)
    ]
    merge(create_df(spark, changes, schema), target, CHANGE_SETTINGS)

    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(tmp_path) - files_before
    )
    assert rows_written == (50 + 340) + 210
    assert {file.parent.name for file in files_before if file.exists()} == {
        "day=kept",
        "day=kept too",
    }
    partition_counts = rows(catalog.read(spark, target).groupBy("day").count())
    assert partition_counts == [
        (None, 340),
        ("a/b", 50),
        ("kept", 200),
        ("kept too", 200),
    ]


def test_shuffles_only_changed_keys(spark, table, monkeypatch):
    target, shuffle_row_counts = table("things"), []
    merge(
        create_df(spark, [(n, 1, False) for n in range(50)], VERSIONS),
        target,
        CHANGE_SETTINGS,
    )

    def spy_on_writer(module, name):
        original_write = getattr(module, name)

        def write_spy(df, *args):
            shuffle_row_counts.extend(get_shuffle_row_counts(df))
            return original_write(df, *args)

        monkeypatch.setattr(module, name, write_spy)

    spy_on_writer(storage, "checkpointed")
    spy_on_writer(tables, "write_folder")
    merge(
        create_df(spark, [(n, 2, False) for n in range(9)], VERSIONS),
        target,
        CHANGE_SETTINGS,
    )
    assert shuffle_row_counts == [9 + 9]


def test_stale_and_duplicate_changes_do_not_rewrite_files(spark, table, tmp_path):
    target = table("things")
    existing_rows = [(1, 2, False), (2, 2, True)]
    merge(create_df(spark, existing_rows, VERSIONS), target, CHANGE_SETTINGS)
    files_before = list_parquet_files(tmp_path)
    merge(
        create_df(spark, [*existing_rows, (1, 1, True)], VERSIONS),
        target,
        CHANGE_SETTINGS,
    )
    assert list_parquet_files(tmp_path) == files_before


def test_merge_is_correct_when_keys_exceed_broadcast_limit(spark, table, setting):
    setting(BROADCAST_LIMIT, 0)
    target = table("contacts", "day")
    for batch in (CHANGE_FEED[150:], CHANGE_FEED[:150]):
        merge(
            create_df(spark, batch, CHANGE_SCHEMA),
            target,
            settings("partial", shards=2),
        )
    assert read_published_rows(spark, target) == replay_feed(CHANGE_FEED, "partial")


def test_uses_sort_merge_join_when_broadcast_limit_fits_only_one_copy_of_keys(
    spark, table, setting, merge_plans
):
    target, ids = table("things"), range(100, 200)
    setting(BROADCAST_LIMIT, len(ids) * len('{"id":100}'))
    for version in (1, 2):
        merge(
            create_df(spark, [(n, version, n % 2 == 1) for n in ids], VERSIONS),
            target,
            CHANGE_SETTINGS,
        )
    assert sum("SortMergeJoin" in plan for plan in merge_plans) == 3
    assert not any("Broadcast" in plan for plan in merge_plans)
    assert rows(read_state(spark, target)) == [(n, 2, n % 2 == 1) for n in ids]


FAILURE_POINTS = [
    (Journal, "add"),
    (catalog, "register"),
    (folders, "clear_away"),
    (markers, "mark"),
]


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_retry_completes_interrupted_merge(spark, table, stop_at, step):
    target = table("things")
    old_rows = [(1, 1, False), (2, 1, False)]
    new_rows = [(1, 1, False), (3, 1, False)]
    merge(create_df(spark, old_rows, VERSIONS), target, CHANGE_SETTINGS, ["first"])
    second_batch_df = create_df(spark, [(2, 2, True), (3, 1, False)], VERSIONS)
    with stop_at(*step):
        merge(second_batch_df, target, CHANGE_SETTINGS, ["second"])
    assert markers.list_completed(spark, target.path) == ["first"]
    assert read_published_rows(spark, target) == (
        old_rows if step in FAILURE_POINTS[:2] else new_rows
    )
    merge(second_batch_df, target, CHANGE_SETTINGS, ["second"])
    assert (
        read_published_rows(spark, target) == new_rows
        and len(pq.read_table(target.path)) == 2
    )

    files_before = list_parquet_files(target.path)
    merge(second_batch_df, target, CHANGE_SETTINGS, ["second"])
    assert list_parquet_files(target.path) == files_before


def test_late_changes_that_could_undo_purged_deletes_are_quarantined_once(spark, table):
    target = table("things")
    merge(
        create_df(spark, [(1, 3, True), (2, 12, True), (3, 1, False)], VERSIONS),
        target,
        CHANGE_SETTINGS,
    )
    files_before = list_parquet_files(target.path)
    with pytest.raises(ConfigError, match="no value of version"):
        forget_deletes(spark, target, "soon")
    for cutoff in ("10", "9"):
        forget_deletes(spark, target, cutoff)
    assert list_parquet_files(target.path) == files_before
    for _ in range(2):
        late_changes = [
            (1, 2, False),
            (2, 9, False),
            (3, 2, False),
            (4, 9, False),
            (5, 10, False),
        ]
        merge(create_df(spark, late_changes * 2, VERSIONS), target, CHANGE_SETTINGS)
    assert rows(read_state(spark, target)) == [
        (2, 12, True),
        (3, 2, False),
        (5, 10, False),
    ]
    assert rows(catalog.read(spark, get_late_changes_table(target)), "id") == [
        (1,),
        (4,),
    ]


def test_merge_handles_schema_evolution_and_changed_shuffle_partitions(
    spark, table, setting
):
    target = table("things")
    merge(
        create_df(spark, [(n, 1, False) for n in range(20)], VERSIONS),
        target,
        CHANGE_SETTINGS,
    )
    setting("spark.sql.shuffle.partitions", 3)
    merge(
        create_df(spark, [(0, 2, False, "new")], f"{VERSIONS}, note string"),
        target,
        CHANGE_SETTINGS,
    )
    merge(
        create_df(spark, [(n, 2, True) for n in range(2, 20)], VERSIONS),
        target,
        CHANGE_SETTINGS,
    )
    assert read_published_rows(spark, target) == [
        (0, 2, False, "new"),
        (1, 1, False, None),
    ]


def test_updated_row_is_removed_from_old_partition(spark, table):
    target = table("things", "version")
    for version in (1, 2):
        merge(
            create_df(spark, [(1, version, False)], VERSIONS), target, CHANGE_SETTINGS
        )
    assert rows(catalog.read(spark, target), "id", "version") == [(1, 2)]


def test_merge_rejects_incompatible_settings_and_column_types(spark, table):
    target = table("things")
    batch_df = create_df(spark, [(1, 1, False)], VERSIONS)
    merge(batch_df, target, CHANGE_SETTINGS)
    for changed_settings in (
        replace(CHANGE_SETTINGS, keys=["gone"]),
        replace(CHANGE_SETTINGS, shards=2),
    ):
        with pytest.raises(ConfigError, match="so far"):
            merge(batch_df, target, changed_settings)
    with pytest.raises(DataError, match="change their type"):
        merge(
            batch_df.selectExpr("bigint(id) AS id", "version", "gone"),
            target,
            CHANGE_SETTINGS,
        )
