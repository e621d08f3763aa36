"""Tests for target table writes: full overwrite, partition overwrite and batch append."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from layerflow import ConfigError, DataError
from layerflow.sinks import catalog, markers, tables
from layerflow.sinks.data_files import summarize_data_files
from tests.support import list_parquet_files, create_df, sort_nulls_first, rows

SALES_SCHEMA = "id int, store string"


def test_overwrite_replaces_rows_columns_and_partitions(spark, setting, table):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    target = table("sales", "store")
    tables.overwrite(create_df(spark, [(1, "a")], SALES_SCHEMA), target)
    assert rows(catalog.read(spark, target)) == [(1, "a")]
    tables.overwrite(
        create_df(spark, [(2.5, "b")], "total double, store string"), target
    )
    assert rows(catalog.read(spark, target)) == [(2.5, "b")]


@pytest.mark.parametrize("appended", [False, True])
def test_partition_values_round_trip(spark, table, appended):
    stores = ["007", "7", "a/b", "A B", "a+b", "50%", "it's", "x=y", None]
    target = table("sales", "STORE")
    sales_df = create_df(spark, enumerate([*stores, ""]), SALES_SCHEMA)
    if appended:
        tables.append(sales_df.limit(0), target, "first")
        tables.append(sales_df, target, "second")
    else:
        tables.overwrite(sales_df, target)
    assert rows(catalog.read(spark, target), "id", "store") == list(
        enumerate([*stores, None])
    )


def test_large_partition_is_written_by_multiple_tasks(spark, setting, table):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 2**16)
    target = table("sales", "store")
    sales_df = spark.range(100_000, numPartitions=8)
    tables.overwrite(
        sales_df.selectExpr("id", "if(id < 9, 's', 'hot') AS store"), target
    )
    assert len(list_parquet_files(f"{target.path}/store=s")) == 1
    assert len(list_parquet_files(f"{target.path}/store=hot")) > 1


def test_unknown_partition_column_is_rejected_without_data_loss(spark, table):
    target = table("sales")
    sales_df = create_df(spark, [(1, "a")], SALES_SCHEMA)
    tables.overwrite(sales_df, target)
    with pytest.raises(ConfigError, match="region"):
        tables.overwrite(sales_df, replace(target, partition_columns=("region",)))
    assert rows(catalog.read(spark, target)) == [(1, "a")]


def test_writer_options_control_compression_and_records_per_file(spark, table):
    target = table("numbers", compression="gzip", maxRecordsPerFile="4")
    tables.overwrite(spark.range(10, numPartitions=1), target)
    assert rows(summarize_data_files(spark, target, row_limit=4)) == [
        (10, "gzip", 0, 3, 4)
    ]
    assert summarize_data_files(spark, target, row_limit=3).first().oversized_files == 2


def test_backfill_leaves_other_partitions_untouched(spark, table):
    target = table("sales", "store")
    tables.overwrite(
        create_df(spark, [(1, "a"), (2, "b"), (3, None)], SALES_SCHEMA), target
    )
    untouched_files = list_parquet_files(target.path) - list_parquet_files(
        f"{target.path}/store=b"
    )
    for _ in range(2):
        tables.replace_partitions(
            create_df(spark, [(4, "b"), (5, "c")], SALES_SCHEMA), target
        )
        assert rows(catalog.read(spark, target)) == [
            (1, "a"),
            (3, None),
            (4, "b"),
            (5, "c"),
        ]
    assert untouched_files < list_parquet_files(target.path)


def test_append_is_idempotent_and_preserves_existing_files(spark, table):
    target = table("sales")
    sales_df = create_df(spark, [(1, "a"), (1, "a")], SALES_SCHEMA)
    tables.append(sales_df, target, "monday")
    files_before = list_parquet_files(target.path)
    tables.append(sales_df, target, "monday")
    tables.append(
        create_df(spark, [(2, True)], "id int, gift boolean"), target, "tuesday"
    )
    expected = sort_nulls_first([(1, "a", None), (1, "a", None), (2, None, True)])
    assert rows(catalog.read(spark, target), "id", "store", "gift") == expected
    assert files_before < list_parquet_files(target.path)
    assert len(pq.read_table(target.path)) == 3


def test_interrupted_append_completes_on_retry(spark, table, stop_at):
    target = table("sales")
    sales_df = create_df(spark, [(1, "a")], SALES_SCHEMA)
    with stop_at(markers, "mark"):
        tables.append(sales_df, target, "monday")
    assert markers.list_completed(spark, target.path) == []
    tables.append(sales_df, target, "monday")
    assert rows(catalog.read(spark, target)) == [(1, "a", "monday")]


def test_append_rejects_type_changes_invalid_batch_ids_and_incompatible_targets(
    spark, table
):
    appended = table("appended")
    overwritten = table("replaced")
    external = table("foreign")
    sales_df = create_df(spark, [(1, "a")], SALES_SCHEMA)
    tables.append(sales_df, appended, "monday")
    tables.overwrite(sales_df, overwritten)
    sales_df.write.parquet(external.path)
    with pytest.raises(DataError, match="change their type"):
        tables.append(create_df(spark, [("x",)], "id string"), appended, "tuesday")
    for target, batch_id in [
        (appended, "../up"),
        (overwritten, "monday"),
        (external, "monday"),
    ]:
        with pytest.raises(ConfigError):
            tables.append(sales_df, target, batch_id)
