"""Tests for registering, relocating and dropping external tables."""

from dataclasses import replace

import pytest

from layerflow import ConfigError
from layerflow.sinks import catalog, tables
from tests.support import list_parquet_files, create_df, rows


def test_only_reset_changes_registered_table_location(spark, table, tmp_path):
    old_target = table("numbers")
    new_target = replace(old_target, path=str(tmp_path / "it's new"))
    spark.range(1).write.parquet(old_target.path)
    spark.range(2).selectExpr("id", "'x' AS Location").write.parquet(new_target.path)
    catalog.register(spark, old_target)
    catalog.register(spark, new_target)
    assert rows(catalog.read(spark, old_target)) == [(0,)]

    catalog.reset(spark, new_target)
    columns = {"id": "bigint", "Location": "string"}
    expected = catalog.TableDescription(
        f"file:{new_target.path}", "EXTERNAL", "parquet", columns
    )
    assert catalog.describe(spark, old_target) == expected
    assert catalog.read(spark, old_target).count() == 2


def test_register_discovers_externally_written_partitions(spark, table):
    target = table("numbers")
    spark.range(4).selectExpr("id", "id > 1 AS big").write.partitionBy("big").parquet(
        target.path
    )
    catalog.register(spark, target)
    assert catalog.read(spark, target).count() == 4


def test_database_is_dropped_only_when_empty_and_can_be_recreated(spark, table):
    target = table("sales", "store")
    tables.overwrite(create_df(spark, [(1, "007")], "id int, store string"), target)
    files = list_parquet_files(target.path)
    with pytest.raises(ConfigError, match="still has tables"):
        catalog.drop_database(spark, target.database)
    for _ in range(2):
        catalog.deregister(spark, target)
        catalog.drop_database(spark, target.database)
    assert not spark.catalog.databaseExists(target.database)

    catalog.register(spark, target)
    assert rows(catalog.read(spark, target)) == [(1, "007")]
    assert list_parquet_files(target.path) == files


def test_reset_rejects_managed_table_and_preserves_its_data(spark, table):
    target = table("numbers")
    catalog.create_database(spark, target.database)
    spark.range(3).write.saveAsTable(target.identifier)
    with pytest.raises(ConfigError, match="not an external table"):
        catalog.reset(spark, target)
    assert catalog.read(spark, target).count() == 3


def test_preview_returns_first_rows_in_sort_order(spark, table):
    target = table("numbers")
    tables.overwrite(spark.range(50, 0, -1), target)
    assert [row.id for row in catalog.preview(spark, target, ["id"]).collect()] == [
        *range(1, 21)
    ]
