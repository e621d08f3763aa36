"""Tests for running individual flows and propagating batches between layers."""

import os
from dataclasses import replace

import pytest

from layerflow import ChangeSettings, ConfigError, FlowSpec, Rule, Source, run_flow
from layerflow.sinks import catalog, markers, tables
from layerflow.sinks.layout import DELIVERY
from tests.support import list_parquet_files, create_df, land, rows

SALES_SCHEMA = "id int, version int, store string"
BATCHES = {
    "monday": [(1, 1, "007"), (2, 1, None)],
    "tuesday": [],
    "wednesday": [(1, 2, "008")],
    "thursday": [(3, 1, None)],
}


@pytest.fixture
def raw(table):
    return FlowSpec(Source("parquet", "unused"), table("raw", "store"))


def append_batches(spark, spec, *batch_ids):
    for batch_id in batch_ids:
        tables.append(
            create_df(spark, BATCHES[batch_id], SALES_SCHEMA), spec.target, batch_id
        )


@pytest.mark.parametrize("partition_columns", [(), ("store",)])
def test_pending_batches_are_propagated_exactly_once(
    spark, table, raw, stop_at, partition_columns
):
    intg_spec = raw.onward(
        table("intg", *partition_columns),
        rules=(Rule("has_store", "quarantine", "store IS NOT NULL"),),
        quarantine=table("held"),
        unique_by=("id",),
    )
    append_batches(spark, raw, "monday")
    run_flow(spark, intg_spec)
    files_before = list_parquet_files(intg_spec.target.path)
    append_batches(spark, raw, *BATCHES)
    with stop_at(markers, "mark"):
        run_flow(spark, intg_spec)
    run_flow(spark, intg_spec)

    actual = rows(catalog.read(spark, intg_spec.target), "id", "store", DELIVERY)
    assert actual == [(1, "007", "monday"), (1, "008", "wednesday")]
    assert rows(catalog.read(spark, intg_spec.quarantine), "id") == [(2,), (3,)]
    assert files_before < list_parquet_files(intg_spec.target.path)

    cdc_settings = ChangeSettings(["id"], ["version"])
    current_spec = intg_spec.onward(
        table("current"), changes=cdc_settings, unique_by=("id",)
    )
    run_flow(spark, current_spec)
    assert rows(catalog.read(spark, current_spec.target)) == [(1, 2, "008")]


def test_recreated_source_table_is_read_from_first_batch(spark, table, raw, tmp_path):
    for batch_id in ("wednesday", "thursday"):
        append_batches(spark, raw, batch_id)
        run_flow(spark, raw.onward(table("intg")))
        (tmp_path / "raw").rename(tmp_path / batch_id)
    assert rows(catalog.read(spark, table("intg")), "id") == [(1,), (3,)]


def test_empty_batch_produces_empty_table(spark, table, raw):
    append_batches(spark, raw, "tuesday")
    run_flow(spark, raw.onward(table("intg")))
    assert rows(catalog.read(spark, table("intg")), "id", "store") == []


def test_uncommitted_batch_is_not_propagated(spark, table, raw, stop_at):
    append_batches(spark, raw, "wednesday")
    with stop_at(markers, "mark"):
        append_batches(spark, raw, "thursday")
    run_flow(spark, raw.onward(table("intg")))
    assert rows(catalog.read(spark, table("intg")), "id") == [(1,)]


def test_internal_columns_of_sharded_table_are_not_propagated(spark, table, raw):
    append_batches(spark, raw, "wednesday")
    merge_spec = raw.onward(
        table("merged"), changes=ChangeSettings(["id"], ["version"], shards=2)
    )
    for spec in (merge_spec, merge_spec.onward(table("copy"))):
        run_flow(spark, spec, overwrite=False)
    assert rows(catalog.read(spark, table("copy"))) == [(1, 2, "008")]


@pytest.mark.parametrize("changes", [None, ChangeSettings(["_c0"], ["_c1"])])
def test_rejects_overwrite_of_incrementally_loaded_table(
    spark, table, tmp_path, changes
):
    spec = FlowSpec(
        Source("csv", land(tmp_path / "in", {"a.csv": "1,1"})), table("raw"), changes
    )
    run_flow(spark, spec, overwrite=False, delivery="first")
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(ConfigError, match="cannot be replaced"):
        run_flow(spark, replace(spec, quarantine=table("held")))
    assert list_parquet_files(tmp_path) == files_before


def test_ingests_only_files_with_new_names_or_contents(spark, table, tmp_path, stop_at):
    landing_dir = tmp_path / "in/day=1"
    special_char_name = "a [1]+%20*.csv"
    spec = FlowSpec(Source("csv", str(tmp_path / "in")), table("raw"))

    def ingest_files(files):
        land(landing_dir, files)
        run_flow(spark, spec, overwrite=False)
        return rows(catalog.read(spark, spec.target), "_c0", "day")

    assert ingest_files({special_char_name: "x"}) == [("x", 1)]
    os.utime(landing_dir / special_char_name, (1e9, 1e9))
    assert ingest_files({}) == [("x", 1)]
    with stop_at(markers, "mark"):
        ingest_files({"b.csv": "x"})
    assert ingest_files({special_char_name: "y"}) == [("x", 1), ("x", 1), ("y", 1)]


def test_rejects_target_path_overlapping_source(spark, table, tmp_path):
    source = Source("csv", land(tmp_path / "landing", {"a.csv": "1"}))
    with pytest.raises(ConfigError, match="overlap"):
        run_flow(
            spark, FlowSpec(source, replace(table("raw"), path=f"file:{tmp_path}/x/.."))
        )
    assert (tmp_path / "landing/a.csv").exists()
