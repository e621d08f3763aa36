"""Tests for incremental ingestion flows. The malformed input is synthetic."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from layerflow import ChangeSettings, FlowSpec, Rule, Source, run_flow, start_flow
from layerflow.operators.skew import BROADCAST_LIMIT
from layerflow.plans import loading
from layerflow.sinks import catalog, markers
from layerflow.sources.messages import MESSAGE_SCHEMA
from layerflow.streaming.redelivery import deliver_once, record_offsets
from layerflow.streaming.routing import TopicRoutes, start_routing
from tests.change_feed import CHANGE_SCHEMA, generate_random_feed, replay_feed, settings
from tests.support import list_parquet_files, create_df, land, rows

ID_SCHEMA = StructType().add("id", "long")


@pytest.fixture
def landing(tmp_path):
    land(tmp_path / "landing", {})
    return tmp_path / "landing"


def new_files(folder, file_format, schema=None, **options):
    prefixed = {f"cloudFiles.{name}": value for name, value in options.items()}
    return Source(
        "cloudFiles", str(folder), prefixed | {"cloudFiles.format": file_format}, schema
    )


def create_micro_batch(spark, messages):
    records = [
        (topic, 0, offset, None, None, value) for topic, offset, value in messages
    ]
    return create_df(spark, records, MESSAGE_SCHEMA).coalesce(1)


def publish(spark, folder, messages):
    create_micro_batch(spark, messages).write.mode("append").parquet(str(folder))


def test_each_file_is_loaded_into_both_layers_exactly_once(spark, table, landing):
    raw = FlowSpec(new_files(landing, "json", ID_SCHEMA), table("raw"))
    intg = raw.onward(table("intg"))

    def ingest_files(files):
        land(landing, files)
        run_flow(spark, raw)
        run_flow(spark, intg)
        return list_parquet_files(intg.target.path)

    ingest_files({})
    assert rows(catalog.read(spark, intg.target)) == []
    first_run_files = ingest_files({"a.json": '{"id": 1}\n{"id": 1}\n'})
    second_run_files = ingest_files({"b.json": '{"id": 2}\n \n{"id"'})
    assert first_run_files < second_run_files == ingest_files({})
    loaded_rows = rows(catalog.read(spark, intg.target), "id", "_corrupt_record")
    assert loaded_rows == [(None, '{"id"'), (1, None), (1, None), (2, None)]


def test_files_are_ingested_regardless_of_modification_time(spark, table, landing):
    spec = FlowSpec(new_files(landing, "json", ID_SCHEMA), table("raw"))
    land(landing, {"a.json": '{"id": 1}'})
    run_flow(spark, spec)
    land(landing, {"b.json": '{"id": 2}'})
    os.utime(landing / "b.json", (1e9, 1e9))
    run_flow(spark, spec)
    assert rows(catalog.read(spark, spec.target), "id") == [(1,), (2,)]


@pytest.mark.parametrize("step", [(loading, "add"), (markers, "mark")])
def test_failed_batch_is_retried_without_data_loss_or_duplicates(
    spark, table, landing, stop_at, step
):
    spec = FlowSpec(new_files(landing, "messages", ID_SCHEMA), table("raw"))
    publish(spark, landing, [("a", 1, '{"id": 1}')])
    with stop_at(*step):
        run_flow(spark, spec)
    publish(spark, landing, [("a", 1, '{"id": 1}'), ("a", 2, '{"id": 2}')])
    run_flow(spark, spec)
    assert rows(catalog.read(spark, spec.target), "id") == [(1,), (2,)]


def test_failed_batch_is_recovered_after_checkpoint_loss(
    spark, table, landing, stop_at
):
    spec = FlowSpec(new_files(landing, "messages"), table("raw"))
    publish(spark, landing, [("a", 0, "loaded")])
    run_flow(spark, spec)
    publish(spark, landing, [("a", offset, "failed") for offset in range(1, 5)])
    with stop_at(markers, "mark"):
        run_flow(spark, spec)
    checkpoint = Path(spec.target.state_path, "checkpoint")
    checkpoint.rename(checkpoint.with_name("lost"))
    run_flow(spark, spec)
    for loaded_df in (
        catalog.read(spark, spec.target),
        spark.read.parquet(spec.target.path),
    ):
        assert rows(loaded_df, "offset_no") == [(n,) for n in range(5)]


def test_partially_committed_batch_is_replayed_only_for_failed_target(spark, table):
    committed = table("done")
    failed = table("failed")
    batch_df = create_micro_batch(spark, [("a", 1, "")])
    row_counts = {}

    def record_counts(messages_df, targets):
        row_counts.update({target.name: messages_df.count() for target in targets})

    record_offsets(batch_df, f"{committed.state_path}/offsets", "first")
    markers.mark(spark, committed.path, ["first"])
    deliver_once(
        batch_df, "second", committed.state_path, [committed, failed], record_counts
    )
    assert row_counts == {"done": 0, "failed": 1}


def test_offset_ledger_read_is_pruned_to_batch_offset_blocks(spark, tmp_path):
    earlier_messages = [(topic, n * 10**6, None) for topic in "ab" for n in range(5)]
    record_offsets(
        create_micro_batch(spark, earlier_messages), str(tmp_path), "earlier"
    )
    later_df = create_micro_batch(spark, [("a", 1, None), ("a", 4 * 10**6 + 1, None)])
    blocks_df, _ = record_offsets(later_df, str(tmp_path), "later")
    assert len(blocks_df.inputFiles()) == 4 and len(list_parquet_files(tmp_path)) == 12


def test_inferred_types_persist_and_schema_mismatches_are_rescued(
    spark, table, landing
):
    source = new_files(
        landing, "csv", inferColumnTypes="true", rescuedDataColumn="rescued"
    )
    raw = FlowSpec(source, table("raw"))
    intg = raw.onward(table("intg"))
    for files in (
        {},
        {"a.csv": "id,visits\n1,5\n"},
        {"b.csv": "VISITS,id,fax\n2.5,2,77\n"},
    ):
        land(landing, files)
        run_flow(spark, raw)
        run_flow(spark, intg)
    valid_row, rescued_row = rows(
        catalog.read(spark, intg.target), "id", "visits", "rescued"
    )
    assert valid_row == (1, 5, None)
    assert (*rescued_row[:2], json.loads(rescued_row[2])) == (
        2,
        None,
        {"visits": "2.5", "fax": "77"},
    )


def test_inferred_schema_rescues_type_mismatches_by_default(spark, table, landing):
    spec = FlowSpec(new_files(landing, "json"), table("raw"))
    for files in ({"a": '{"total": 5}'}, {"b": '{"total": 5.50}'}):
        land(landing, files)
        run_flow(spark, spec)
    loaded_rows = rows(catalog.read(spark, spec.target), "total", "_rescued_data")
    assert loaded_rows == [(None, '{"total":5.50}'), (5, None)]


def test_large_micro_batch_partition_is_written_by_multiple_tasks(
    spark, setting, table, landing
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 2**16)
    sales_df = spark.range(100_000, numPartitions=8).selectExpr("id", "'hot' AS store")
    sales_df.write.mode("append").parquet(str(landing))
    spec = FlowSpec(new_files(landing, "parquet"), table("raw", "store"))
    run_flow(spark, spec)
    assert len(list_parquet_files(spec.target.path)) > 1


@pytest.mark.parametrize(
    ("file_format", "old", "new"),
    [
        ("csv", "id\na", "name,id\nbo,b"),
        ("json", '{"id": "a"}', '{"id": "b", "name": "bo"}'),
    ],
)
def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, table, landing, file_format, old, new
):
    source = new_files(landing, file_format, schemaEvolutionMode="addNewColumns")
    spec = FlowSpec(source, table("raw"))
    land(landing, {"old": old})
    run_flow(spark, spec)
    files_before = list_parquet_files(spec.target.path)
    land(landing, {"new": new})
    run_flow(spark, spec)
    assert rows(catalog.read(spark, spec.target), "id", "name") == [
        ("a", None),
        ("b", "bo"),
    ]
    assert files_before < list_parquet_files(spec.target.path)


def test_headerless_csv_loads_all_records(spark, table, landing):
    spec = FlowSpec(new_files(landing, "csv", header="false"), table("raw"))
    land(landing, {"a.csv": "1,ann\n2,bo,x\n"})
    run_flow(spark, spec)
    loaded_rows = rows(catalog.read(spark, spec.target), "_c0", "_c1", "_c2")
    assert loaded_rows == [("1", "ann", None), ("2", "bo", "x")]


def test_running_stream_applies_cdc_changes_incrementally(spark, table, landing):
    feed = generate_random_feed(seed=4)
    create_df(spark, feed[:150], CHANGE_SCHEMA).write.mode("append").parquet(
        str(landing)
    )
    spec = FlowSpec(new_files(landing, "parquet"), table("contacts"), settings())
    query = start_flow(spark, spec, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(catalog.read(spark, spec.target)) == replay_feed(feed[:150])
        create_df(spark, feed[150:], CHANGE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(str(landing))
        query.processAllAvailable()
        assert rows(catalog.read(spark, spec.target)) == replay_feed(feed)
    finally:
        query.stop()


def test_large_cdc_batch_is_merged_without_broadcast_joins(
    spark, table, landing, setting, merge_plans
):
    schema = "id int, version int, gone boolean"
    ids = range(100, 200)
    cdc_settings = ChangeSettings(["id"], ["version"], delete_when="gone", shards=2)
    source = new_files(landing, "parquet", StructType.fromDDL(schema))
    spec = FlowSpec(source, table("things"), cdc_settings)
    setting(BROADCAST_LIMIT, len(ids) * len('{"id":100}'))
    initial_batch = [(n, 2, n < 110) for n in ids]
    batch_with_late_rows = [(n, 1 if n < 150 else 3, False) for n in ids]
    for batch in (initial_batch, batch_with_late_rows):
        create_df(spark, batch, schema).write.mode("append").parquet(str(landing))
        run_flow(spark, spec)
    assert sum("SortMergeJoin" in plan for plan in merge_plans) == 3
    assert not any("Broadcast" in plan for plan in merge_plans)
    current_rows = rows(catalog.read(spark, spec.target), "id", "version")
    assert current_rows == [(n, 2 if n < 150 else 3) for n in range(110, 200)]


def test_redelivered_messages_are_deduplicated_in_target_and_quarantine(
    spark, table, landing
):
    spec = FlowSpec(
        replace(new_files(landing, "messages", ID_SCHEMA), details={"subscribe": "a"}),
        table("raw"),
        rules=(Rule("decoded", "quarantine", "payload_state = 'decoded'"),),
        quarantine=table("dead"),
    )
    initial_batch = [
        ("a", 0, '{"id": 1}'),
        ("a", 63, None),
        ("a", 64, "oops"),
        ("other", 1, "{}"),
    ]
    for messages in (initial_batch * 2, [*initial_batch, ("a", 1, '{"id": 1}')]):
        publish(spark, landing, messages)
        run_flow(spark, spec)
    assert rows(catalog.read(spark, spec.target), "offset_no", "id") == [(0, 1), (1, 1)]
    quarantined_rows = rows(
        catalog.read(spark, spec.quarantine), "payload_state", "_corrupt_record"
    )
    assert quarantined_rows == [("corrupt", "oops"), ("tombstone", None)]


def test_every_message_is_routed_to_exactly_one_table(spark, table, landing, tmp_path):
    target, fallback = table("known"), table("rest")
    routes = TopicRoutes({"a": target, "b": target}, fallback)
    source = new_files(landing, "messages")
    for messages in ([("a", 1, "x"), ("A", 1, None)], [("a", 1, "x"), ("b", 1, "y")]):
        publish(spark, landing, messages)
        start_routing(
            spark, source, routes, str(tmp_path / "router")
        ).awaitTermination()
        assert rows(catalog.read(spark, fallback), "topic") == [("A",)]
        assert ("a",) in rows(catalog.read(spark, target), "topic")
    assert rows(catalog.read(spark, target), "topic") == [("a",), ("b",)]
