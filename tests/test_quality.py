"""Tests for data quality rules, quarantine and all-or-nothing validation."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from layerflow import ConfigError, DataError, FlowSpec, Rule, Source, replay, run_flow
from layerflow.operators import keys, quality
from layerflow.operators.changes import ChangeSettings
from layerflow.operators.gate import load_valid_groups
from layerflow.operators.skew import BROADCAST_LIMIT
from layerflow.sinks import catalog
from tests.support import list_parquet_files, get_executed_plan, create_df, rows

ORDERS = [
    (1, 5, "a"),
    (2, 500, "a"),
    (3, -1, "a"),
    (4, None, None),
    (None, -1, "a"),
    (3, -1, "a"),
]
RULES = (
    Rule("has_id", "drop", "id IS NOT NULL"),
    Rule("has_store", "quarantine", "store != ''"),
    Rule("positive", "quarantine", "total > 0"),
    Rule("small", "warn", "total < 100"),
)


@pytest.fixture
def spec(spark, table, tmp_path):
    source = Source("parquet", str(tmp_path / "landing"))
    create_df(spark, ORDERS, "id int, total int, store string").coalesce(
        1
    ).write.parquet(source.path)
    return FlowSpec(
        source, table("orders"), rules=RULES, quarantine=table("held", "store")
    )


def test_rules_route_rows_and_treat_null_result_as_failure(spark, spec):
    run_flow(spark, spec)
    assert rows(catalog.read(spark, spec.target), "id", "warnings") == [
        (1, ""),
        (2, "small"),
    ]
    assert rows(catalog.read(spark, spec.quarantine), "id", "failed_rules") == [
        (3, "positive"),
        (3, "positive"),
        (4, "has_store,positive"),
    ]


def test_blocking_rules_use_predicate_pushdown(spark, spec):
    plan = get_executed_plan(
        quality.get_accepted_rows(spark.read.parquet(spec.source.path), RULES[2:])
    )
    assert "GreaterThan(total,0)" in plan and "Exchange" not in plan


def test_rule_metrics_count_all_rows(spark, spec):
    orders_df = spark.read.parquet(spec.source.path)
    counts = rows(
        quality.compute_rule_metrics(orders_df, RULES),
        "rule_name",
        "passed_count",
        "failed_count",
    )
    assert counts == [
        ("has_id", 5, 1),
        ("has_store", 5, 1),
        ("positive", 2, 4),
        ("small", 4, 2),
    ]
    assert rows(quality.compute_rule_metrics(orders_df, [])) == []


@pytest.mark.parametrize(
    ("guard", "message"),
    [
        ({"rules": (Rule("positive", "fail", "total > 0"),)}, r"positive \(4 rows\)"),
        ({"rules": (), "unique_by": ("id", "store")}, "not unique"),
    ],
)
def test_rejected_load_leaves_target_unchanged(spark, spec, guard, message):
    run_flow(spark, replace(spec, unique_by=("id",)))
    files_before = list_parquet_files(spec.target.path)
    with pytest.raises(DataError, match=message):
        run_flow(spark, replace(spec, **guard))
    assert list_parquet_files(spec.target.path) == files_before


def test_rules_round_trip_through_json_file(spark, tmp_path):
    quality.save_rules(spark, str(tmp_path / "rules.json"), reversed(RULES))
    assert quality.load_rules(spark, str(tmp_path / "rules.json")) == RULES


def test_rejects_unknown_action_and_missing_quarantine_table(table):
    source = Source("parquet", "landing")
    target = table("orders")
    with pytest.raises(ConfigError, match="unknown action"):
        FlowSpec(source, target, rules=(Rule("positive", "ignore", "total > 0"),))
    with pytest.raises(ConfigError, match="no such table"):
        FlowSpec(source, target, rules=RULES)


@pytest.mark.parametrize("interrupted", [False, True])
def test_replay_releases_quarantined_rows_exactly_once(
    spark, spec, stop_at, interrupted
):
    run_flow(spark, spec, overwrite=False)
    relaxed_spec = replace(spec, rules=RULES[:2])
    if interrupted:
        with stop_at(catalog, "reset"):
            replay(spark, relaxed_spec)
    replay(spark, relaxed_spec)
    files_before = [list_parquet_files(table.path) for table in spec.outputs]
    rerun_df = replay(spark, relaxed_spec)

    assert rows(rerun_df, "id", "outcome") == [(4, "held")]
    assert [list_parquet_files(table.path) for table in spec.outputs] == files_before
    assert rows(catalog.read(spark, spec.target), "id") == [(1,), (2,), (3,), (3,)]
    assert rows(catalog.read(spark, spec.quarantine), "id", "failed_rules") == [
        (4, "has_store")
    ]


def test_replay_applies_new_warn_and_fail_rules_when_merging(spark, spec):
    spec = replace(spec, changes=ChangeSettings(["id"], ["total"]))
    for batch_id in ("first", "second"):
        run_flow(spark, spec, overwrite=False, delivery=batch_id)
    with pytest.raises(DataError, match="positive"):
        replay(spark, replace(spec, rules=(Rule("positive", "fail", "total > 0"),)))
    assert catalog.read(spark, spec.quarantine).count() == 6

    replay(spark, replace(spec, rules=(Rule("positive", "warn", "total > 0"),)))
    merged_rows = rows(catalog.read(spark, spec.target), "id", "warnings")
    assert merged_rows == [(1, ""), (2, "small"), (3, "positive")]
    quarantined_rows = rows(catalog.read(spark, spec.quarantine), "id", "failed_rules")
    assert (
        quarantined_rows == [(4, "null_sequence")] * 2
        and len(list_parquet_files(spec.quarantine.path)) == 1
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_one_invalid_row_rejects_entire_group(spark, table, setting, broadcast_limit):
    setting(BROADCAST_LIMIT, broadcast_limit)
    orders_df = create_df(
        spark, [("a", 1), ("a", -2), ("b", 3), (None, 4)], "file string, total int"
    )
    target = table("orders")
    validation_df = load_valid_groups(orders_df, ["file"], F.col("total") < 0, target)
    assert rows(validation_df) == [
        (None, 1, 0, True, 1),
        ("a", 2, 1, False, 0),
        ("b", 1, 0, True, 1),
    ]
    assert rows(catalog.read(spark, target)) == [(None, 4), ("b", 3)]


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    people = [(1, "a", 1), (1, "a", 2), (None, None, 3), (None, "", 4), (2, "b", 5)]
    people_df = create_df(spark, people, "id int, name string, row int")
    assert rows(keys.find_key_conflicts(people_df, ["id"], ["name"], "row")) == [
        (None, 2, 2, 3, 4),
        (1, 2, 1, 1, 2),
    ]
