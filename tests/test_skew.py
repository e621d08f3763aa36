"""Tests for skew handling in scans, joins and ordered operations."""

import re
from datetime import date, datetime, timedelta
from itertools import zip_longest

import pytest

from layerflow.operators.skew import (
    BROADCAST_LIMIT,
    PARSE_TASKS,
    join_lookup,
    join_many_to_many,
    repartition_for_parsing,
    with_next_value,
)
from tests.support import get_executed_plan, create_df, rows, get_task_row_counts


@pytest.fixture
def joined(spark):
    def build_join():
        skewed_df = spark.range(4_000, numPartitions=32).selectExpr(
            "if(id < 2, id, NULL) AS key"
        )
        lookup_df = create_df(
            spark, [(None, "hot"), (1, "rare"), (9, "unused")], "key long, label string"
        )
        return join_lookup(skewed_df, lookup_df, ["key"])

    return build_join


def test_small_lookup_is_broadcast(joined):
    assert "hashpartitioning" not in get_executed_plan(joined())
    assert rows(joined().groupBy("label").count()) == [("hot", 3_998), ("rare", 1)]


def test_large_lookup_join_distributes_duplicate_rows_across_tasks(joined, setting):
    setting(BROADCAST_LIMIT, 10)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 32)
    plan = get_executed_plan(joined())
    assert re.search("SortMergeJoin.*Inner", plan) and not re.search(
        "Broadcast.*Inner", plan
    )
    assert rows(joined().groupBy("label").count()) == [("hot", 3_998), ("rare", 1)]
    assert max(get_task_row_counts(joined())) < 1_000


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("long", [n * 30_000 for n in range(-5, 6)]),
        ("double", [n * 30_000.5 for n in range(-5, 6)]),
        ("date", [date(2020, 1, 1) + timedelta(days=150 * n) for n in range(9)]),
        (
            "timestamp_ntz",
            [datetime(2024, 1, 1, 22) + timedelta(minutes=25 * n) for n in range(9)],
        ),
    ],
)
def test_next_value_is_found_across_range_buckets(spark, sql_type, values):
    df = create_df(
        spark, [(k, v) for k in "ab" for v in values], f"key string, value {sql_type}"
    )
    expected = [
        (key, *pair) for key in "ab" for pair in zip_longest(values, values[1:])
    ]
    assert rows(with_next_value(df, ["key"], "value", "next")) == expected


def test_many_to_many_join_distributes_hot_key_across_tasks(spark, setting):
    setting("spark.sql.shuffle.partitions", 16)
    left_df = spark.range(300).selectExpr("greatest(id, 289) AS key", "id AS left")
    right_df = spark.range(200, 300).selectExpr(
        "greatest(id, 289) AS key", "id AS right"
    )
    row_counts = get_task_row_counts(join_many_to_many(left_df, right_df, "key"))
    assert sum(row_counts) == 290 * 90 + 10 and max(row_counts) < sum(row_counts) / 3


def test_repartitions_for_parsing_only_when_configured(spark, setting):
    df = spark.range(100, numPartitions=1)
    assert repartition_for_parsing(df) is df
    setting(PARSE_TASKS, 4)
    assert get_task_row_counts(repartition_for_parsing(df)) == [25] * 4
