"""Tests for applying a full CDC feed and generating change reports."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from layerflow import ChangeSettings, ConfigError, Rule
from layerflow.operators import change_reports, changes
from layerflow.operators.apply_changes import apply_changes
from layerflow.operators.extracts import diff_snapshots
from tests.change_feed import CHANGE_SCHEMA, generate_random_feed, replay_feed, settings
from tests.support import create_df, sort_nulls_first, rows, get_shuffle_row_counts

CHANGE_FEED = generate_random_feed(seed=1)


@pytest.fixture
def feed(spark):
    return create_df(spark, CHANGE_FEED, CHANGE_SCHEMA)


@pytest.mark.parametrize("mode", changes.MODES)
def test_apply_changes_matches_sequential_replay(feed, mode):
    assert rows(apply_changes(feed, settings(mode))) == replay_feed(CHANGE_FEED, mode)


@pytest.mark.parametrize("mode", changes.MODES)
def test_deduplicates_changes_with_single_sequence_column(spark, mode):
    tie_free_feed = [
        change._replace(at=change.at + timedelta(seconds=change.no))
        for change in CHANGE_FEED
    ]
    result_df = apply_changes(
        create_df(spark, tie_free_feed * 2, CHANGE_SCHEMA),
        settings(mode, sequence_by=["at"]),
    )
    assert rows(result_df) == replay_feed(tie_free_feed, mode)


@pytest.mark.parametrize("mode", changes.MODES)
def test_preserves_non_orderable_columns(feed, mode):
    result_df = apply_changes(
        feed.withColumn("a.map", F.expr("map('no', no)")), settings(mode)
    )
    assert all(row["a.map"] == {"no": row.no} for row in result_df.collect())


@pytest.mark.parametrize("mode", ["latest", "partial"])
def test_hot_key_shuffles_one_row_per_task(spark, mode):
    sequence_df = spark.range(1, 10_000, numPartitions=4).toDF("no")
    feed_df = sequence_df.selectExpr(
        "string(sign(no)) AS id", "no AS at", "no", "'PUT' AS operation"
    )
    assert get_shuffle_row_counts(apply_changes(feed_df, settings(mode))) == [4]


@pytest.mark.parametrize(
    "text",
    [
        '{"sequence_by": ["at"]}',
        '{"keys": "id", "sequence_by": ["at"]}',
        '{"keys": ["id"], "sequence_by": []}',
        '{"keys": ["id"], "sequence_by": ["id"]}',
        '{"keys": ["id"], "sequence_by": ["at"], "mode": "newest"}',
        '{"keys": ["id"], "sequence_by": ["at"], "shards": 0}',
        '{"keys": ["id"], "sequence_by": ["at"], "delete_wen": "true"}',
        '{"keys": ["id"], "sequence_by": ["at"], "parse_times": {"at": {"from": "text"}}}',
        "[]",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ConfigError):
        ChangeSettings.from_json(text)


def test_rejects_settings_referencing_missing_columns(feed):
    with pytest.raises(ConfigError, match="version"):
        changes.get_valid_changes(feed, ChangeSettings(["id"], ["version"]))


def test_invalid_changes_are_rejected_with_all_reasons(spark):
    parse_times = {"at": {"from": "written", "format": "dd.MM.yyyy"}}
    cdc_settings = ChangeSettings(
        ["id"], ["at"], accept_when="operation = 'PUT'", parse_times=parse_times
    )
    reasons_by_row = {
        (None, None, None): "null_key,null_sequence,bad_operation",
        ("a", "31.02.2024", "PUT"): "bad_sequence",
        ("b", "01.02.2024", "put"): "bad_operation",
    }
    valid_row = ("c", "01.02.2024", "PUT")
    feed_df = create_df(
        spark,
        [*reasons_by_row, valid_row],
        "id string, written string, operation string",
    )
    assert rows(changes.get_rejected_changes(feed_df, cdc_settings).drop("at")) == [
        (*k, v) for k, v in reasons_by_row.items()
    ]
    assert rows(changes.get_valid_changes(feed_df, cdc_settings).drop("at")) == [
        valid_row
    ]


def test_sequence_conflicts_count_distinct_changes(feed):
    changes_by_key_and_time = defaultdict(set)
    for change in CHANGE_FEED:
        changes_by_key_and_time[change.id, change.at].add(change)
    expected = [
        (*group_key, len(group), len({c.name for c in group}), max(c.no for c in group))
        for group_key, group in changes_by_key_and_time.items()
        if len(group) > 1
    ]
    conflicts_df = change_reports.find_sequence_conflicts(
        feed, ["id"], "at", "no", ["name"]
    )
    assert rows(conflicts_df) == sort_nulls_first(expected)


def test_daily_summary_matches_incremental_daily_merges(feed):
    expected = []
    for day in sorted({change.day for change in CHANGE_FEED}):
        history, batch = [c for c in CHANGE_FEED if c.day < day], {
            c for c in CHANGE_FEED if c.day == day
        }
        before = {row.id: row for row in replay_feed(history)}
        after = {row.id: row for row in replay_feed([*history, *batch])}
        stale = sum(
            any(prior.id == c.id and prior[1:3] > c[1:3] for prior in history)
            for c in batch
        )
        updated = sum(before[key] != after[key] for key in before.keys() & after.keys())
        inserted = len(after.keys() - before.keys())
        deleted = len(before.keys() - after.keys())
        expected.append(
            (day, len(batch), stale, inserted, updated, deleted, len(after))
        )
    assert (
        rows(change_reports.summarize_daily_changes(feed, settings(), "day"))
        == expected
    )


def test_every_row_has_exactly_one_outcome(feed):
    rules = [
        Rule("named", "drop", "name IS NOT NULL"),
        Rule("filled", "quarantine", "name != ''"),
    ]
    valid_changes = [change for change in CHANGE_FEED if change.name]
    latest_by_id = {c.id: c for c in sorted(valid_changes, key=lambda c: (c.at, c.no))}
    expected, seen = Counter(), set()
    for change in CHANGE_FEED:
        outcomes = {
            "dropped": change.name is None,
            "quarantined": change.name == "",
            "repeat": change in seen,
            "superseded": latest_by_id.get(change.id) != change,
            "deleted": change.operation == "DELETE",
            "current": True,
        }
        expected[
            change.day, next(name for name, applies in outcomes.items() if applies)
        ] += 1
        seen.add(change)
    outcomes_df = change_reports.count_row_outcomes(feed, rules, settings(), "day")
    assert rows(outcomes_df) == sort_nulls_first(
        (*key, count) for key, count in expected.items()
    )


def test_derives_changes_from_consecutive_snapshots(spark):
    first, second, third = (date(2024, month, 1) for month in (1, 2, 3))
    snapshots = [
        *[(first, 1, None), (second, 1, None), (third, 1, "")],
        *[(first, 2, "leaves"), (third, 2, "returns")],
        *[(second, 3, "earlier row"), (second, 3, "later row")],
    ]
    records = [(*row, row_no) for row_no, row in enumerate(snapshots)]
    snapshots_df = create_df(spark, records, "day date, id int, name string, row int")
    assert rows(diff_snapshots(snapshots_df, "day", ["id"], ["name"], ["row"])) == [
        (first, 1, "INSERT", None),
        (first, 2, "INSERT", "leaves"),
        (second, 2, "DELETE", "leaves"),
        (second, 3, "INSERT", "later row"),
        (third, 1, "UPDATE", ""),
        (third, 2, "INSERT", "returns"),
        (third, 3, "DELETE", "later row"),
    ]
