"""Tests for session configuration, task sizing, concurrent actions and scratch tables."""

import time
from unittest.mock import MagicMock

import pytest

from layerflow import ConfigError, build_session, storage
from layerflow.session import (
    clone_session,
    run_concurrently,
    estimate_task_count,
    tune_session,
)
from tests.support import rows


def test_cloned_session_applies_overrides_and_inherits_other_settings(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    setting("fs.example.region", "north")
    # Calling build_session again adds even application-level settings to the active session.
    build_session(settings={"spark.task.maxFailures": "7"})
    cloned_session = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    config_keys = (
        "spark.sql.caseSensitive",
        "spark.sql.session.timeZone",
        "fs.example.region",
    )
    assert [cloned_session.conf.get(key) for key in config_keys] == [
        "true",
        "Asia/Tokyo",
        "north",
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_tune_session_preserves_explicit_settings(spark, setting):
    setting("spark.sql.codegen.hugeMethodLimit", 12_345)
    tune_session(spark)
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"


def test_task_count_scales_with_data_size_up_to_shuffle_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", 20_000)
    assert [
        estimate_task_count(spark, size) for size in (0, 2**30, 100 * 2**40)
    ] == [8, 512, 20_000]


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(3)]) == [
        0,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_pending_actions_are_skipped_after_failure(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: time.sleep(1), lambda: 1 / 0, lambda: started.append(1)], 2
        )
    assert not started


def test_journal_returns_latest_record(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for number in range(1, 10):
        journal.add({"number": number})
        assert (journal.last_number(), journal.latest()) == (number, {"number": number})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(2), "numbers")
    assert rows(materialized_df) == [(0,), (1,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        storage.scratch_folder(mock_spark, "numbers")
