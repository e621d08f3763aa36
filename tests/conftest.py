"""Shared fixtures: a session-scoped SparkSession and isolated tables for each test."""

import uuid
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from layerflow import Table, build_session, storage
from layerflow.sinks import tables
from tests.support import get_executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(tmp_path):
    """Return a factory for target tables in a per-test directory and database."""
    database = f"test_{uuid.uuid4().hex[:12]}"

    def make_table(name: str, *partition_columns: str, **options: str) -> Table:
        return Table(database, name, str(tmp_path / name), partition_columns, options)

    return make_table


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values until the test ends."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def merge_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that a merge checkpoints or writes."""
    plans = []

    def capture_plan(write_fn):
        def wrapper(df, *args):
            plans.append(get_executed_plan(df))
            return write_fn(df, *args)

        return wrapper

    monkeypatch.setattr(storage, "checkpointed", capture_plan(storage.checkpointed))
    monkeypatch.setattr(tables, "write_folder", capture_plan(tables.write_folder))
    return plans


@pytest.fixture
def stop_at():
    """Return a context manager that simulates a job crash when the given function is called."""

    @contextmanager
    def inject_failure(target: object, function_name: str):
        with (
            patch.object(
                target, function_name, side_effect=OSError("stopped by the test")
            ),
            pytest.raises(Exception, match="stopped by the test"),
        ):
            yield

    return inject_failure
