"""Utilities for paths, small metadata files and scratch tables on any Hadoop file system."""

import json
import re
import tempfile
import time
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from layerflow.errors import ConfigError

_own_folders: set[str] = set()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and configuration, cached to avoid repeated JVM calls."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_filesystem(spark: SparkSession, *parts: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(*parts)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify(spark: SparkSession, path: str, root: str | None = None) -> str:
    """Return a full URI, resolving a relative ``path`` against ``root`` or the working directory.

    Writers and the catalog resolve relative paths differently, so both always get qualified paths.
    """
    fs, hadoop_path = (
        _resolve_filesystem(spark, root, path)
        if root
        else _resolve_filesystem(spark, path)
    )
    return fs.makeQualified(hadoop_path).toString()


def overlaps(first: str, second: str) -> bool:
    """Return whether two qualified paths are equal or one contains the other."""
    first = first.rstrip("/") + "/"
    second = second.rstrip("/") + "/"
    return first.startswith(second) or second.startswith(first)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def has_match(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_status(spark, pattern)) > 0


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, qualified paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def glob_regex(spark: SparkSession, level: str) -> re.Pattern:
    """Compile one path segment of a glob pattern to a regular expression."""
    java_pattern = getattr(
        spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobPattern"
    ).compile(level)
    return re.compile(java_pattern.pattern(), re.DOTALL)


def literally(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    return [path.rpartition("/")[2] for path in glob(spark, f"{folder}/*")]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory, creating parent directories. ``destination`` must not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, destination)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_filesystem(spark, path)[1], hadoop_path):
        raise OSError(f"could not move {path} to {destination}")


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.setTimes(hadoop_path, int(time.time() * 1000), -1)


def claim_folder(spark: SparkSession, folder: str) -> None:
    """Mark a directory as owned by this run before creating it, unless it already exists."""
    if not exists(spark, folder):
        _own_folders.add(qualify(spark, folder))


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a directory only if the current run created it, and return whether it was deleted."""
    parts = qualify(spark, folder).split("/")
    if not any(
        "/".join(parts[: depth + 1]) in _own_folders for depth in range(len(parts))
    ):
        return False
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    return fs.delete(hadoop_path, True)


def has_files(df: DataFrame) -> bool:
    """Return whether ``df`` has input files. Unlike ``inputFiles``, this keeps paths in the JVM."""
    return len(df._jdf.inputFiles()) > 0


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on the input files. Use it only as a sizing heuristic."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file such as a schema or a rule set."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        raise ConfigError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_settings(spark: SparkSession, path: str) -> dict:
    """Read a small file containing a single JSON object."""
    try:
        settings = json.loads(read_text(spark, path))
    except ValueError as error:
        raise ConfigError(f"{path} is not JSON: {error}") from error
    if not isinstance(settings, dict):
        raise ConfigError(f"{path} is not a JSON object")
    return settings


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


@dataclass(frozen=True)
class Journal:
    """A directory of sequentially numbered JSON records, where the latest is the current state.

    Records are added atomically, so adding one commits any data written before it.
    """

    spark: SparkSession
    folder: str

    def _record_path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"

    def last_number(self) -> int:
        """Return the record count. Numbers are contiguous, so a binary search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._record_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def record(self, number: int) -> dict:
        return json.loads(read_text(self.spark, self._record_path(number)))

    def latest(self) -> dict | None:
        number = self.last_number()
        return self.record(number) if number else None

    def add(self, record: dict) -> None:
        commit_text(
            self.spark, self._record_path(self.last_number() + 1), json.dumps(record)
        )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="layerflow-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the cluster's shared ``spark.checkpoint.dir``."""
    return qualify(
        spark, f"layerflow/{purpose}-{uuid.uuid4().hex}", _get_checkpoint_dir(spark)
    )


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates lineage, survives executor loss, and gives the optimizer size statistics.
    """
    return _stored(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    spark = rows.sparkSession
    scratch_dir = scratch_folder(rows.sparkSession, purpose)
    try:
        yield _stored(rows, scratch_dir)
    finally:
        fs, hadoop_path = _resolve_filesystem(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use a checkpoint to preserve partitioning and row order."""
    spark = rows.sparkSession
    checkpoint_dir = _get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
