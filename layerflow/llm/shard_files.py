"""Directories of binary shard files that tasks write and read directly, committed by a manifest.

A task writes each file to a unique temporary path and renames it on completion. Writes are
idempotent: a retried task produces the same bytes under the same name, so executor loss is safe.
The manifest is written last, and readers see only the files it lists.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from layerflow import storage
from layerflow.errors import ConfigError
from layerflow.llm.workers import Batches, map_batches
from layerflow.sources.small_files import resolve_filesystem

MANIFEST = "manifest.jsonl"


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is moved to ``path`` only if the block succeeds."""
    fs, final_path = resolve_filesystem(path)
    folder, _, name = final_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, final_path)


def open_input_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its qualified path. Raise if it already has a manifest."""
    folder = storage.qualify(spark, folder)
    if storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise ConfigError(f"{folder} already holds committed files")
    storage.make_folder(spark, folder)
    return folder


def write(
    df: DataFrame, folder: str, writer: Callable[[Batches], Iterable[dict]]
) -> list[dict]:
    """Run ``writer`` on each partition and commit its manifest entries, one per ``file``."""

    def write_partition(batches: Batches) -> Batches:
        for entry in writer(batches):
            yield pa.record_batch({"entry": [json.dumps(entry)]})

    entry_rows = map_batches(df, write_partition, "entry string").collect()
    entries = sorted(
        (json.loads(row.entry) for row in entry_rows), key=lambda entry: entry["file"]
    )
    manifest_text = "".join(json.dumps(entry) + "\n" for entry in entries)
    storage.commit_text(df.sparkSession, f"{folder}/{MANIFEST}", manifest_text)
    return entries


def read_manifest(spark: SparkSession, folder: str) -> list[dict]:
    """Return the manifest entries ordered by file name, each with its qualified ``path``."""
    folder = storage.qualify(spark, folder)
    entries = map(
        json.loads, storage.read_text(spark, f"{folder}/{MANIFEST}").splitlines()
    )
    return [entry | {"path": f"{folder}/{entry['file']}"} for entry in entries]


def read(
    spark: SparkSession,
    entries: list[dict],
    reader: Callable[[dict], Batches],
    schema: str,
) -> DataFrame:
    """Build a DataFrame by running ``reader`` on each manifest entry, with one task per file."""
    entry_table = pa.table(
        {
            "task": pa.array(range(len(entries)), pa.int32()),
            "entry": pa.array(map(json.dumps, entries), pa.string()),
        }
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch["entry"].to_pylist():
                yield from reader(json.loads(entry))

    entries_df = spark.createDataFrame(entry_table).repartitionById(
        max(len(entries), 1), "task"
    )
    return map_batches(entries_df, read_partition, schema)
