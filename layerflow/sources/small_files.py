"""Distributed I/O for large numbers of small files, each listed, read or written in one task.

Spark's built-in readers and writers hold the full file listing in one process, commit files
sequentially, and launch a task for every few files. Here, paths are DataFrame rows that can be
shuffled like any other data.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, takewhile
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import storage
from layerflow.functions.columns import FILE_PATH, create_small_dataframe
from layerflow.session import estimate_task_count
from layerflow.shipping import ship_package

type Rows = Iterator[tuple]

_BATCH_BYTES = 2**22
_BYTES_PER_FILE = 2**12


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def is_reachable(folder: str) -> bool:
    """Return whether Arrow can access a qualified directory. Some file systems are Hadoop-only."""
    try:
        files, location = resolve_filesystem(folder)
        return files.get_file_info(location).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _map_partitions(
    rows: DataFrame,
    folder: str,
    partition_fn: Callable[[FileSystem, str, Rows], Rows],
    *output_cols: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition and return its output as string columns.

    The function receives the file system and resolved path of ``folder``, and the partition's rows.
    """

    def to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, pa.binary()) for values in zip(*buffer)],
            list(output_cols),
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_size = [], 0
        for row in partition_fn(*resolve_filesystem(folder), input_rows):
            buffer.append(row)
            buffer_size += sum(map(len, row))
            if buffer_size >= _BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    ship_package(rows.sparkSession)
    result_df = rows.mapInArrow(
        process_partition, ", ".join(f"{name} binary" for name in output_cols)
    )
    return result_df.select(*(F.col(name).cast("string") for name in output_cols))


def _list_children(files: FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_file)`` for each entry, or nothing if ``folder`` is not a directory."""
    if files.get_file_info(folder).type != FileType.Directory:
        return
    if isinstance(files, LocalFileSystem):
        # Unlike Arrow's listing, os.scandir is lazy.
        with os.scandir(folder) as entries:
            yield from (
                (e.name, e.is_file()) for e in entries if e.is_file() or e.is_dir()
            )
    else:
        yield from (
            (e.base_name, e.is_file) for e in files.get_file_info(FileSelector(folder))
        )


def _match_glob_level(folders: DataFrame, root: str, level: str) -> DataFrame:
    """Return the paths in ``folders`` that match one glob segment, relative to ``root``."""
    name_regex = storage.glob_regex(folders.sparkSession, level)

    def list_matches(files: FileSystem, base: str, rows: Rows) -> Rows:
        for (folder,) in rows:
            names = (name for name, _ in _list_children(files, base + folder))
            yield from (
                (f"{folder}/{name}",) for name in names if name_regex.fullmatch(name)
            )

    matches_df = storage.materialize(
        _map_partitions(folders, root, list_matches, "path"), "matches"
    )
    return matches_df.repartition(
        estimate_task_count(
            matches_df.sparkSession, matches_df.count() * _BYTES_PER_FILE
        ),
        "path",
    )


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _walk_files(files: FileSystem, base: str, folder: str) -> Iterator[str]:
    for name, is_file in _list_children(files, base + folder):
        if not _is_hidden(name):
            path = f"{folder}/{name}"
            yield from [path] if is_file else _walk_files(files, base, path)


def _read_contents(files: FileSystem, base: str, matches: Rows) -> Rows:
    for (match,) in matches:
        if files.get_file_info(base + match).type == FileType.Directory:
            paths = _walk_files(files, base, match)
        else:
            paths = [] if _is_hidden(match.rpartition("/")[2]) else [match]
        for path in paths:
            with files.open_input_stream(base + path) as stream:
                content = stream.read()
            if content:
                yield path, match, content


def _scan_matches(spark: SparkSession, pattern: str) -> DataFrame:
    if not storage.has_match(spark, pattern):
        return create_small_dataframe(
            spark, [], "path string, match string, content string"
        )
    files_df = spark.read.option("recursiveFileLookup", True).text(
        pattern, wholetext=True
    )
    match_expr = f"substring_index({FILE_PATH}, '/', {pattern.count('/') + 1})"
    return files_df.selectExpr(
        f"{FILE_PATH} AS path", f"{match_expr} AS match", "value AS content"
    )


def read_matches(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each file matched by a fully qualified glob.

    ``match`` is the file itself, or the matched directory that contains it. Like Spark's readers,
    this skips hidden and empty files. It falls back to those readers if Arrow cannot access the
    files, or if a brace alternation in the glob spans multiple path segments.
    """
    levels = pattern.split("/")
    literal_prefix = list(
        takewhile(lambda level: storage.literally(level) == level, levels[:-1])
    )
    root = "/".join(literal_prefix)
    if not is_reachable(root) or any(
        level.count("{") != level.count("}") for level in levels
    ):
        return _scan_matches(spark, pattern)
    matches_df = create_small_dataframe(spark, [{"path": ""}], "path string")
    for level in levels[len(literal_prefix) :]:
        matches_df = _match_glob_level(matches_df, root, level)
    files_df = _map_partitions(
        matches_df, root, _read_contents, "path", "match", "content"
    )
    return files_df.withColumns(
        {name: F.concat(F.lit(root), name) for name in ("path", "match")}
    )


def write_texts(
    df: DataFrame, folder: str, path_for_key: Callable[[str | None], str]
) -> None:
    """Write each ``(key, text)`` row as a line of the file ``path_for_key(key)`` in ``folder``.

    Rows with the same key must be contiguous within one partition. Each file is written to a
    temporary path and renamed once complete, so task retries are safe.
    """

    def write_partition(files: FileSystem, base: str, rows: Rows) -> Rows:
        temp_path = f"{base}/.{uuid.uuid4().hex}.draft"
        for key, lines in groupby(rows, itemgetter(0)):
            with files.open_output_stream(temp_path, compression=None) as stream:
                for _, text in lines:
                    stream.write((text or b"") + b"\n")
            path = path_for_key(key)
            if parent := path.rpartition("/")[0]:
                files.create_dir(f"{base}/{parent}")
            files.move(temp_path, f"{base}/{path}")
            yield (path,)

    encoded_df = df.toDF("key", "text").selectExpr("key", "binary(text) AS text")
    _map_partitions(encoded_df, folder, write_partition, "path").write.format(
        "noop"
    ).mode("append").save()
