"""Restore archived text files to a landing folder so that a flow can reprocess them.

Each file is restored as a ``file_name=<name>`` partition with one or more part files, so a large
file can be written by many tasks. Readers get the file name back as a partition column.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.session import estimate_task_count
from layerflow.sources import small_files
from layerflow.sources.lines import file_keys, has_content, line_block
from layerflow.storage import exists, make_folder, qualify, estimate_size_bytes

# Match Spark's partition value encoding: the characters it escapes and its placeholder for null.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _write_parts(df: DataFrame, folder: str, partition_cols: Sequence[str]) -> None:
    # Override the session's maxRecordsPerFile: splitting a part would leave files with no header.
    df.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        *partition_cols
    ).text(folder)


def _replicate_headers(
    assigned_df: DataFrame, partition_cols: Sequence[str], comment: str
) -> DataFrame:
    """Return a copy of each file's header for every other task that writes records of that file."""
    first_lines = (
        assigned_df.filter(has_content(comment))
        .groupBy(*partition_cols, "task")
        .agg(F.min(F.struct("line_id", "line")).alias("first"))
        .withColumn(
            "header", F.min("first").over(Window.partitionBy(*file_keys(assigned_df)))
        )
    )
    return first_lines.filter("first.line_id > header.line_id").select(
        *partition_cols, "task", "header.*"
    )


def restore_lines(
    lines: DataFrame,
    folder: str,
    *,
    header: bool = False,
    comment: str = "",
    labels: Sequence[str] = (),
    prefix: str = "",
) -> None:
    """Append the files in a line table to ``folder``.

    With ``header``, every part file starts with its source file's header. ``labels`` are extra
    partition columns, such as ``landed_at``. ``prefix`` is prepended to each partition column name.
    """
    partition_cols = [*file_keys(lines), *labels]
    num_tasks = estimate_task_count(lines.sparkSession, estimate_size_bytes(lines))
    task_id = F.pmod(F.hash(*file_keys(lines)) + line_block(), F.lit(num_tasks)).cast(
        "int"
    )
    assigned_df = lines.select(
        *partition_cols, task_id.alias("task"), "line_id", "line"
    )
    if header:
        assigned_df = assigned_df.unionByName(
            _replicate_headers(assigned_df, partition_cols, comment)
        )
    sorted_df = assigned_df.repartitionById(num_tasks, "task").sortWithinPartitions(
        *partition_cols, "line_id"
    )
    prefixed_cols = [prefix + name for name in partition_cols]
    _write_parts(
        sorted_df.select(*partition_cols, "line").toDF(*prefixed_cols, "line"),
        folder,
        prefixed_cols,
    )


def _escape_partition_value(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)


def restore_contents(
    files: DataFrame, folder: str, key: str, *, flat: bool = False
) -> None:
    """Restore whole files from the ``content`` column, partitioned by their unique ``key``.

    With ``flat``, ``folder`` must not exist yet, and ``<key>=<value>`` is the file itself on
    filesystems that Arrow can write to. This avoids a directory per file, but readers get no
    partition column.
    """
    spark = files.sparkSession
    folder = qualify(files.sparkSession, folder)
    if flat and exists(spark, folder):
        raise ConfigError(
            f"{folder} exists already, and its files could be overwritten"
        )
    make_folder(spark, folder)
    partition_value = F.nullif(F.col(key).cast("string"), F.lit("")).alias(key)
    partitioned_df = files.select(partition_value, "content").repartition(
        estimate_task_count(spark, estimate_size_bytes(files)), key
    )
    part_suffix = "" if flat else f"/part-{uuid.uuid4().hex}.txt"

    def build_path(name: str | None) -> str:
        return f"{_escape_partition_value(key)}={_escape_partition_value(name or _NULL_PARTITION)}{part_suffix}"

    if small_files.is_reachable(folder):
        small_files.write_texts(
            partitioned_df.sortWithinPartitions(key), folder, build_path
        )
    else:
        _write_parts(partitioned_df, folder, [key])
