"""Utilities for line tables, which store text files as one row per line.

A line table has ``line``, ``line_id`` (its order within the file), ``file_name``, ``landed_at``
and optionally ``folder``. File sizes can be heavily skewed, so nothing here shuffles all lines of
a file into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.operators.skew import join_lookup
from layerflow.storage import materialize

_BLOCK_BITS = 16


def file_keys(lines: DataFrame) -> list[str]:
    """Return the key columns that identify a line's source file."""
    if "file_path" in lines.columns:
        return ["file_path"]
    return [name for name in ("folder", "file_name") if name in lines.columns]


def has_content(comment: str = "", line: Column | None = None) -> Column:
    """Check that a line (by default the ``line`` column) is neither blank nor a comment."""
    line = F.col("line") if line is None else line
    is_non_blank = F.btrim(line, F.lit(" \t")) != ""
    return is_non_blank & ~line.startswith(comment) if comment else is_non_blank


def line_block() -> Column:
    """Return a block ID that groups a file into blocks of at most 65,536 consecutive lines."""
    return F.shiftright("line_id", _BLOCK_BITS)


def drop_headers(lines: DataFrame, comment: str = "") -> DataFrame:
    """Drop blank lines, comments and each file's header (its first remaining line)."""
    keys = file_keys(lines)
    content = lines.filter(has_content(comment))
    headers = content.groupBy(*keys).agg(F.min("line_id").alias("line_id"))
    # Including line_id in the join key distributes a large file across all tasks, avoiding skew.
    return content.join(
        materialize(headers, "headers"), [*keys, "line_id"], "left_anti"
    )


def with_file_landed_at(lines: DataFrame, earliest: bool = False) -> DataFrame:
    """Set the same ``landed_at`` on all lines of a file, so a time cutoff cannot split the file.

    Uses the timestamp of the first non-blank line, or the file's minimum if ``earliest`` is set.
    """
    keys = file_keys(lines)
    order_col = "landed_at" if earliest else "line_id"
    by_file = (lines if earliest else lines.filter(has_content())).groupBy(*keys)
    landing_times = materialize(
        by_file.agg(F.min_by("landed_at", order_col).alias("landed_at")), "arrivals"
    )
    return join_lookup(lines.drop("landed_at"), landing_times, keys)


def numbered(lines: DataFrame, sized_from: DataFrame | None = None) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file.

    Lines are numbered within blocks, then offset by a running total of the preceding block sizes.
    ``sized_from`` optionally supplies the same lines in a form that is cheaper to count.
    """
    block_keys = [*file_keys(lines), "_block"]
    running_count = F.sum("count").over(
        Window.partitionBy(*file_keys(lines)).orderBy("_block")
    )
    block_offsets = (
        (lines if sized_from is None else sized_from)
        .withColumn("_block", line_block())
        .groupBy(*block_keys)
        .count()
        .select(*block_keys, (running_count - F.col("count")).alias("_before"))
    )
    return (
        lines.withColumn("_block", line_block())
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*block_keys).orderBy("line_id")),
        )
        .join(block_offsets, block_keys)
        .select(*lines.columns, (F.col("_before") + F.col("_place")).alias("line_no"))
    )
