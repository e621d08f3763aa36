"""Deduplicate messages that a broker redelivers, no matter how late they arrive.

``dropDuplicates`` would keep every offset ever seen in executor state, and a watermark would miss
late duplicates. Instead, each batch writes a bitmap of its offsets to a Parquet ledger, which is
64 times smaller than the keys. The ledger is partitioned by topic and offset block, and a batch
lists and reads only the partitions that cover its offsets.

A ledger entry applies to a table only once its batch is committed to that table. A failed batch
therefore never causes messages to be dropped, even if the stream restarts from a new checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.operators.offsets import (
    BITMAP_SCHEMA,
    build_offset_bitmaps,
    explode_offsets,
    intersect_bitmaps,
)
from layerflow.sinks import markers
from layerflow.sinks.layout import Table
from layerflow.sources.messages import MESSAGE_KEY

_MESSAGES_PER_TASK = 10_000
_WORDS_PER_BLOCK = 2**12


def record_offsets(
    batch_df: DataFrame, ledger_path: str, batch_name: str
) -> tuple[DataFrame, int]:
    """Append a batch's offsets to the ledger; return the affected blocks and the message count."""
    block_expr = F.expr(f"hex(xxhash64(topic)) || '_' || (word div {_WORDS_PER_BLOCK})")
    bitmaps_df = build_offset_bitmaps(batch_df).withColumns(
        {"block": block_expr, "batch": F.lit(batch_name)}
    )
    bitmaps_df.hint("rebalance", "block").write.partitionBy("block").parquet(
        ledger_path, "append"
    )
    counts_by_block = dict(bitmaps_df.groupBy("block").sum("copies").collect())
    reader = batch_df.sparkSession.read.schema(f"{BITMAP_SCHEMA}, batch string")
    return reader.parquet(
        *(f"{ledger_path}/block={block}" for block in counts_by_block)
    ), sum(counts_by_block.values())


def deliver_once(
    batch_df: DataFrame,
    batch_name: str,
    state_path: str,
    outputs: Sequence[Table],
    write_messages: Callable[[DataFrame, Sequence[Table]], None],
) -> None:
    """Call ``write_messages(df, tables)`` with the batch's messages not yet in those tables."""
    spark = batch_df.sparkSession
    ledger_df, message_count = record_offsets(
        batch_df, f"{state_path}/offsets", batch_name
    )
    is_current_batch = F.col("batch") == batch_name
    duplicates_df = intersect_bitmaps(
        ledger_df.filter(~is_current_batch), ledger_df.filter(is_current_batch)
    )
    prior_batches = [
        name for (name,) in duplicates_df.select("batch").distinct().collect()
    ]

    def get_committed_batches(table: Table) -> list[str]:
        return [
            name
            for name in prior_batches
            if markers.is_complete(spark, table.path, name)
        ]

    for committed_batches, tables in markers.group_by_progress(
        outputs, get_committed_batches
    ).items():
        deduped_df = batch_df.dropDuplicates(MESSAGE_KEY)
        if committed_batches:
            loaded_offsets_df = explode_offsets(
                duplicates_df.filter(F.col("batch").isin(*committed_batches))
            )
            deduped_df = deduped_df.join(loaded_offsets_df, MESSAGE_KEY, "anti")
        # Coalesce to avoid small files: caching keeps all shuffle partitions, each written as a file.
        deduped_df = deduped_df.coalesce(
            1 + message_count // _MESSAGES_PER_TASK
        ).persist()
        try:
            write_messages(deduped_df, tables)
        finally:
            deduped_df.unpersist()
