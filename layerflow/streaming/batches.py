"""Process a stream's micro-batches with a callback, giving each batch a stable name."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from layerflow.sinks import catalog
from layerflow.sinks.layout import Table


def start(
    stream_df: DataFrame,
    state_path: str,
    write_batch: Callable[[DataFrame, str], None],
    outputs: Sequence[Table],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_name)`` for each micro-batch.

    A replayed batch gets the same name. ``outputs`` are the tables that the callback writes to.
    The query stops after processing all available data, unless ``every`` sets a trigger interval
    (such as "1 minute").
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart if the checkpoint is lost. Including the query ID prevents new batches
        # from being mistaken for ones that were already loaded.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"stream-{query_id[:8]}-{batch_id:010d}")
        # Batches run in a cloned session, so the original session's file listing is now stale.
        for table in outputs:
            catalog.refresh(stream_df.sparkSession, table)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{state_path}/checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
