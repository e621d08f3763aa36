"""Run a flow as a stream, loading each new file or message exactly once."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from layerflow import storage
from layerflow.plans import loading
from layerflow.plans.spec import FlowSpec, require_separate_folders
from layerflow.sinks.layout import Table
from layerflow.sources import messages, reading
from layerflow.sources.scanning import scan
from layerflow.sources.source import Source
from layerflow.streaming import batches
from layerflow.streaming.pinned_schema import PinnedSchema
from layerflow.streaming.redelivery import deliver_once


def _build_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.option("maxFileAge", "36500d")


def read_message_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream messages from a broker or from new files in an archive."""
    if source.is_broker:
        return messages.read_broker_stream(spark, source)
    return scan(_build_stream_reader(spark), source)


def _stream(spark: SparkSession, spec: FlowSpec) -> DataFrame:
    source = spec.source
    if source.content == "messages":
        return read_message_stream(spark, source)
    stored_schema = None
    if source.is_archive:
        stored_schema = scan(spark.read, source).schema
    elif not source.is_read_as_text:
        inference_options = {**source.reader_options, "origincolumns": ""}
        inference_source = replace(source, options=inference_options, schema=None)
        stored_schema = PinnedSchema(spark, spec).choose(
            lambda: scan(spark.read, inference_source).schema
        )
    return scan(_build_stream_reader(spark), source, stored_schema)


def _load_batch(
    spec: FlowSpec,
    delivery: str,
    scanned: DataFrame,
    outputs: Sequence[Table] | None = None,
) -> None:
    decoded_df = reading.decode(
        scanned, spec.source, PinnedSchema(scanned.sparkSession, spec).choose
    )
    if decoded_df.columns:
        loading.add(decoded_df, spec, delivery, outputs)


def start_flow(
    spark: SparkSession, spec: FlowSpec, every: str | None = None
) -> StreamingQuery:
    """Start a flow's streaming query, resuming from its checkpoint.

    Each batch is loaded as a named delivery, so replaying it after a failure is idempotent. The
    query stops after processing all available data, unless ``every`` sets a trigger interval.
    """
    require_separate_folders(spark, spec)
    state_path = spec.target.state_path

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if spec.source.content == "messages":
            deliver_once(
                batch_df,
                batch_name,
                state_path,
                spec.outputs,
                partial(_load_batch, spec, batch_name),
            )
        else:
            _load_batch(spec, batch_name, batch_df)

    return batches.start(
        _stream(spark, spec), state_path, write_batch, spec.outputs, every
    )


def drain_flow(spark: SparkSession, spec: FlowSpec) -> None:
    """Load all data that has arrived since the last run, then stop."""
    start_flow(spark, spec).awaitTermination()
    if not spec.source.is_broker and not storage.exists(spark, spec.target.path):
        # No data has arrived yet. Create an empty table for readers and the downstream layer.
        _load_batch(spec, "empty", scan(spark.read, spec.source).limit(0))
