"""Run NumPy and Arrow code inside Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**19
"""Target bytes of text per slice: large enough to vectorise, small enough to fit in CPU cache."""

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship layerflow to the Python workers and configure a small Arrow batch size.

    A batch size already set on the session is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers, then apply a function from this package with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Split items into contiguous slices that total less than ``most`` without their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def as_bytes(texts: pa.Array) -> pa.BinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    texts = texts.cast(pa.binary())
    return texts.fill_null(b"") if texts.null_count else texts


def slice_by_text_bytes(
    *columns: pa.BinaryArray, most: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices with about ``most`` bytes of text each. Values are never split."""
    return slice_by_size(
        sum(pc.binary_length(texts).to_numpy() for texts in columns), most
    )


def apply_text_kernel(
    make_kernel: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *texts: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to text columns in an Arrow UDF, one slice of rows at a time.

    Each task creates its own kernel, which may be stateful. The kernel receives one array of UTF-8
    bytes per column, with nulls replaced by empty values, and returns one value per row.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf(result_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            columns = [as_bytes(field) for field in batch.flatten()]
            for row_slice in slice_by_text_bytes(*columns, most=slice_bytes):
                yield kernel(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic, or Catalyst inlines it in every filter and field that uses it.
    fields = [text.cast("string").alias(f"text{i}") for i, text in enumerate(texts)]
    return run_kernel.asNondeterministic()(F.struct(*fields))


def group_starts(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the start index of each group in a non-empty batch sorted by numeric ``keys``."""
    key_changes = [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    return np.flatnonzero(np.append(True, np.logical_or.reduce(key_changes)))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_starts(combined, *keys)[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
