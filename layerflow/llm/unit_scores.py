"""Count the units of a corpus, such as words or byte n-grams, and sum their scores per text.

Model tables grow with the corpus, so they stay distributed. Only a fixed number of the most
frequent units, which cover most of the text, are broadcast. Every other unit is scored through a
join, once per text that contains it, so the result does not depend on the broadcast size. The join
is salted to handle skew: a unit that was rare in training may appear in most of the scored texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import column
from layerflow.llm import arrays
from layerflow.llm.workers import (
    Batches,
    as_bytes,
    map_batches,
    apply_text_kernel,
    slice_by_text_bytes,
)
from layerflow.storage import materialize

_COUNTS_PER_TASK = 2**19


@dataclass(frozen=True)
class Units:
    """Defines how to ``split`` each text into one or more units, and the SQL type of a unit."""

    split: Callable[[pa.BinaryArray], pa.ListArray]
    sql_type: str
    slice_bytes: int


def _merge_counts(counts: list[pa.StructArray]) -> pa.StructArray:
    units, frequencies = pa.concat_arrays(counts).flatten()
    encoded = units.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), frequencies.to_numpy()).astype(
        np.int64
    )
    return arrays.make_struct_array(values=encoded.dictionary, counts=totals)


def _count_partition(units: Units, batches: Batches) -> Batches:
    buffer: list[pa.StructArray] = []
    for batch in batches:
        texts = as_bytes(batch["text"])
        for chunk in slice_by_text_bytes(texts, most=units.slice_bytes):
            buffer.append(pc.value_counts(units.split(texts[chunk]).values))
            if sum(map(len, buffer)) > 2 * _COUNTS_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _COUNTS_PER_TASK:
                    yield pa.record_batch(buffer.pop().flatten(), ["unit", "count"])
    if buffer:
        yield pa.record_batch(_merge_counts(buffer).flatten(), ["unit", "count"])


def count_units(docs: DataFrame, text: Column, units: Units) -> DataFrame:
    """Compute and materialize the ``count`` of each ``unit``, using map-side aggregation."""
    texts_df = docs.select(text.cast("string").alias("text"))
    schema = f"unit {units.sql_type}, count long"
    partial_counts_df = map_batches(texts_df, partial(_count_partition, units), schema)
    # Repartition first to skip a redundant map-side aggregation of the pre-aggregated counts.
    totals_df = (
        partial_counts_df.repartition("unit")
        .groupBy("unit")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(totals_df, "counts")


def select_most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Return up to ``most`` of the highest-count rows, using a histogram cutoff to avoid a sort."""
    bucket = F.floor(F.log2("count") * 4)
    histogram = (
        counts.groupBy(bucket.alias("level")).agg(F.count("*").alias("units")).collect()
    )
    for row in sorted(histogram, reverse=True):
        most -= row.units
        if most < 0:
            return counts.where(bucket > row.level)
    return counts


def _make_common_unit_scorer(
    units: Units, common_table: pa.Table
) -> Callable[[pa.BinaryArray], pa.Array]:
    unit_index = pd.Index(common_table["unit"].to_numpy())
    # get_indexer returns -1 for missing units, which selects this trailing zero.
    scores = np.append(common_table["log10p"].to_numpy(), 0.0)

    def kernel(texts: pa.BinaryArray) -> pa.Array:
        unit_lists = units.split(texts)
        offsets = unit_lists.offsets.to_numpy().astype(np.int64)
        encoded = unit_lists.values.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        vocab = encoded.dictionary
        score_indices = unit_index.get_indexer(vocab.to_numpy(zero_copy_only=False))
        rare_positions = np.flatnonzero((score_indices < 0)[codes])
        text_indices = np.searchsorted(offsets, rare_positions, "right") - 1
        pair_keys, counts = np.unique(
            text_indices * len(vocab) + codes[rare_positions], return_counts=True
        )
        return arrays.make_struct_array(
            n_units=np.diff(offsets),
            log10p=np.add.reduceat(scores[score_indices][codes], offsets[:-1]),
            rare=arrays.make_list_array(
                np.searchsorted(pair_keys, np.arange(len(offsets)) * len(vocab)),
                arrays.make_struct_array(
                    unit=vocab.take(pair_keys % len(vocab)), times=counts
                ),
            ),
        )

    return kernel


def sum_scores(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    units: Units,
    common_df: DataFrame,
    score_rare_units: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each row's id, ``n_units``, ``n_unseen`` and ``log10p`` summed over its units.

    ``common_df`` (unit, log10p) is a bounded table of units seen in training. ``score_rare_units``
    adds ``log10p`` and ``seen`` to rows with any other ``unit``. The texts are never shuffled.
    """
    common_table = common_df.select("unit", "log10p").toArrow().combine_chunks()
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common_table)
    rare_type = f"array<struct<unit: {units.sql_type}, times: long>>"
    sums = apply_text_kernel(
        lambda: _make_common_unit_scorer(units, common_broadcast.value),
        f"struct<n_units: long, log10p: double, rare: {rare_type}>",
        column(text_column),
        slice_bytes=units.slice_bytes,
    )
    scores_df = docs.select(column(id_column).alias("id"), sums.alias("sums")).select(
        "id", "sums.*"
    )
    scores_df = materialize(
        scores_df.withColumn("row", F.monotonically_increasing_id()), "common-scores"
    )
    common_broadcast.unpersist()
    rare_scores = score_rare_units(scores_df.select("row", F.inline("rare"))).groupBy(
        "row"
    )
    rare_scores = rare_scores.agg(
        F.expr("sum(times * log10p)").alias("rare_log10p"),
        F.expr("sum(if(seen, 0, times))").alias("n_unseen"),
    )
    return scores_df.join(rare_scores, "row", "left").select(
        F.col("id").alias(id_column),
        "n_units",
        F.expr("nvl(n_unseen, 0)").alias("n_unseen"),
        F.expr("log10p + nvl(rare_log10p, 0)").alias("log10p"),
    )
