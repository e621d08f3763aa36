"""Global ordering without a single-partition sort: id range partitioning and prefix sums."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.rows import hash_sample
from layerflow.session import shuffle_partitions
from layerflow.storage import materialize

_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 2**22


@dataclass(frozen=True)
class IdRanges:
    """Consecutive ranges of integer ids. Range ``i + 1`` starts at the existing id ``cuts[i]``.

    Unlike with ``repartitionByRange``, the boundaries are deterministic and are computed from the
    id column alone.
    """

    cuts: tuple[int, ...]

    @classmethod
    def of(
        cls, df: DataFrame, ids: Column, num_ranges: int | None = None
    ) -> "IdRanges":
        """Build up to ``num_ranges`` roughly balanced ranges (default: shuffle partition count)."""
        num_ranges = num_ranges or shuffle_partitions(df.sparkSession)
        non_null_ids = df.select(ids.cast("long").alias("id")).dropna()
        sample = hash_sample(
            non_null_ids, min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        )
        sorted_ids = sorted(sample.toArrow()["id"].to_pylist())
        boundary_indices = {
            len(sorted_ids) * i // num_ranges for i in range(num_ranges)
        } - {0}
        return cls(tuple(sorted_ids[index] for index in sorted(boundary_indices)))

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self, ids: Column) -> Column:
        """Find each id's range index by binary search. Null ids map to the first range."""
        boundaries = F.from_json(F.lit(json.dumps(self.cuts)), "array<long>")
        strides = [2**power for power in reversed(range(len(self).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= ids, index + stride
            ).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    def deal(self, df: DataFrame, ids: Column) -> DataFrame:
        """Add a ``range`` column and repartition to one partition per range."""
        return df.withColumn("range", self.number(ids)).repartitionById(
            len(self), "range"
        )


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_column: str,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column``: the sum of ``value_column`` over preceding rows per ``within`` group.

    Rows are range-partitioned into blocks, so a large group can span several partitions. Prefix
    sums are computed within each block, then offset by the group's total in preceding blocks.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(*within, *order_by)
    blocks = materialize(
        partitioned.withColumn("_block", F.spark_partition_id()), "blocks"
    )

    def sum_preceding(
        partition_columns: Sequence[str], order_columns: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(*order_columns)
        total = F.sum(value_column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(total, F.lit(0))

    join_key = F.struct("_block", *within).alias("_part")
    block_totals = blocks.groupBy("_block", *within).agg(
        F.sum(value_column).alias(value_column)
    )
    # Only a block's first group can start in an earlier block, so there is at most one row per block.
    block_offsets = block_totals.select(
        join_key, sum_preceding(within, ["_block"]).alias("_carry")
    ).filter("_carry != 0")
    repartitioned = blocks.repartitionById(num_partitions, "_block")
    local_sums = repartitioned.select(
        "*", join_key, sum_preceding(["_block", *within], order_by).alias(output_column)
    )
    joined = local_sums.join(F.broadcast(block_offsets), "_part", "left")
    return joined.select(
        *df.columns,
        (F.col(output_column) + F.expr("nvl(_carry, 0)")).alias(output_column)
    )
