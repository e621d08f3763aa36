"""Exact Hamming distance self-join using the general pigeonhole principle (Qin et al., 2018).

The 64 bits are split into m partitions. If thresholds t_1..t_m, each at least -1, sum to
``max_distance - m + 1``, two codes within ``max_distance`` are within t_i in some partition i. For
each code, the join selects the thresholds with the lowest estimated cost, probes the buckets within
those thresholds, and verifies the resulting candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.llm import arrays
from layerflow.llm.components import EDGE_SCHEMA, contract_edges
from layerflow.llm.workers import (
    Batches,
    group_starts,
    map_batches,
    slice_by_size,
    rebatch_by_key,
)
from layerflow.operators.skew import join_lookup
from layerflow.session import shuffle_partitions
from layerflow.storage import checkpointed, materialize

_HISTOGRAM_BITS = 11
_PROBE_COST = 50.0
"""Cost of shuffling one probe, relative to verifying one candidate."""
_ROWS_PER_CHUNK = 2**19


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each code's bits at ``positions`` into an integer."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _sum_bit_statistic(
    codes: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``statistic`` to each batch's bit matrix and sum the resulting fixed-length vectors."""
    zeros = statistic(_bits(np.empty(0, np.int64))).astype(np.float64)

    def sum_partition(batches: Batches) -> Batches:
        subtotal = sum(
            (statistic(_bits(batch["code"].to_numpy())) for batch in batches), zeros
        )
        yield pa.record_batch(
            {"at": np.flatnonzero(subtotal), "value": subtotal[subtotal != 0]}
        )

    sums = (
        map_batches(codes, sum_partition, "at long, value double")
        .groupBy("at")
        .sum("value")
    )
    indices, values = sums.toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), len(zeros))


def group_bits(
    cooccurrence: np.ndarray, num_codes: float, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized partitions, grouping correlated bits together.

    ``cooccurrence[i, j]`` counts the codes with both bits set. Grouping concentrates skew in a few
    partitions, which codes in hot buckets can then skip when probing.
    """
    joint_probs = cooccurrence / max(num_codes, 1)
    covariance = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unassigned, groups = list(range(64)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by (partition, code).

    ``costs`` is indexed by (partition, code, threshold + 1). For each code, the ``threshold + 1``
    values must sum to the maximum distance plus one. The dynamic programming table holds the
    minimum cost of allocating each budget across the partitions processed so far.
    """
    num_partitions, num_codes, num_budgets = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_budgets)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    allocation = np.empty((num_partitions, num_codes), np.int64)
    allocation[0] = num_budgets - 1
    for part in reversed(range(1, num_partitions)):
        allocation[part] = choices[part - 1][np.arange(num_codes), allocation[0]]
        allocation[0] -= allocation[part]
    return allocation - 1


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all ``width``-bit masks with up to ``most`` bits set."""
    powers = [1 << bit for bit in range(width)]
    return np.array(
        [sum(set_bits) for n in range(most + 1) for set_bits in combinations(powers, n)]
    )


def _pieces(group: np.ndarray) -> list[np.ndarray]:
    return np.array_split(group, -(-len(group) // _HISTOGRAM_BITS))


def _counts_by_distance(histogram: np.ndarray, most: int) -> np.ndarray:
    """For each value, return the histogram mass at each Hamming distance up to ``most``."""
    values = np.arange(len(histogram))
    counts = np.zeros((len(histogram), most + 1))
    counts[:, 0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        counts[:, 1:] += counts[values ^ (1 << bit), :-1]
    return counts


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and histograms of their short segments; a few hundred KiB for any input."""

    count: float
    groups: list[np.ndarray]
    shares_by_distance: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, codes: DataFrame, max_distance: int, num_partitions: int
    ) -> "ProbePlan":
        def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
            float_bits = bits.astype(np.float64)
            return np.append(float_bits.T @ float_bits, len(bits))

        *cooccurrence, num_codes = _sum_bit_statistic(codes, count_bit_pairs)
        groups = group_bits(
            np.reshape(cooccurrence, (64, 64)), num_codes, num_partitions
        )

        def build_histograms(bits: np.ndarray) -> np.ndarray:
            keys = [
                _project_bits(bits, segment)
                for group in groups
                for segment in _pieces(group)
            ]
            return np.concatenate(
                [np.bincount(k, None, 2**_HISTOGRAM_BITS) for k in keys]
            )

        freqs = iter(
            _sum_bit_statistic(codes, build_histograms).reshape(-1, 2**_HISTOGRAM_BITS)
            / max(num_codes, 1)
        )
        tables = [
            [_counts_by_distance(next(freqs), max_distance) for _ in _pieces(g)]
            for g in groups
        ]
        return cls(num_codes, groups, tables)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate verification plus probe cost, assuming a partition's segments are independent."""
        costs = []
        for group, tables in zip(self.groups, self.shares_by_distance):
            pmf, *other_pmfs = [
                t[_project_bits(bits, segment)]
                for t, segment in zip(tables, _pieces(group))
            ]
            distances = range(pmf.shape[1])
            for other_pmf in other_pmfs:
                convolved = [
                    (pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(axis=1)
                    for d in distances
                ]
                pmf = np.column_stack(convolved)
            probes = np.array(
                [comb(len(group), distance) for distance in distances], np.float64
            )
            cumulative_cost = np.cumsum(self.count * pmf + _PROBE_COST * probes, axis=1)
            costs.append(np.pad(cumulative_cost, ((0, 0), (1, 0))))
        return np.stack(costs)

    def visits(self, batches: Batches) -> Batches:
        """Emit index rows for each code's own buckets and probe rows for those it must search."""

        def make_batch(
            part: int, values: np.ndarray, codes: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            columns = [
                values * len(self.groups) + part,
                codes,
                np.full(len(codes), is_probe),
            ]
            return pa.record_batch(columns, ["bucket", "code", "probing"])

        for batch in batches:
            codes = batch["code"].to_numpy()
            bits = _bits(codes)
            for part, thresholds in enumerate(allocate_thresholds(self.costs(bits))):
                values = _project_bits(bits, self.groups[part])
                yield make_batch(part, values, codes, False)
                for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                    masks = _bit_flip_masks(len(self.groups[part]), threshold)
                    indices = np.flatnonzero(thresholds == threshold)
                    for chunk in slice_by_size(
                        np.full(len(indices), len(masks)), _ROWS_PER_CHUNK
                    ):
                        probe_keys = (values[indices[chunk], None] ^ masks).ravel()
                        yield make_batch(
                            part,
                            probe_keys,
                            np.repeat(codes[indices[chunk]], len(masks)),
                            True,
                        )


def _assign_tiles(bucket_rows: DataFrame, tile_side: int) -> DataFrame:
    """Add a ``tile`` column that splits each skewed bucket into a grid.

    Each tile holds about ``tile_side`` index rows and ``tile_side`` probe rows.
    """
    grid_sizes = bucket_rows.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("probing")) / tile_side).alias("across"),
        F.ceil(F.count_if("probing") / tile_side).alias("down"),
    )
    skewed = materialize(
        grid_sizes.filter("greatest(across, down) > 1"), "crowded-buckets"
    )
    joined = join_lookup(bucket_rows, skewed, ["bucket"], "left").fillna(
        1, ["across", "down"]
    )
    salt = "pmod(xxhash64(code), if(probing, down, across))"
    num_replicas = "if(probing, across, down)"
    replicated = joined.filter("across * down > 0").selectExpr(
        "*", f"{salt} AS own", f"explode(sequence(0, {num_replicas} - 1)) AS other"
    )
    tile_expr = "if(probing, own * across + other, other * across + own) AS tile"
    return replicated.selectExpr("bucket", tile_expr, "probing", "code")


def _find_close_pairs(batches: Batches, max_distance: int) -> Iterator[np.ndarray]:
    """Compare each probe with its tile's index rows, which must be sorted before the probes."""
    for batch in rebatch_by_key(batches, "bucket", "tile"):
        codes = batch["code"].to_numpy()
        is_probe = np.asarray(batch["probing"])
        starts = group_starts(batch, "bucket", "tile")
        probes = np.flatnonzero(is_probe)
        tiles = np.searchsorted(starts, probes, "right") - 1
        candidate_counts = np.add.reduceat(~is_probe, starts, dtype=np.int64)[tiles]
        for chunk in slice_by_size(candidate_counts, _ROWS_PER_CHUNK):
            sizes = candidate_counts[chunk]
            offsets = arrays.sizes_to_offsets(sizes)
            candidates = codes[
                np.repeat(starts[tiles[chunk]] - offsets[:-1], sizes)
                + np.arange(offsets[-1])
            ]
            queries = np.repeat(codes[probes[chunk]], sizes)
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            ) & (candidates < queries)
            yield np.stack([queries[is_match], candidates[is_match]])


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    return contract_edges(_find_close_pairs(batches, max_distance))


def find_hamming_edges(
    codes: DataFrame, max_distance: int, num_partitions: int = 3, tile_side: int = 2048
) -> DataFrame:
    """Return edges that directly or transitively connect all codes within ``max_distance`` bits.

    ``codes`` has a ``code`` column, which may contain duplicates. Each task contracts its matches,
    so a dense cluster yields about one edge per code and tile rather than one per pair.
    Connectivity does not depend on ``num_partitions``: fewer bit partitions mean more probes but
    smaller buckets. At distance 4, two partitions outperform three above about a billion codes.
    """
    if not 2 <= num_partitions <= 64 or not 0 <= max_distance < 64:
        raise ConfigError(
            "a Hamming join needs 2 to 64 partitions and a distance below 64"
        )
    num_tasks = shuffle_partitions(codes.sparkSession)
    # Each code fans out into dozens of probes, so use more tasks than the input size would suggest.
    codes = checkpointed(codes.select("code").distinct().repartition(num_tasks, "code"))
    plan = ProbePlan.fit(codes, max_distance, num_partitions)
    bucket_rows = map_batches(
        codes, plan.visits, "bucket long, code long, probing boolean"
    )
    tiles = _assign_tiles(bucket_rows, tile_side).repartition(
        num_tasks, "bucket", "tile"
    )
    # A total ordering makes contraction deterministic, so a retried task emits identical edges.
    sorted_tiles = tiles.sortWithinPartitions("bucket", "tile", "probing", "code")
    return map_batches(
        sorted_tiles, partial(_verify_candidates, max_distance), EDGE_SCHEMA
    )
