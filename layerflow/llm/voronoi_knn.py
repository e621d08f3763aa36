"""Exact top-k inner product search using a Voronoi kNN join (based on Lu et al., 2012).

Each vector is assigned to the cell of its nearest pivot p. For a query q and a vector x in it,

    q.x  <=  q.p + |q| * |x - p|      and      q.x  <=  |q| * |x|.

Each cell's summary holds a few of its members, whose scores give a lower bound on each query's
k-th best score. Together these bounds give the minimum distance from its pivot at which a vector
is a candidate for a query group. Only candidates are shuffled to that group and scored exactly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.functions.columns import column
from layerflow.llm.rows import hash_sample
from layerflow.llm.workers import Batches, map_batches
from layerflow.session import shuffle_partitions
from layerflow.storage import materialize

_SAMPLES_PER_PIVOT = 32
_PIVOT_STEPS = 5
_QUERY_BATCH_SIZE = 128
_TOLERANCE = 1e-9
"""Margin on every bound, relative to the vector norms and well above floating-point error."""
_INT64_INFO = np.iinfo(np.int64)
_TILE_KEYS = ("group", "tile_row", "tile_column")


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``dim`` columns."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (2 * vectors @ pivots.T - (pivots**2).sum(axis=1)).argmax(axis=1)


def _choose_pivots(data: DataFrame, n_pivots: int, dim: int) -> np.ndarray:
    """Run a few k-means iterations on a bounded sample. Pivots affect speed, not results."""
    sample_table = hash_sample(data, n_pivots * _SAMPLES_PER_PIVOT).toArrow()
    sample = _to_padded_matrix(sample_table["vector"], dim).astype(np.float64)
    pivots = sample[:n_pivots].copy() if len(sample) else np.zeros((1, dim))
    for _ in range(_PIVOT_STEPS):
        cells = _find_nearest_pivots(sample, pivots)
        for cell in np.unique(cells):
            pivots[cell] = sample[cells == cell].mean(axis=0)
    return pivots


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize the vectors with their ``cell``, pivot ``distance`` and ``length`` (L2 norm)."""

    def assign(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(
                np.float64
            )
            cells = _find_nearest_pivots(vectors, pivots)
            extra_columns = [
                cells,
                _lengths(vectors - pivots[cells]),
                _lengths(vectors),
            ]
            names = ["id", "vector", "cell", "distance", "length"]
            yield pa.record_batch([*batch.columns, *extra_columns], names)

    schema = "id long, vector array<long>, cell long, distance double, length double"
    # Unlike a hash of the id, this salt also spreads duplicate rows across tiles.
    salt = F.xxhash64(F.monotonically_increasing_id())
    return materialize(
        map_batches(df, assign, schema).withColumn("draw", salt), "cells"
    )


@dataclass(frozen=True)
class _Summaries:
    """Each cell's size, radius, maximum norm and the k + 1 members nearest to its pivot."""

    k: int
    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    member_ids: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, data: DataFrame, pivots: np.ndarray, k: int) -> "_Summaries":
        stats_df = data.groupBy("cell").agg(
            F.count("*"), F.max("distance"), F.max("length")
        )
        cells, *stats = (col.to_numpy() for col in stats_df.toArrow().columns)
        stats_by_cell = [np.bincount(cells, stat, len(pivots)) for stat in stats]
        rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
        nearest = (
            data.withColumn("place", rank).filter(F.col("place") <= k + 1).toArrow()
        )
        members = _to_padded_matrix(nearest["vector"], pivots.shape[1]).astype(
            np.float64
        )
        return cls(k, pivots, *stats_by_cell, nearest["id"].to_numpy(), members)

    def needed_distances(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return a top-k candidate's minimum pivot distance per query and cell (inf if pruned)."""
        scores = np.where(
            query_ids[:, None] == self.member_ids, -np.inf, queries @ self.members.T
        )
        scores = np.pad(scores, ((0, 0), (self.k, 0)), constant_values=-np.inf)
        norms = _lengths(queries)[:, None]
        margin = _TOLERANCE * norms * (self.longest.max() + self.radii.max())
        lower_bounds = np.partition(scores, -self.k, axis=1)[:, [-self.k]] - margin
        # A nonzero integer vector has a norm of at least 1, so only zero vectors are clamped.
        min_distances = (lower_bounds - queries @ self.pivots.T) / np.maximum(norms, 1)
        is_candidate = (
            (min_distances <= self.radii)
            & (lower_bounds <= norms * self.longest)
            & (self.sizes > 0)
        )
        return np.where(is_candidate, min_distances, np.inf)

    def reach(self, batches: Batches) -> Batches:
        """Yield the minimum required pivot distance for each (query cell, data cell) pair."""
        min_distances = np.full((len(self.pivots),) * 2, np.inf)
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                queries = _to_padded_matrix(
                    chunk["vector"], self.pivots.shape[1]
                ).astype(np.float64)
                distances = self.needed_distances(chunk["id"].to_numpy(), queries)
                np.minimum.at(min_distances, chunk["cell"].to_numpy(), distances)
        query_cells, data_cells = np.nonzero(min_distances < np.inf)
        yield pa.record_batch(
            {
                "home": query_cells,
                "cell": data_cells,
                "needed": min_distances[query_cells, data_cells],
            }
        )


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, max_queries: int
) -> np.ndarray:
    """Group nearby cells, up to ``max_queries`` per group; an oversized cell gets its own group."""
    groups = np.zeros(len(pivots), np.int64)
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(
                _lengths(pivots[remaining] - pivots[remaining[-1]]), kind="stable"
            )
        ]
        group_size = max(
            np.searchsorted(np.cumsum(query_counts[remaining]), max_queries, "right"), 1
        )
        groups[remaining[:group_size]] = remaining[0]
        remaining = remaining[group_size:]
    return groups


def _exact_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute integer inner products with the fastest exact dtype, clipped to 64 bits."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    bound = _lengths(left).max() * _lengths(right).max() * (1 + _TOLERANCE)
    if bound < 2**53:
        return (left @ right.T).astype(np.int64)
    if bound < 2**63:
        return queries @ data.T
    products = queries.astype(object) @ data.astype(object).T
    return np.clip(products, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top k scores; ties go to earlier columns."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, [kth]]
    rows, cols = np.nonzero(scores >= np.maximum(thresholds, _INT64_INFO.min + 1))
    order = np.lexsort((-scores[rows, cols], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], cols[top_k]


def _solve_tile(tile: pa.Table, k: int) -> pa.Table:
    dim = pc.max(pc.list_value_length(tile["vector"])).as_py()
    queries = tile.filter(tile["is_query"])
    data = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    data_ids = data["id"].to_numpy()
    vectors = _to_padded_matrix(data["vector"], dim)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries) if len(data) else 0, _QUERY_BATCH_SIZE):
        chunk = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = chunk["id"].to_numpy()
        scores = _exact_products(_to_padded_matrix(chunk["vector"], dim), vectors)
        scores[query_ids[:, None] == data_ids] = _INT64_INFO.min
        rows, cols = _top_k_indices(scores, k)
        results.append(np.stack([query_ids[rows], data_ids[cols], scores[rows, cols]]))
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


@dataclass(frozen=True)
class VoronoiJoin:
    """Finds the exact top ``k`` integer inner products for each query.

    Each query group and its candidates are split into tiles of about ``queries_per_tile`` by
    ``rows_per_tile``, so cell skew does not affect task size. Collected and broadcast data is
    bounded by ``pivots``: 32 sampled vectors and k + 1 members per pivot, and a value per pair.

    Rows with a null id, vector or vector element are dropped. Shorter vectors are zero-padded.
    Ties go to the smaller id, and rows with the query's own id are excluded from its results.
    Queries are deduplicated, but data rows are not. Other columns are ignored, and the result is
    empty if either input is empty. Scores that overflow 64 bits are clipped.
    """

    k: int
    pivots: int = 256
    queries_per_tile: int = 2048
    rows_per_tile: int = 8192
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def __post_init__(self):
        if min(self.k, self.pivots, self.queries_per_tile, self.rows_per_tile) < 1:
            raise ConfigError(
                "k, the pivots and the sides of a tile must be at least 1"
            )

    def _usable(self, df: DataFrame) -> DataFrame:
        vector = column(self.vector_column).cast("array<long>").alias("vector")
        vectors_df = df.select(column(self.id_column).cast("long").alias("id"), vector)
        return vectors_df.filter(
            "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        )

    def _routes(
        self, queries: DataFrame, summaries: _Summaries
    ) -> tuple[pa.Table, pa.Table]:
        """Build cell-to-group routing tables for queries and for data (with distance cutoffs)."""
        n_cells = len(summaries.pivots)
        query_cells, sizes = queries.groupBy("cell").count().toArrow().columns
        query_counts = np.bincount(query_cells.to_numpy(), sizes.to_numpy(), n_cells)
        groups = _group_cells(summaries.pivots, query_counts, self.queries_per_tile)

        distances_df = map_batches(
            queries, summaries.reach, "home long, cell long, needed double"
        )
        query_cells, data_cells, distances = (
            distances_df.groupBy("home", "cell").min("needed").toArrow().columns
        )
        min_distances = np.full((n_cells, n_cells), np.inf)
        np.minimum.at(
            min_distances,
            (groups[query_cells.to_numpy()], data_cells.to_numpy()),
            distances.to_numpy(),
        )

        def count_tiles(row_counts: np.ndarray, per_tile: int) -> np.ndarray:
            return np.maximum(np.ceil(row_counts / per_tile), 1).astype(np.int64)

        n_tile_rows = count_tiles(
            np.bincount(groups, query_counts, n_cells), self.queries_per_tile
        )
        n_tile_cols = count_tiles(
            (min_distances < np.inf) @ summaries.sizes, self.rows_per_tile
        )

        def build_routes(group: np.ndarray, **extra_columns: np.ndarray) -> pa.Table:
            return pa.table(
                {
                    "group": group,
                    "down": n_tile_rows[group],
                    "across": n_tile_cols[group],
                    **extra_columns,
                }
            )

        target_groups, source_cells = np.nonzero(min_distances < np.inf)
        data_routes = build_routes(
            target_groups,
            cell=source_cells,
            needed=min_distances[target_groups, source_cells],
        )
        return build_routes(groups, cell=np.arange(n_cells)), data_routes

    def tiles(self, queries: DataFrame, data: DataFrame) -> DataFrame:
        """Replicate the queries and their candidate data rows to their tiles."""
        spark = data.sparkSession
        queries = self._usable(queries).distinct()
        data = self._usable(data)
        dim = queries.union(data).agg(F.max(F.size("vector"))).first()[0] or 1
        pivots = _choose_pivots(data, self.pivots, dim)
        queries = _assign_cells(queries, pivots)
        data = _assign_cells(data, pivots)
        routes = self._routes(queries, _Summaries.of(data, pivots, self.k))
        query_routes, data_routes = (
            F.broadcast(spark.createDataFrame(route)) for route in routes
        )
        query_tiles_df = queries.join(query_routes, "cell").selectExpr(
            "group",
            "pmod(draw, down) AS tile_row",
            "explode(sequence(0, across - 1)) AS tile_column",
            "true AS is_query",
            "id",
            "vector",
        )
        candidates_df = data.join(data_routes, "cell").filter("distance >= needed")
        data_tiles_df = candidates_df.selectExpr(
            "group",
            "explode(sequence(0, down - 1)) AS tile_row",
            "pmod(draw, across) AS tile_column",
            "false AS is_query",
            "id",
            "vector",
        )
        return query_tiles_df.unionByName(data_tiles_df).repartition(
            shuffle_partitions(spark), *_TILE_KEYS
        )

    def search(self, queries: DataFrame, data: DataFrame) -> DataFrame:
        """Return up to k rows per query: ``query_id``, 1-based ``rank``, match id and ``score``."""
        tiles_df = self.tiles(queries, data)
        schema = "query_id long, id long, score long"
        scored_df = tiles_df.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: _solve_tile(tile, self.k), schema
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked_df = scored_df.withColumn("rank", F.row_number().over(rank_window))
        top_k_df = ranked_df.filter(F.col("rank") <= self.k)
        return top_k_df.select(
            "query_id", "rank", F.col("id").alias(self.id_column), "score"
        )
