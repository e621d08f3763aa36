"""Tests for the Voronoi k-NN join against a brute-force reference."""

from operator import mul

import numpy as np
from pyspark.sql import functions as F

from layerflow.llm.voronoi_knn import VoronoiJoin, quantise
from tests.llm.corpus import documents
from tests.support import create_df, rows

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, data, k):
    def filter_valid(vectors):
        return [
            (i, tuple(v)) for i, v in vectors if None not in (i, v) and None not in v
        ]

    for query_id, query in sorted(set(filter_valid(queries))):
        scores = [
            (-sum(map(mul, query, v)), i)
            for i, v in filter_valid(data)
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = 1_000 * np.vstack([np.eye(6), -np.eye(6)]).astype(int)
    noise = rng.integers(-30, 30, (count, 6))
    return list(enumerate((centroids[rng.integers(0, 12, count)] + noise).tolist()))


def test_join_limits_replication_and_returns_exact_results(spark):
    data = make_clustered_vectors(2_400)
    join = VoronoiJoin(k=3, pivots=40, queries_per_tile=10, rows_per_tile=100)
    input_dfs = documents(spark, data[::20], VECTOR_SCHEMA), documents(
        spark, data, VECTOR_SCHEMA
    )
    assert rows(join.search(*input_dfs)) == list(brute_force_top_k(data[::20], data, 3))
    full_replication_count = len(data) * len(data[::20]) / 10
    assert (
        join.tiles(*input_dfs).filter("NOT is_query").count()
        < full_replication_count / 3
    )


def test_handles_edge_case_vectors_ties_and_skewed_cell(spark):
    rng = np.random.default_rng(2)
    scaled = [
        (rng.integers(-3, 4, 4) * rng.integers(1, 50)).tolist() for _ in range(300)
    ]
    edge_cases = [
        None,
        [],
        [0, 0],
        [1, None],
        [5] * 9,
        [2**30 + 1, 3],
        [2**30, -1],
        [0, 0, 0, 2**40],
    ]
    data = [
        *enumerate([*edge_cases, *scaled, *[[90, 90, 0, 1]] * 300]),
        (None, [999]),
        (20, scaled[12]),
    ]
    queries = [*data[:40], *data[-60:]]
    join = VoronoiJoin(k=5, pivots=12, queries_per_tile=16, rows_per_tile=50)
    result_df = join.search(
        documents(spark, queries, VECTOR_SCHEMA), documents(spark, data, VECTOR_SCHEMA)
    )
    assert rows(result_df) == list(brute_force_top_k(queries, data, 5))


def test_returns_all_candidates_when_fewer_than_k(spark):
    pair_df, empty_df = (
        documents(spark, data, VECTOR_SCHEMA) for data in ([(1, [2]), (2, [-3])], [])
    )
    assert rows(VoronoiJoin(k=5).search(pair_df, pair_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert rows(VoronoiJoin(k=5).search(pair_df, empty_df)) == []


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.999, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    result_df = create_df(spark, zip(vectors), "v array<float>").select(
        quantise(F.col("v"), 256)
    )
    assert [vector for (vector,) in result_df.collect()] == [
        [255, -1],
        [],
        None,
        None,
        None,
        None,
    ]
