"""Tests for lineage, offset audits and profiling against simple reference implementations."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import pytest

from layerflow.operators import copies, lineage, offsets, profile
from tests.support import create_df, sort_nulls_first, rows


def traverse_breadth_first(edges):
    edges = {
        (source, target)
        for source, target in edges
        if source and target and source != target
    }
    for root in {source for source, _ in edges} - {target for _, target in edges}:
        visited, frontier, hops = set(), {root}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((root, path, hops) for path in frontier)


def make_random_edges(count):
    rng = random.Random(count)
    return [(f"p{rng.randrange(60)}", f"p{rng.randrange(60)}") for _ in range(count)]


GRAPHS = {
    "nothing": [(None, "a"), ("a", ""), ("a", "a")],
    "long chain into a cycle": [*pairwise(f"p{n}" for n in range(40)), ("p39", "p20")],
    "busy folder": [
        edge for n in range(30) for edge in ((f"in{n}", "hub"), ("hub", f"p{n}"))
    ]
    + make_random_edges(40),
    "tangle": make_random_edges(90),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_lineage_matches_breadth_first_search(spark, name):
    edges_df = create_df(spark, GRAPHS[name], "source string, target string")
    assert rows(lineage.find_downstream_paths(edges_df)) == sort_nulls_first(
        traverse_breadth_first(GRAPHS[name])
    )


def test_high_degree_node_does_not_add_iterations_for_unrelated_chain(spark):
    graph = [*pairwise(f"link{n}" for n in range(33)), *GRAPHS["busy folder"][:60]]
    with patch.object(lineage, "_advance", wraps=lineage._advance) as advance_spy:
        result_df = lineage.find_downstream_paths(
            create_df(spark, graph, "source string, target string")
        )
    assert (
        rows(result_df) == sort_nulls_first(traverse_breadth_first(graph))
        and advance_spy.call_count == 6
    )


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    rng = random.Random(5)
    random_offsets = rng.choices(range(900), k=500)
    partitions = [[7], [63, 64, 64], [-70, 0, 2**40], [*range(200)], random_offsets]
    expected = []
    for partition_no, received in enumerate(partitions):
        distinct = sorted(set(received))
        gaps = [high - low - 1 for low, high in pairwise(distinct) if high > low + 1]
        counts = (
            len(distinct),
            len(received) - len(distinct),
            sum(gaps),
            len(gaps),
            max(gaps, default=0),
        )
        expected.append(("t", partition_no, distinct[0], distinct[-1], *counts))
    messages = [
        ("t", n, offset) for n, received in enumerate(partitions) for offset in received
    ]
    messages_df = create_df(
        spark, messages, "topic string, partition_no long, offset_no long"
    )
    assert rows(offsets.audit_offsets(messages_df)) == expected


def test_column_profile_is_exact_except_for_distinct_counts(spark):
    values = [(f"v{n}", ["", None, "a", "😀😀"][n % 4], None) for n in range(40_000)]
    df = create_df(spark, values, "many string, few string, none string")
    few_stats, many_stats, none_stats = rows(profile.profile_columns(df, df.columns))
    assert few_stats == ("few", 40_000, 10_000, 10_000, 2, 3)
    assert many_stats == ("many", 40_000, 0, 0, 6, pytest.approx(40_000, rel=0.03))
    assert none_stats == ("none", 40_000, 40_000, 0, None, 0)


def test_finds_hot_keys_in_high_cardinality_column(spark):
    counts = Counter({"flood": 10_000, "just hot": 300, "warm": 140})
    counts.update(f"rare{n}" for n in range(30_000 - counts.total()))
    ids = [*counts.elements(), *[None] * 5_000]
    random.Random(1).shuffle(ids)
    actual = rows(
        profile.find_hot_keys(create_df(spark, zip(ids), "id string"), "id", share=0.01)
    )
    assert actual == [
        (k, pytest.approx(counts[k], abs=75), 30_000) for k in ("flood", "just hot")
    ]
    assert (
        rows(
            profile.find_hot_keys(
                create_df(spark, [(None,)], "id string"), "id", share=0.01
            )
        )
        == []
    )


def test_approx_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(2)
    lags = [int(rng.expovariate(1e-5)) - 100 for _ in range(30_000)]
    df = create_df(spark, [("a", lag) for lag in lags], "kind string, lag long")
    (stats,) = profile.compute_approx_quantiles(
        df, ["kind"], "lag", {"p50": 0.5, "p99": 0.99}
    ).collect()
    lags.sort()
    assert (stats.row_count, stats.max_lag) == (30_000, lags[-1])
    for rank, lag in [(15_000, stats.p50_lag), (29_700, stats.p99_lag)]:
        assert bisect_left(lags, lag) - 4 <= rank <= bisect_right(lags, lag) + 4


def test_compare_copy_reports_schema_and_count_mismatches(spark):
    source_df = create_df(
        spark, [(1, "a", 1), (2, None, 2)], "id int, name string, lost int"
    )
    copy_df = create_df(spark, [(1, "a")], "id long, name string")
    assert rows(copies.compare_copy(source_df, copy_df)) == [
        ("id", 1, 0, 2, 0, False),
        ("lost", None, None, 2, 0, False),
        ("name", 1, 0, 2, 1, True),
    ]


def test_checksums_detect_swapped_values_and_missing_rows(spark):
    schema_ddl = "day int, a string, b string, sizes array<int>"
    source_rows = [(day, "x", None, [None, 1]) for day in (1, 1, 2, 3, 4, 4, 5)]
    corrupt_rows = [
        (2, None, "x", [None, 1]),
        (3, "x", None, [1, None]),
        (4, "x", None, [None, 1]),
    ]
    copy_df = create_df(spark, [*corrupt_rows, *source_rows[:2]], schema_ddl).select(
        "sizes", "b", "a", "day"
    )
    dfs_by_name = {"source": create_df(spark, source_rows, schema_ddl), "copy": copy_df}
    comparison_df = copies.compare_checksums(dfs_by_name, "day")
    assert rows(comparison_df.filter("identical")) == [(1, 2, 2, True)]
    mismatches = rows(comparison_df.filter("NOT identical"), "day", "copy_rows")
    assert mismatches == [(2, 1), (3, 1), (4, 1), (5, 0)]


def test_checksums_distinguish_nested_null_from_literal_null_string(spark):
    schema_ddl = "day int, place struct<town: string>"
    dfs_by_name = {
        str(town): create_df(spark, [(1, {"town": town})], schema_ddl)
        for town in (None, "null")
    }
    assert rows(copies.compare_checksums(dfs_by_name, "day"), "identical") == [(False,)]
