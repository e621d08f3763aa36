"""Traverse the lineage graph to find all paths downstream of each root source."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.functions.columns import union_all
from layerflow.operators.skew import join_lookup, join_many_to_many
from layerflow.session import run_concurrently
from layerflow.storage import materialize

_PATH_PAIR_COLUMNS = ["origin_path", "downstream_path"]


def _count_degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree (``enter``) and out-degree (``leave``) of each ``path``."""
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (path, enter, leave)"
    )
    return endpoints.groupBy("path").agg(
        F.sum("enter").alias("enter"), F.sum("leave").alias("leave")
    )


def _get_first_hops(edges: DataFrame) -> DataFrame:
    origins = _count_degrees(edges).filter("enter = 0").selectExpr("path AS source")
    origin_edges = join_lookup(edges, materialize(origins, "origins"), ["source"])
    pairs = origin_edges.selectExpr(
        "source AS origin_path", "target AS downstream_path", "1 AS hops"
    )
    return materialize(pairs, "reached")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Build jumps of twice the length, skipping nodes that would produce more than they consume."""
    low_fanout_nodes = _count_degrees(jumps).filter(
        "double(enter) * leave BETWEEN 1 AND enter + leave"
    )
    incoming = jumps.toDF("source", "path", "length").join(
        low_fanout_nodes, "path", "semi"
    )
    chained = incoming.join(jumps.toDF("path", "target", "length"), ["path", "length"])
    doubled = chained.filter("source != target").selectExpr(
        "source", "target", "2 * length AS length"
    )
    return materialize(doubled.distinct(), "jumps")


def _advance(frontier: DataFrame, jumps: DataFrame, known: DataFrame) -> DataFrame:
    """Expand the frontier by one jump and return pairs that are new or now need fewer hops."""
    sources = frontier.withColumnRenamed("downstream_path", "source")
    candidates = join_many_to_many(sources, jumps, "source").selectExpr(
        "origin_path",
        "target AS downstream_path",
        "hops + length AS hops",
        "true AS is_new",
    )
    combined = candidates.unionByName(known.withColumn("is_new", F.lit(False)))
    shortest = combined.groupBy(*_PATH_PAIR_COLUMNS).agg(
        F.min("hops").alias("hops"),
        F.expr("min(if(is_new, NULL, hops))").alias("before"),
    )
    return materialize(shortest.filter("NOT hops <=> before").drop("before"), "reached")


def find_downstream_paths(edges: DataFrame) -> DataFrame:
    """Return every path reachable from each origin, with the minimum number of ``hops``.

    Edges run from ``source`` to ``target``. An origin has outgoing edges but no incoming ones.
    Cycles are allowed and depth is unlimited.

    Each iteration expands the pairs improved by the previous one, using edges and jumps (multi-hop
    shortcuts). The maximum jump length doubles each time, so a chain of n edges takes about log2(n)
    iterations. Jumps are never built through high-fanout nodes, where their number would explode;
    this only slows down routes through those nodes.
    """
    valid_edges = edges.select("source", "target").filter(
        "source NOT IN ('', target) AND target != ''"
    )
    jumps = [
        materialize(valid_edges.distinct().withColumn("length", F.lit(1)), "links")
    ]
    frontiers = [_get_first_hops(jumps[0])]
    while not frontiers[-1].isEmpty():
        advance = partial(
            _advance, frontiers[-1], union_all(jumps), union_all(frontiers)
        )
        next_frontier, next_jumps = run_concurrently(
            edges.sparkSession, [advance, partial(_double_jumps, jumps[-1])]
        )
        frontiers.append(next_frontier)
        jumps.append(next_jumps)
    return (
        union_all(frontiers)
        .groupBy(*_PATH_PAIR_COLUMNS)
        .agg(F.min("hops").alias("hops"))
    )
