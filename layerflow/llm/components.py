"""Distributed connected components for graphs too large for a single machine.

Each task contracts its local edges into stars, then a join performs pointer jumping (the large-star
step of Kiveris et al., 2014). This repeats until only stars remain. The edge count never grows, and
the number of iterations is logarithmic in the path length.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.workers import Batches, map_batches
from layerflow.operators.skew import join_lookup
from layerflow.storage import materialize

EDGE_SCHEMA = "node long, parent long"

_LINKS_AT_ONCE = 2**19


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array to (node, component minimum) edges, excluding self-loops."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[parents[non_roots]]])


def contract_edges(chunks: Iterable[np.ndarray]) -> Batches:
    """Contract edge chunks into :data:`EDGE_SCHEMA` batches using bounded memory.

    Connectivity is preserved, and a clique is reduced to one edge per node.
    """
    buffer = [np.empty((2, 0), np.int64)]
    num_edges = 0
    for chunk in chunks:
        buffer.append(chunk)
        num_edges += chunk.shape[1]
        if num_edges > _LINKS_AT_ONCE:
            star_edges = _to_star_edges(np.hstack(buffer))
            if star_edges.shape[1] > _LINKS_AT_ONCE // 2:
                yield pa.record_batch(list(star_edges), ["node", "parent"])
                star_edges = star_edges[:, :0]
            buffer = [star_edges]
            num_edges = star_edges.shape[1]
    yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["node", "parent"])


def _contract_partition(batches: Batches) -> Batches:
    return contract_edges(
        np.stack([batch["node"], batch["parent"]]) for batch in batches
    )


def _jump_pointers(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Repoint each node to its grandparent (``above``), if it has one.

    The join key can be skewed because a whole component may share one parent.
    """
    joined = join_lookup(edges, inner_nodes, ["parent"], "left")
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two 64-bit integer columns holding each edge's endpoints, in either order.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            map_batches(partitioned, _contract_partition, EDGE_SCHEMA), "links"
        )
        parent_nodes = edges.select(
            F.col("parent").alias("node"), F.lit(None).alias("parent")
        )
        by_node = edges.unionByName(parent_nodes).groupBy("node")
        node_stats = by_node.agg(
            F.min("parent").alias("above"), F.count("*").alias("degree")
        )
        # In a star, every node that has a parent has degree 1.
        inner_nodes = node_stats.filter("above IS NOT NULL AND degree > 1")
        inner_nodes = materialize(
            inner_nodes.select(F.col("node").alias("parent"), "above"), "inner-nodes"
        )
        if inner_nodes.isEmpty():
            return edges.withColumnRenamed("parent", "root")
        edges = _jump_pointers(edges, inner_nodes)
