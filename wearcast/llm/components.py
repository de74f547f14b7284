"""Distributed connected components. The graph is never collected to the driver.

Each iteration runs the large-star step of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
followed by a partition-local contraction that subsumes their small-star step and usually shrinks the graph much more.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.frames import materialise, with_group_aggregate

EDGE_SCHEMA = "node long, root long"
_MAX_BUFFERED_EDGES = 500_000


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``graph_df`` is an edge list with two non-null long columns. Direction, duplicate edges and self-loops are ignored.
    """
    edges_df = materialise(_contract_partitions(graph_df))
    while not _is_star_forest(edges_df):
        symmetric_df = edges_df.union(edges_df.select("root", "node")).toDF(
            "centre", "neighbour"
        )
        with_min_df = with_group_aggregate(
            symmetric_df,
            ["centre"],
            "neighbour",
            "least",
            F.min,
            F.least("centre", "neighbour"),
        )
        large_star_df = with_min_df.where("neighbour > centre").selectExpr(
            "neighbour AS node", "least AS root"
        )
        # The previous contraction left each node at most one smaller neighbour per task, so there are no hot keys.
        edges_df = materialise(
            _contract_partitions(
                large_star_df.repartition("node").sortWithinPartitions("node")
            )
        )
    return edges_df


def contract_to_stars(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edge arrays of shape (2, n) into star graphs with the same connectivity, using bounded memory."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= _MAX_BUFFERED_EDGES:
            yield _build_star_edges(np.concatenate(buffer, axis=1))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.concatenate(buffer, axis=1))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], ["node", "root"])


def _contract_partitions(edges_df: DataFrame) -> DataFrame:
    def contract(batches):
        return contract_to_stars(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    return edges_df.mapInArrow(contract, EDGE_SCHEMA)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    roles_df = edges_df.selectExpr(
        "inline(array(struct(node, true AS is_leaf), struct(root AS node, false AS is_leaf)))"
    )
    per_node_df = roles_df.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS is_tangled")
    )
    return per_node_df.where("is_tangled").count() == 0
