"""Connected components of a graph whose nodes are 64-bit integers.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is polylogarithmic in path length, and the edge count never increases.
After each iteration, edges are also contracted locally within each partition, which eliminates most iterations
when connected nodes have nearby ids.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.storage.scratch import Workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for a two-column DataFrame of undirected edges.

    Each component is identified by its minimum node id. That node has no row of its own in the result.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with Workspace() as workspace:
        current_edges = workspace.store(_contract_edges(directed_edges))
        while not _is_star_forest(current_edges):
            previous_edges, large_star_edges = current_edges, workspace.store(
                _large_star(current_edges)
            )
            current_edges = workspace.store(
                _contract_edges(_small_star(large_star_edges))
            )
            workspace.release(previous_edges, large_star_edges)
        return workspace.keep(current_edges).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = skew_join(
        edges.withColumnRenamed("low", "node"), min_neighbours, "node", "left"
    )
    return joined.select("high", F.coalesce("lowest", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return skew_join(edges, min_neighbours, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1, so that each component is a star."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("is_high") & (F.col("links") > 1)).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    partitioned_edges = (
        edges.filter(F.col("high") != F.col("low"))
        .distinct()
        .repartitionByRange("high", "low")
    )
    return partitioned_edges.mapInArrow(_contract_partition, "high long, low long")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(
            np.stack([column.to_numpy() for column in batch.columns]).astype(np.int64)
        )
        num_edges += batch.num_rows
        if num_edges >= EDGES_IN_MEMORY:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x n edge array into edges from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_non_root], nodes[parent[is_non_root]]], names=["high", "low"]
    )
