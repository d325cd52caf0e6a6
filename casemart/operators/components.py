"""Connected components for graphs of any diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from casemart.operators.lookup import lookup_join
from casemart.workspace import checkpoint_eagerly

# Maximum number of edges that one task reduces at a time: 32 MB of node IDs.
EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each bigint `node` to its `root`, the smallest node ID in its component.

    Roots, including isolated nodes, are omitted. Each task first reduces its own edges to a
    forest. If the graph is still too large for one task, it then goes through the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    whose iteration count is polylogarithmic in the number of nodes.
    """
    edges = checkpoint_eagerly(
        _reduce_edges(edges.toDF("node", "root"), edges_per_task)
    )
    while edges.count() > edges_per_task:
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))
        edges = checkpoint_eagerly(_reduce_edges(edges, edges_per_task).distinct())
    return _reduce_edges(edges.coalesce(1), edges_per_task)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    updated_edges = lookup_join(edges, min_neighbours, ["root"]).withColumn(
        "root", coalesce("least", "root")
    )
    return checkpoint_eagerly(updated_edges.drop("least").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return lookup_join(edges, min_neighbours, ["node"]).select(
        source_node.alias("node"), col("least").alias("root")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has a parent."""
    roles = edges.select("node", lit(1).alias("roots"), lit(0).alias("is_root"))
    roles = roles.union(edges.select("root", lit(0), lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.where(col("roles") > 1).isEmpty()


def _reduce_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Reduce each chunk to at most one edge from each node to a smaller one, preserving connectivity."""

    def reduce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield local_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield local_components(pa.Table.from_batches(buffer))

    return edges.mapInArrow(reduce_chunks, "node bigint, root bigint")


def local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each non-root `node` to its `root`, the smallest node in its component, within one task.

    Uses union-find with path compression, merging larger roots into smaller ones until convergence.
    """
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while not np.array_equal(*root[endpoints]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[has_parent], "root": nodes[root[has_parent]]})
