"""Compute connected components by iterative graph contraction, bounding the edges each task holds in memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import materialize_and_join
from millrace.scratch import materialize

EDGES_PER_TASK = 500_000


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``(left, right)`` and the smallest node in each one's component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _local_roots(
    edges: DataFrame, num_partitions: int, links_per_task: int
) -> DataFrame:
    """Compute ``(node, root)`` within each partition. A node that spans partitions can have several roots."""

    def compute_roots(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        return pa.record_batch(
            [*local_connected_components(table["a"].to_numpy(), table["b"].to_numpy())],
            ["node", "root"],
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * links_per_task:
                yield compute_roots(buffer)
                buffer = []
        if buffer:
            yield compute_roots(buffer)

    # Partition by the larger endpoint to avoid skew: a large component's root is the smaller endpoint of its edges.
    max_endpoint = F.greatest("a", "b")
    partitioned = edges.repartition(
        num_partitions, F.pmod(F.xxhash64(max_endpoint), F.lit(num_partitions**2))
    )
    return partitioned.sortWithinPartitions(max_endpoint).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for undirected ``edges (a, b)``, where ``root`` is the component's smallest node.

    Each iteration contracts partition-local components to their roots, then connects roots that share a
    node. Node IDs should be hashes: with randomly ordered IDs, the iteration count is logarithmic in the
    length of the longest path. Every iteration is materialized to the shared checkpoint directory.
    """
    root_mappings = []
    edges = materialize(edges, "links")
    while edge_count := edges.count():
        local_roots = materialize(
            _local_roots(edges, math.ceil(edge_count / links_per_task), links_per_task),
            "roots",
        )
        # A node has at most one root from each task.
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("root"), F.collect_set("root").alias("others")
        )
        root_mappings.append(roots.select("node", "root"))
        root_edges = roots.select(
            F.col("root").alias("a"), F.explode("others").alias("b")
        ).filter("a <> b")
        edges = materialize(root_edges, "links")
    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        joined = materialize_and_join(
            mapping, roots.toDF("root", "final"), ["root"], "node"
        )
        roots = joined.select("node", F.coalesce("final", "root").alias("root"))
    return roots
