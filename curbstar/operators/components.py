"""Distributed connected components by iterative edge contraction.

Each task contracts its edges into local components, mapping every node to a root (``centre``). A
node in several local components connects their roots, and those edges form the next, much smaller
graph. Once no node has conflicting roots, labels are propagated back through the levels. The
result is correct for any partitioning, but co-locating neighbours minimises the iterations.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.operators.lookup import lookup
from curbstar.sources.scratch import checkpoint, stage

# Bounds task memory: larger partitions are contracted in chunks of this many edges.
EDGES_PER_PARTITION = 2_000_000

_STAR_SCHEMA = "node long, centre long, priority long"

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each ``node`` of the bigint edges ``a``-``b`` to the root node of its ``component``."""
    levels = []
    while True:
        # Sort so that a retried task produces the same chunks.
        sorted_edges = edges.select("a", "b").sortWithinPartitions("a", "b")
        local_roots = sorted_edges.mapInArrow(
            _make_edge_contractor(edges_per_piece), _STAR_SCHEMA
        )
        min_root = F.min_by("centre", "priority").over(Window.partitionBy("node"))
        local_roots = checkpoint(
            local_roots.select("node", "centre", min_root.alias("component"))
        )
        levels.append(local_roots.select("node", "component").distinct())
        conflicts = local_roots.filter(F.col("centre") != F.col("component"))
        if conflicts.isEmpty():
            break
        root_edges = conflicts.select(
            F.col("centre").alias("a"), F.col("component").alias("b")
        )
        edges = root_edges.distinct()

    labels = levels.pop()
    for level in reversed(levels):
        merged_labels = stage(labels.toDF("component", "merged"))
        labels = lookup(level, merged_labels, ["component"]).select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _make_edge_contractor(edges_per_piece: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        # An odd multiplier permutes the ids, so a path of ascending ids still halves in each step.
        priority, first_index, inverse_index = np.unique(
            endpoints * np.int64(0x61C8864680B583EB),
            return_index=True,
            return_inverse=True,
        )
        a, b = np.split(inverse_index, 2)
        parent = np.arange(len(priority))
        while (parent[a] != parent[b]).any():
            roots = parent[a], parent[b]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints[first_index]
        return pa.record_batch(
            {"node": nodes, "centre": nodes[parent], "priority": priority[parent]}
        )

    def contract_partition(batches: Batches) -> Batches:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_piece:
                yield contract_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield contract_chunk(chunk)

    return contract_partition
