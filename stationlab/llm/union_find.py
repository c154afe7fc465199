"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from stationlab.llm.batches import Batches, Columns, rebatch_columns, map_batches
from stationlab.lookup import LookupTable
from stationlab.session import checkpoint, checkpoint_and_measure

EDGE_SCHEMA = "node long, root long"
EDGE_BATCH_SIZE = 2**20
# More edges per task means more local merging and fewer shuffle iterations.
LINKS_PER_TASK = 2**16


def components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another, with its component's smallest node as ``root``.

    ``edges`` has two non-null long columns. In each iteration, tasks run union-find on their local
    edges and keep one edge per node. A shuffle by node then lets tasks merge the roots assigned to
    the same node, and roots that have a parent are replaced by it, which halves every path. Each
    task emits a node at most once, so high-degree nodes do not cause partition skew.
    """
    edges, num_edges = checkpoint_and_measure(edges, count("*"))
    edges = edges.coalesce(num_edges // LINKS_PER_TASK + 1)
    while True:
        # Task output depends on edge order, so checkpoint it before any shuffle.
        forest = checkpoint(map_batches(edges, _union_edges, EDGE_SCHEMA))
        roots = forest.select(col("root").alias("node"), "root")
        assignments = forest.union(roots).groupBy("node")
        assignments = assignments.agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        conflicts = assignments.filter(col("lowest") < col("highest"))
        parents = LookupTable(
            conflicts.select(col("node").alias("root"), "lowest"), ["root"]
        )
        if parents.is_empty:
            return assignments.select("node", col("lowest").alias("root"))
        updated_root = coalesce("lowest", "root").alias("root")
        edges = (
            parents.join(forest, "left")
            .select("node", updated_root)
            .repartition("node")
        )


def _union_edges(batches: Batches) -> Iterator[Columns]:
    """Run local union-find and yield an edge from each non-root node to its component's minimum."""
    columns = ([column.to_numpy() for column in batch.columns] for batch in batches)
    for edge_batch in rebatch_columns(columns, EDGE_BATCH_SIZE):
        nodes, endpoints = np.unique(np.concatenate(edge_batch), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_child = parent < np.arange(len(nodes))
        yield nodes[is_child], nodes[parent[is_child]]
