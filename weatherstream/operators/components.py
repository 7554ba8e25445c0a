"""Find the connected components of a graph of any size and diameter.

Each task contracts its partition of the edges in memory. The much smaller graph linking their
results is contracted recursively until no edges remain (local contraction; Łącki, Mirrokni and
Włodarczyk, 2018). Edges are range-partitioned by node ID, so few iterations are needed when
neighbours have nearby IDs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from weatherstream.operators.joins import lookup_join
from weatherstream.scratch import materialise

MAX_EDGES_PER_TASK = 500_000


def with_components(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a `component` ID, shared by connected nodes, to `df` (one row per `node`).

    Node IDs are 64-bit integers, and `edges` holds undirected pairs in columns `a` and `b`.
    """
    labels = _label_components(edges, depth=0)
    if labels is None:
        return df.withColumn("component", col(node))
    labelled_df = df.join(labels.withColumnRenamed("node", node), node, "left")
    return labelled_df.withColumn("component", coalesce("component", node))


def _label_components(edges: DataFrame, depth: int) -> DataFrame | None:
    """Return the `component` of each `node` in `edges`, or None if there are no edges."""
    edges = materialise(edges.select("a", "b"))
    num_edges = edges.count()
    if not num_edges:
        return None
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(num_edges / MAX_EDGES_PER_TASK))
    # Include both directions so each task sees all neighbours of the nodes in its range.
    partitioned_edges = (
        edges.union(edges.select("b", "a"))
        .coalesce(num_tasks)
        .repartitionByRange(num_tasks, "a", "b")
    )
    roots = partitioned_edges.mapInArrow(
        partial(_find_local_roots, depth), "node long, root long"
    )

    # A node has at most one root per task. Roots that share a node are linked in the next graph.
    roots_by_node = roots.groupBy("node").agg(collect_set("root").alias("roots"))
    parents = materialise(roots_by_node.coalesce(num_tasks)).withColumn(
        "parent", array_min("roots")
    )
    root_edges = parents.select(explode("roots").alias("a"), col("parent").alias("b"))
    root_labels = _label_components(
        root_edges.filter("a != b").distinct().coalesce(num_tasks), depth + 1
    )
    if root_labels is None:
        return parents.select("node", col("parent").alias("component"))
    root_labels = materialise(root_labels.withColumnRenamed("node", "parent"))
    return lookup_join(
        parents.drop("roots"), root_labels, ["parent"], ["node"], "left"
    ).select("node", coalesce("component", "parent").alias("component"))


def _find_local_roots(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the root of its connected component within one partition."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1)
    # Choose roots by a hash order that is shared by all tasks, independent of the graph and
    # reseeded every iteration. This shrinks the graph geometrically regardless of its shape.
    _, first_indices, ranks = np.unique(
        _mix64(endpoints.ravel(), depth), return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    left, right = ranks.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def _mix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, based on the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(seed)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed
