"""Distributed connected components of an undirected graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import column_to_numpy
from chandlery.llm.skew import salted_join
from chandlery.runtime import checkpointed

EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, links_in_memory: int = 1_000_000
) -> DataFrame:
    """Given undirected (``node``, ``parent``) edges, return each node with its component's minimum id as ``parent``.

    Component roots are omitted from the output. Each iteration runs union-find within every partition and then
    applies pointer jumping, so the number of iterations is logarithmic in the component diameter. A task
    buffers at most about ``links_in_memory`` edges, regardless of component size.
    """
    edges = edges.where("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node", "parent")
        forest = checkpointed(
            by_node.mapInArrow(
                lambda batches: _contract_edges(batches, links_in_memory), EDGE_SCHEMA
            )
        )
        junctions = checkpointed(_find_junctions(forest))
        if junctions.where("grandparent IS NOT NULL").isEmpty():
            return forest
        with_grandparents = salted_join(forest, junctions, "parent")
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over array indices and return the updated roots after merging each ``left``/``right`` pair.

    The root of a set is its smallest index.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _find_junctions(forest: DataFrame) -> DataFrame:
    """Return the child count and minimum parent of each node that has children or multiple parents."""
    parent_edges = forest.select(
        F.col("node").alias("parent"), F.col("parent").alias("above")
    )
    endpoints = parent_edges.unionByName(
        forest.select("parent"), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("parent").agg(
        F.min("above").alias("grandparent"),
        F.count("above").alias("parents"),
        F.count_if(F.isnull("above")).alias("size"),
    )
    return node_stats.where("size > 0 OR parents > 1").drop("parents")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_in_memory: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(
            np.stack([column_to_numpy(batch, "node"), column_to_numpy(batch, "parent")])
        )
        if sum(edges.shape[1] for edges in buffer) >= links_in_memory:
            star_edges = _to_star_edges(np.hstack(buffer))
            # The last node may have more edges in the next batch, so carry its edge over to merge with them.
            buffer = [star_edges[:, -1:]]
            yield pa.record_batch(list(star_edges[:, :-1]), ["node", "parent"])
    if buffer:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to its component's minimum id, sorted by node."""
    ids, indices = np.unique(edges.ravel(), return_inverse=True)
    parents = ids[union_sets(np.arange(len(ids)), *indices.reshape(2, -1))]
    return np.stack([ids, parents])[:, ids != parents]
