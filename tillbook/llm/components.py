"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillbook.llm.batches import rebatch_by_group
from tillbook.llm.frames import distribute_package
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import save_table

EDGE_SCHEMA = "node bigint, parent bigint"
_EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the root (smallest node) of its component, returned as ``parent``.

    ``edges`` must come from ``build_star_edges``, so every edge points to a smaller node and each call
    emits at most one outgoing edge per node. Each iteration merges edges within a partition and
    redirects them to their grandparent (pointer jumping). Iterations are materialized to shared
    storage; their number is logarithmic in the length of the longest chain.
    """
    distribute_package(edges.sparkSession)
    while True:
        edges = save_table(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_edges, EDGE_SCHEMA)
        )
        unconverged = save_table(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        edges = lookup(edges, unconverged, "parent").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs to a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _merge_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["node"], _EDGES_PER_BATCH):
        yield build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, with their smallest parent. Empty for a star forest."""
    parent_edges = edges.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    return (
        parent_edges.unionByName(edges.select("parent"), allowMissingColumns=True)
        .groupBy("parent")
        .agg(F.min("grandparent").alias("grandparent"), count("*").alias("links"))
        .filter(col("grandparent").isNotNull() & (col("links") > 1))
        .drop("links")
    )
