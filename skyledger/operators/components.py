"""Connected components of a graph of any size and diameter."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from skyledger.scratch import materialise

# Maximum number of edges a task holds in memory at once (16 MB of ids).
CHUNK_EDGES = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Assign a ``component`` id to each ``node`` of an undirected ``src``-``dst`` edge list.

    Each task first contracts the edges in its range partition, leaving only cross-partition edges.
    These are eliminated by randomised contraction (Bögeholz, Brand and Todor, 2020) in an
    expected logarithmic number of iterations.
    """
    partitioned_edges = edges.select("src", "dst").repartitionByRange("src", "dst")
    local_labels = materialise(
        _contract_chunks(partitioned_edges, chunk_edges), "stars"
    )
    mappings = [local_labels.groupBy("node").agg(F.min("component").alias("component"))]
    cross_edges = local_labels.join(
        mappings[0].withColumnRenamed("component", "src"), "node"
    )
    cross_edges = _deduplicate_edges(cross_edges.withColumnRenamed("component", "dst"))

    while not cross_edges.isEmpty():
        mapping = materialise(
            _map_to_min_neighbour(cross_edges, seed=len(mappings)), "contraction"
        )
        for key in ("src", "dst"):
            lookup = mapping.withColumnRenamed("node", key)
            cross_edges = (
                cross_edges.join(lookup, key)
                .drop(key)
                .withColumnRenamed("component", key)
            )
        cross_edges = _deduplicate_edges(cross_edges)
        mappings.append(mapping)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_labels = labels.selectExpr("node AS component", "component AS onward")
        joined = mapping.join(next_labels, "component", "left")
        labels = joined.selectExpr("node", "coalesce(onward, component) AS component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return materialise(
        edges.where("src != dst").selectExpr(*endpoints).distinct(), "links"
    )


def _map_to_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by a seeded hash."""
    return (
        edges.selectExpr("explode(array(src, dst)) AS node", "array(src, dst) AS ends")
        .selectExpr("node", "explode(ends) AS candidate")
        .groupBy("node")
        .agg(min_by("candidate", xxhash64(lit(seed), "candidate")).alias("component"))
    )


def _contract_chunks(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Find the components within each chunk of edges, returning one row per node per chunk."""
    return edges.mapInArrow(
        partial(_label_chunks, chunk_edges), "node long, component long"
    )


def _label_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_edges:
            yield _label_components(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _label_components(pa.Table.from_batches(buffer))


def _label_components(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorised union-find: link each edge's higher root to the lower, then compress paths."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(indices, 2)
    parent = np.arange(len(nodes))
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return pa.record_batch({"node": nodes, "component": nodes[parent]})
