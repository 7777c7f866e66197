"""Compute the connected components of a graph with 64-bit node IDs by iterative contraction.

Each iteration reduces a partition's edges to star graphs, then merges every node into its smallest neighbour.
Node IDs are hashed first, so that even a long path loses a fraction of its nodes in each iteration.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.operators.joins import LookupTable
from hextrail.scratch import checkpoint

EDGES_SCHEMA = "one bigint, other bigint"
_EDGE_BATCH_SIZE = 1 << 20


def with_connected_component(
    nodes: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` ID to distinct nodes. Nodes connected by a path in ``edges`` share the same ID."""
    # Hashing a single 64-bit value is a bijection, so hashed node IDs cannot collide.
    edges = _sparsify_edges(
        edges.select(F.xxhash64("one").alias("one"), F.xxhash64("other").alias("other"))
    )
    labels = edges.select(F.explode(F.array("one", "other")).alias("name")).distinct()
    labels = labels.withColumn("component", F.col("name"))
    while not edges.isEmpty():
        mapping = LookupTable(
            edges.groupBy(F.col("one").alias("moved")).agg(
                F.min("other").alias("into")
            ),
            ["moved"],
        )
        labels = checkpoint(_relabel_nodes(labels, "component", mapping))
        edges = _sparsify_edges(
            _relabel_nodes(_relabel_nodes(edges, "one", mapping), "other", mapping)
        )
    labelled = nodes.withColumn("name", F.xxhash64(node_column)).join(
        labels, "name", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "name")).drop(
        "name"
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    joined = mapping.join(df.withColumn("moved", F.col(column)), df.columns, "left")
    return joined.withColumn(column, F.coalesce("into", column)).select(*df.columns)


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edge set while preserving connectivity. Every output edge has ``one`` > ``other``."""
    return checkpoint(
        edges.filter("one <> other").distinct().mapInArrow(as_stars, EDGES_SCHEMA)
    )


def as_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert bounded chunks of edges to star graphs that link each node to its smallest reachable node."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(np.concatenate(buffered, axis=1))
            buffered, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.concatenate(buffered, axis=1))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"one": nodes[is_leaf], "other": nodes[parent[is_leaf]]})
