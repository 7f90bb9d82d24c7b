"""Compute connected components from edges between documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.operators.graphs import find_connected_components
from litcurate.operators.joins import lookup_join
from litcurate.scratch import measure

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node long, neighbour long"


def _to_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite the edges so each node points directly to the smallest node in its component."""
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(edges).columns]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "neighbour": nodes[root]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def components(edges: DataFrame) -> DataFrame:
    """Return `(doc_id, component)` for each document connected to one with a smaller id.

    Edges are first contracted in memory in bounded chunks, which eliminates most iterations of
    the distributed algorithm.
    """
    edges, metrics = measure(edges.toDF("node", "neighbour"), edges=F.count("*"))
    partitioned_edges = edges.repartition(
        max(1, math.ceil(metrics["edges"] / EDGES_PER_TASK))
    )
    contracted_edges = partitioned_edges.mapInArrow(_contract_edges, _EDGE_SCHEMA)
    return find_connected_components(contracted_edges).toDF("doc_id", "component")


def with_component(df: DataFrame, known_components: DataFrame) -> DataFrame:
    """Add each row's `component` from `known_components`, defaulting to its own `doc_id`."""
    joined = lookup_join(df, known_components, ["doc_id"], "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
