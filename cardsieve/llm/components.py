"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from cardsieve.llm.steps import materialize
from cardsieve.llm.tasks import Batches, map_partitions

EDGE_SCHEMA = "node bigint, other bigint"

# Maximum number of edges a task buffers at a time (16 MB).
MAX_EDGES_PER_TASK = 1 << 20


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite edges so that each node points to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "other": nodes[parent[is_child]]})


def contract_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract ``(2, n)`` edge arrays into star graphs, flushing whenever the buffer exceeds ``MAX_EDGES_PER_TASK``."""
    buffer, n_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered > MAX_EDGES_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _contract_partition(batches: Batches) -> Batches:
    return contract_edges(
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""
    nodes = array("node", "other")
    candidates = edges.select(
        nodes.alias("ends"), explode(nodes).alias("node")
    ).withColumn("choice", explode("ends"))
    return candidates.groupBy("node").agg(
        min_by("choice", xxhash64("choice", lit(seed))).alias("component")
    )


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes keep their own id."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_name")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the id of a member node) for each endpoint of the undirected ``edges``.

    While the graph has more than ``task_links`` edges, nodes with the same leader are merged, which shrinks it by
    a constant factor. Neighbours are only combined through an aggregation, so high-degree nodes do not cause skew.
    The remaining graph is processed in a single task.
    """
    edges, leaders = materialize(edges), []
    while edges.count() > min(task_links, MAX_EDGES_PER_TASK):
        leaders.append(materialize(_elect_leaders(edges, len(leaders))))
        merged = map_to_components(
            materialize(map_to_components(edges, "node", leaders[-1])),
            "other",
            leaders[-1],
        )
        edges = materialize(
            map_partitions(
                merged.filter("node != other").distinct(),
                _contract_partition,
                EDGE_SCHEMA,
            )
        )
    star_edges = map_partitions(edges.coalesce(1), _contract_partition, EDGE_SCHEMA)
    members = star_edges.select(
        explode(array("node", "other")).alias("node"), col("other").alias("component")
    )
    components = materialize(members.distinct())
    for round_leaders in reversed(leaders):
        components = materialize(
            map_to_components(round_leaders, "component", components).select(
                "node", "component"
            )
        )
    return components
