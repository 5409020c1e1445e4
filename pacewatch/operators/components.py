"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the node with the lowest hash among itself and its neighbours.
The graph is expected to shrink by a constant factor per iteration regardless of its shape, so a
long path needs a logarithmic number of iterations, each cheaper than the last.

Each task also resolves the components of its local edges. This avoids the many final iterations
in which the graph is too small to justify a shuffle.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from pacewatch.schemas import LONG, build_schema
from pacewatch.sources.scratch import checkpoint_reliably

# At Spark's default Arrow batch size, a task holds 500,000 edges in memory at a time.
BATCHES_PER_CHUNK = 50

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its connected ``component``.

    ``edges`` must have two non-null columns of the same primitive or flat struct type, and is
    read twice. Each component is labelled with an arbitrary one of its nodes.
    """
    edges = edges.toDF("a", "b")
    mappings = []
    for seed in itertools.count():
        # Checkpoint the mapping so Spark can split a high-degree node's edges across tasks.
        mappings.append(checkpoint_reliably(_find_representatives(edges, seed)))
        edges = checkpoint_reliably(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    # Compose the mappings from the smallest graph up so the full node list is joined only once.
    labels = mappings.pop()
    for representatives in reversed(mappings):
        final_labels = labels.toDF("leader", "final")
        labels = representatives.join(final_labels, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``: the lowest-ranked node reachable within any one chunk."""
    node_type = edges.schema["a"].dataType
    ranks = [xxhash64(lit(seed), end).alias(f"rank_{end}") for end in ("a", "b")]
    candidates = edges.select("a", "b", *ranks).mapInArrow(
        _find_local_representatives,
        build_schema(node=node_type, rank=LONG, leader=node_type),
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-ranked node in its local component."""
    while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_tables(
            pa.table({"node": edges[end], "rank": edges[f"rank_{end}"]})
            for end in ("a", "b")
        )
        # Assign node IDs in rank order, using the node's fields to resolve hash collisions.
        fields = endpoints.select(["node"]).flatten().columns
        codes = [field.combine_chunks().dictionary_encode().indices for field in fields]
        _, unique_indices, node_ids = np.unique(
            np.column_stack([endpoints["rank"], *codes]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints.take(unique_indices)
        roots = nodes.take(label_components(*node_ids.reshape(2, -1), len(nodes)))
        candidates = pa.table(
            {"node": nodes["node"], "rank": roots["rank"], "leader": roots["node"]}
        )
        yield from candidates.to_batches()


def label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the lowest node ID in its component.

    ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
