"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored
from tillhouse.operators.joins import lookup_join

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` (``a``, ``b``) must be materialised. Edges are partitioned evenly regardless of their
    endpoints, and each task reduces its partition to star graphs. If there are several partitions,
    every node merges into its neighbour with the lowest random priority and the contracted graph is
    solved recursively. The expected number of rounds is logarithmic, and a high-degree node's edges
    are never gathered into one task.
    """
    num_edges = edges.count()
    num_partitions = max(1, math.ceil(num_edges / edges_per_task))
    partitioned_edges = edges.select("a", "b").repartition(num_partitions)
    local_labels = stored(
        partitioned_edges.mapInArrow(
            _contract_local_components, "node long, component long"
        )
    )
    if num_partitions == 1:
        return local_labels

    star_edges = local_labels.toDF("a", "b")
    neighbours = star_edges.withColumn("node", F.explode(F.array("a", "b")))
    neighbours = neighbours.withColumn("near", F.explode(F.array("a", "b")))
    priority = F.xxhash64("near", F.lit(num_edges))
    representatives = stored(
        neighbours.groupBy("node").agg(F.min_by("near", priority).alias("component"))
    )
    contracted_edges = (
        relabel(relabel(star_edges, "a", representatives), "b", representatives)
        .filter("a <> b")
        .distinct()
    )
    labels = connected_components(stored(contracted_edges), edges_per_task)
    return stored(relabel(representatives, "component", labels))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their component labels. Unlabelled nodes are unchanged."""
    labelled_df = lookup_join(df, labels.toDF(column, "_label"), [column])
    return labelled_df.withColumn(column, F.coalesce("_label", column)).select(
        df.columns
    )


def _contract_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node reachable through this partition's edges."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
