"""Assign rows to shards by consistent hashing with bounded loads, using only DataFrame operations.

Each shard has many virtual nodes on a ring of 64-bit hashes, and a key maps to the next node
clockwise. If that node's shard is full, the key overflows to the next node with spare capacity.
This bounds the load for any key distribution, and adding a shard moves few keys other than those
assigned to it.

All keys between two nodes follow the same probe sequence. Overflow can therefore be planned from
one count per node, and a row's rank on the ring is enough to determine its shard.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import unpack_row, pack_row
from tillhouse.operators.ranking import add_row_number

VIRTUAL_NODES = 256


class ShardRange(NamedTuple):
    """Maps rows from ``first_rank`` up to the next range to a shard, starting at ``first_slot``."""

    first_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Total capacity is ``1 + slack`` times the row count, split evenly across shards. With no slack,
    shard sizes differ by at most one; with slack, fewer keys overflow to another node.

    Rows with duplicate or null keys each get their own slot and overflow like any other row. All
    input columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced.
    Empty input produces empty output.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    node_hashes, node_shards = build_hash_ring(df.sparkSession, n_shards, virtual_nodes)
    # The content hash makes the order deterministic; the partition id limits skew from duplicates.
    hashed = df.select(
        pack_row(),
        F.xxhash64(key).alias("point"),
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    ranked = add_row_number(hashed, ["point", "content", "origin"], "number")

    arcs = ranked.groupBy(_count_below(node_hashes, F.col("point"))).count()
    counts_by_arc = dict(arcs.collect())
    arc_counts = [counts_by_arc.get(arc, 0) for arc in range(len(node_hashes) + 1)]
    plan = plan_overflow(
        arc_counts, node_shards, shard_capacities(sum(arc_counts), n_shards, slack)
    )

    rank = F.col("number") - 1
    range_index = _count_below([entry.first_rank for entry in plan], rank + 1) - 1
    shard = F.get(_array_literal([entry.shard for entry in plan]), "stretch").cast(
        "int"
    )
    slot_offset = F.get(
        _array_literal([entry.first_slot - entry.first_rank for entry in plan]),
        "stretch",
    )
    assigned = ranked.withColumn("stretch", range_index)
    assigned = assigned.withColumns({"shard": shard, "slot": rank + slot_offset})
    return unpack_row(assigned, "shard", "slot")


def build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted virtual node hashes and their shards. Adding shards never moves a node."""
    shard = F.floor(F.col("id") / virtual_nodes)
    replica = F.col("id") % virtual_nodes
    nodes = spark.range(n_shards * virtual_nodes, numPartitions=1)
    nodes = sorted(nodes.select(F.xxhash64(shard, replica), shard).collect())
    return [node_hash for node_hash, _ in nodes], [shard_id for _, shard_id in nodes]


def shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def plan_overflow(
    arc_counts: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[ShardRange]:
    """Assign each arc's rows to shards, probing clockwise for spare capacity.

    ``arc_counts`` holds the row count of the arc before each node, followed by the count past the
    last node, which wraps around. All arcs advance one node per round, so a shard accepts its own
    keys before any overflow.
    """
    start_ranks = accumulate(arc_counts, initial=0)
    pending = [
        (node, *arc)
        for node, arc in enumerate(zip(start_ranks, arc_counts, strict=False))
    ]
    loads = [0] * len(capacities)
    plan = []
    while pending:
        overflow = []
        for node, first_rank, count in pending:
            shard = node_shards[node % len(node_shards)]
            n_assigned = min(count, capacities[shard] - loads[shard])
            if n_assigned:
                plan.append(ShardRange(first_rank, shard, loads[shard]))
                loads[shard] += n_assigned
            if n_assigned < count:
                overflow.append((node + 1, first_rank + n_assigned, count - n_assigned))
        pending = overflow
    return sorted(plan)


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from one JSON string, because thousands of ``lit`` calls are slow."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` less than ``value`` using binary search."""
    sorted_array = _array_literal(sorted_values)
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step.cast("int")
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)
