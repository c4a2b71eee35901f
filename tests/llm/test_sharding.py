"""Check consistent-hash sharding against a reference that probes the ring one key at a time."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, get_physical_plan, stored_plans
from tests.llm.corpora import make_df, make_edge_case_docs, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, shard_capacities, build_hash_ring


def keys(spark, count):
    return spark.range(count).toDF("doc_id")


def collect_shard_assignments(df):
    return dict(df.select("doc_id", "shard").collect())


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert set(shard_sizes) <= set(range(num_shards))
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert_rows([(row.shard, row.slot) for row in rows], expected_slots)


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_assigns_each_key_to_first_node_with_capacity(spark, as_if_large, slack):
    node_hashes, node_shards = build_hash_ring(spark, 7, 4)
    hashed_keys = sorted(
        keys(spark, 900).select(F.xxhash64("doc_id"), "doc_id").collect()
    )
    remaining_capacity = shard_capacities(900, 7, slack)
    expected = {}
    overflow_count = 0
    for step in range(len(node_hashes)):
        for key_hash, key in hashed_keys:
            shard = node_shards[
                (bisect_left(node_hashes, key_hash) + step) % len(node_hashes)
            ]
            if key not in expected and remaining_capacity[shard]:
                expected[key] = shard
                remaining_capacity[shard] -= 1
                overflow_count += step > 0
    assert overflow_count
    assert (
        collect_shard_assignments(
            assign_shards(keys(spark, 900), 7, slack=slack, virtual_nodes=4)
        )
        == expected
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    before, after = (
        collect_shard_assignments(assign_shards(keys(spark, 30_000), count))
        for count in (24, 25)
    )
    assert sum(before[key] != after[key] for key in before) < 0.1 * len(before)
    before, after = (
        collect_shard_assignments(assign_shards(keys(spark, 9000), n, slack=1.0))
        for n in (24, 25)
    )
    assert {after[key] for key in before if before[key] != after[key]} == {24}


def test_balances_hot_key_and_edge_case_rows_and_preserves_columns(spark):
    rows = (
        make_edge_case_docs(0, "text")
        + 300 * [(7, "copy")]
        + [(None, str(n)) for n in range(200)]
    )
    docs = with_conflicting_columns(make_df(spark, rows)).withColumn(
        "Shard", F.lit("replaced")
    )
    actual = assign_shards(docs, 24)
    assert actual.dtypes == [*docs.dtypes[:-1], ("shard", "int"), ("slot", "bigint")]
    assert_rows(actual.select("doc_id", "text"), rows)
    assert_balanced_and_contiguous(actual.collect(), 24)
    assert_rows(assign_shards(docs.repartition(5, "text"), 24), actual.collect())


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_df(spark, []), 0)


def test_ring_shards_balances_sample_data_without_python_udfs(spark, sample_dir):
    with stored_plans() as plans:
        actual = queries.ring_shards(spark, sample_dir)
    assert actual.count() == queries.read_table(spark, sample_dir, "documents").count()
    assert_balanced_and_contiguous(actual.collect(), 24)
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans[""], get_physical_plan(actual)]
    )
