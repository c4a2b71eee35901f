"""Test tables that are written incrementally in numbered batches."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.datasets import make_df
from tillhouse.errors import TillhouseError
from tillhouse.sources.batches import BatchTable, KeyedTable

SCHEMA = "key bigint, amount bigint"


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_id, row in [(0, (1, 1)), (1, (2, 2)), (1, (3, 3))]:
        table.write(make_df(spark, [row], SCHEMA), batch_id)
    assert_rows(table.read(), [(1, 1), (3, 3)])
    assert_rows(table.read(before=1), [(1, 1)])


def test_incomplete_batch_is_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.write(make_df(spark, [(1, 1)], SCHEMA), 0)
    Path(table.folder(1)).mkdir()
    Path(table.folder(1), "part-0.parquet").write_text("cut short for this test")
    assert table.next_batch() == 1
    assert_rows(table.read(), [(1, 1)])


def test_keyed_table_matches_reference_dict_across_batches_and_retries(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], parts=3)
    rng, expected = random.Random(1), {}
    for batch_id in range(11):
        changes = {
            key: rng.choice([None, batch_id])
            for key in rng.sample([None, *range(6)], 3)
        }
        for _ in range(1 + batch_id % 2):
            table.upsert(
                make_df(spark, list(changes.items()), SCHEMA),
                batch_id,
                F.isnull("amount"),
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows(table.read(), expected.items())
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) <= 3
    lookup_keys = make_df(spark, [(key,) for key in range(3)], "key bigint")
    assert_rows(
        table.read(matching=lookup_keys),
        [row for row in expected.items() if row[0] in range(3)],
    )


def test_keyed_table_deletes_only_its_own_superseded_files(spark, tmp_path):
    previous_writer, table = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], parts=2) for _ in range(2)
    )
    previous_writer.upsert(make_df(spark, [(1, 0), (2, 0)], SCHEMA), 0)
    for batch_id in range(1, 9):
        table.upsert(make_df(spark, [(1, batch_id)], SCHEMA), batch_id)
    retained_batches = {file.parents[1].name for file in tmp_path.rglob("*.parquet")}
    assert retained_batches == {f"batch={batch_id}" for batch_id in (0, 5, 6, 7, 8)}
    assert previous_writer.next_batch() == 9
    for before in (7, 8, 9):
        assert_rows(previous_writer.read(before), [(1, before - 1), (2, 0)])
    with pytest.raises(TillhouseError, match="too far past"):
        table.read(before=6)


def test_upserts_and_key_lookups_prune_partitions(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], parts=3)
    table.upsert(make_df(spark, [(key, 0) for key in range(300)], SCHEMA), 0)
    for batch_id in range(1, 5):
        table.upsert(make_df(spark, [(7, batch_id)], SCHEMA), batch_id)
        assert spark.read.parquet(f"{tmp_path}/batch={batch_id}").count() < 130
    (key_partition,) = tmp_path.glob("batch=1/part=*")
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != key_partition.name:
            file.write_text("damaged on purpose for this test")
    for max_broadcast_keys in (1, 0):
        monkeypatch.setattr(
            "tillhouse.sources.batches._MAX_BROADCAST_KEYS", max_broadcast_keys
        )
        assert_rows(table.read(matching=make_df(spark, [(7,)], "key bigint")), [(7, 4)])
