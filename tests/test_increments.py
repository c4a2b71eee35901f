"""Tests that replayed or interrupted incremental loads match a full recomputation."""

import math
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.datasets import make_edge_case_events, event, make_df, month
from tests.faults import InjectedFailure, stopping
from tillhouse.analytics.customers import customer_metrics
from tillhouse.analytics.sales import average_price, daily_totals
from tillhouse.errors import IntegrityError
from tillhouse.plans.features import backfill_rfm_snapshots
from tillhouse.plans.increments import (
    CustomerMetricsTable,
    DailySalesTable,
    merge_delivery,
    preview_delivery,
)
from tillhouse.plans.maintenance import compact, remove_duplicates
from tillhouse.schemas import ENRICHED_EVENT_SCHEMA, EVENT_COLUMNS, PRODUCT_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.batches import KeyedTable
from tillhouse.sources.tables import Table, month_partition_filter

HISTORICAL_EVENTS = make_edge_case_events(seed=6, count=200)
INCOMING_EVENTS = (
    make_edge_case_events(seed=7, count=80, users=90) + HISTORICAL_EVENTS[::5]
)
ALL_EVENTS = list({*HISTORICAL_EVENTS, *INCOMING_EVENTS})


def test_merge_is_idempotent_and_preserves_existing_files(spark, warehouse):
    events = warehouse.events()
    products_df = make_df(spark, [(1, 2, "a.b", "acme")], PRODUCT_SCHEMA)
    events.create(ENRICHED_EVENT_SCHEMA)
    merge_delivery(events, make_df(spark, HISTORICAL_EVENTS), products_df)
    existing_files = set(events.read().inputFiles())
    for batch in (INCOMING_EVENTS[:30], INCOMING_EVENTS, INCOMING_EVENTS):
        merge_delivery(events, make_df(spark, batch), products_df)
    assert_rows(events.read().select(*EVENT_COLUMNS), ALL_EVENTS)
    assert existing_files < set(events.read().inputFiles())
    assert (
        preview_delivery(events, make_df(spark, INCOMING_EVENTS))
        .filter("new_events > 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("kind", "recompute"),
    [
        (
            DailySalesTable,
            lambda events_df: daily_totals(events_df).select("*", average_price()),
        ),
        (CustomerMetricsTable, customer_metrics),
    ],
)
def test_running_totals_are_correct_after_failed_upsert_and_replay(
    spark, warehouse, kind, recompute
):
    kind(warehouse).apply(make_df(spark, HISTORICAL_EVENTS))
    with stopping(KeyedTable, "upsert", lambda *args: True), pytest.raises(
        InjectedFailure
    ):
        kind(warehouse).apply(make_df(spark, INCOMING_EVENTS))
    expected_df = recompute(make_df(spark, ALL_EVENTS))
    for _ in range(2):
        kind(warehouse).apply(make_df(spark, INCOMING_EVENTS))
        actual_df = kind(warehouse).read().drop("added_purchases", "outcome")
        assert_rows(actual_df, expected_df.select(actual_df.columns).collect())


@pytest.fixture
def fragmented(spark, warehouse):
    """Create a table with five files for October and one each for November and undated events."""
    events = warehouse.events()
    rows = [event("2022-11-05"), event(None)]
    events.replace(make_df(spark, rows))
    for user_id in range(5):
        rows.append(event("2022-10-05", user=user_id))
        events.append(make_df(spark, rows[-1:]))
    return events, rows


def test_compaction_rewrites_only_fragmented_partitions(fragmented):
    events, rows = fragmented
    files_before = set(events.read().inputFiles())
    stats_df = compact(events).drop("bytes_before")
    assert_rows(
        stats_df, [(date(2022, 10, 1), 5, 1), (date(2022, 11, 1), 1, 1), (None, 1, 1)]
    )
    files_after = set(events.read().inputFiles())
    assert (len(files_after), len(files_after & files_before)) == (3, 2)
    assert_rows(events.read(), rows)
    compact(events)
    assert set(events.read().inputFiles()) == files_after
    compact(events, slack=0)
    assert not files_after & set(events.read().inputFiles())
    assert_rows(events.read(), rows)


def test_large_partition_is_compacted_to_target_file_size(spark, warehouse):
    events, target_bytes = warehouse.events(), 40_000
    rows = [
        event(f"2022-10-{1 + n % 28:02}", user=n**3, session=str(n**2))
        for n in range(12_000)
    ]
    events.replace(make_df(spark, rows).repartition(12))
    (stats,) = compact(events, target_bytes).collect()
    assert (
        1
        < stats.files_after
        <= math.ceil(stats.bytes_before / target_bytes)
        < stats.files_before
    )
    assert (
        max(file.length for file in events.data_files().collect()) <= 2 * target_bytes
    )
    assert_rows(events.read(), rows)


def test_compaction_aborts_if_rows_would_change(fragmented, monkeypatch):
    events, rows = fragmented
    monkeypatch.setattr(
        "tillhouse.plans.maintenance._in_few_files", lambda table, _: table.read()
    )
    with pytest.raises(IntegrityError, match="would change"):
        compact(events)
    assert_rows(events.read(), rows)


def test_interrupted_compaction_does_not_lose_data(spark, fragmented):
    def corrupt_october_partition(table, path, *args):
        if path == table.path:
            next(Path(path).glob("*=2022-10-01/*.parquet")).write_text(
                "cut short for this test"
            )
        return path == table.path

    events, rows = fragmented
    with stopping(Table, "_overwrite", corrupt_october_partition), pytest.raises(
        InjectedFailure
    ):
        compact(events)
    assert_rows(events.read(), rows)
    assert_rows(events.read(month_partition_filter([None, month(2022, 10)])), rows[1:])
    events.add_columns(ENRICHED_EVENT_SCHEMA)
    assert_rows(spark.read.parquet(events.path).select(*EVENT_COLUMNS), rows)


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        (
            remove_duplicates,
            (files, "rename", lambda *args: args[-1].endswith("/events")),
        ),
        (
            lambda events: compact(events, slack=0),
            (Table, "_overwrite", lambda table, path, *args: path == table.path),
        ),
    ],
)
def test_merge_succeeds_after_interrupted_rewrite(spark, warehouse, job, stop):
    events = warehouse.events()
    products_df = make_df(spark, [], PRODUCT_SCHEMA)
    events.create(ENRICHED_EVENT_SCHEMA)
    merge_delivery(events, make_df(spark, HISTORICAL_EVENTS), products_df)
    with stopping(*stop), pytest.raises(InjectedFailure):
        job(events)
    merge_delivery(events, make_df(spark, INCOMING_EVENTS), products_df)
    assert_rows(events.read().select(*EVENT_COLUMNS), ALL_EVENTS)


def test_backfill_overwrites_only_requested_snapshots(spark, warehouse):
    november = date(2022, 11, 1)
    december = date(2022, 12, 1)

    def backfill(event_times, snapshot_dates):
        table = backfill_rfm_snapshots(
            warehouse, make_df(spark, list(map(event, event_times))), snapshot_dates
        )
        return table.read().select("snapshot_date", "frequency")

    assert_rows(
        backfill(["2022-10-05"], [november, december]), [(november, 1), (december, 1)]
    )
    assert_rows(
        backfill(["2022-10-05", "2022-10-06"], [december]),
        [(november, 1), (december, 2)],
    )
    assert_rows(backfill(["2022-11-01"], [november]), [(december, 2)])
