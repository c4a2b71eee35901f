"""Tests for streaming jobs with out-of-order data, late rows and failures before checkpoint commit."""

import random
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows
from tests.datasets import (
    make_edge_case_tables,
    csv_record,
    event,
    make_df,
    write_csv_files,
    write_table,
)
from tests.faults import stopping
from tests.plain_kmeans import squared_distances, z_scores
from tillhouse.errors import TillhouseError
from tillhouse.plans.dimension import replace_dimension
from tillhouse.queries import common_sql as sql
from tillhouse.queries import streams
from tillhouse.queries.inputs import ShopDataset
from tillhouse.settings import SEGMENT_NAMES
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.alerts import PriceAlerts
from tillhouse.streaming.ingest import (
    DimensionIngest,
    FileIngest,
    LineIngest,
    WarehouseIngest,
)
from tillhouse.streaming.replay import replay
from tillhouse.streaming.segments import AdaptiveSegments, SegmentScoring
from tillhouse.streaming.totals import (
    HourlyEventCounts,
    StreamingDailySales,
    StreamingUserActivity,
)
from tillhouse.streaming.visits import StreamingVisits


def run_stream_to_completion(job, input_dir):
    job.start(job.watch(str(input_dir))).awaitTermination()


def delete_checkpoint_commit(job, batch_id):
    """Delete a batch's commit file to simulate a crash between the sink write and the commit."""
    for commit_file in Path(job.path("checkpoint"), "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    ("kind", "table", "expected"),
    [
        (LineIngest, "event_csv_lines", streams.STREAM_INGEST_EVENT_LINES_SQL),
        (WarehouseIngest, "shop_events", streams.STREAM_WAREHOUSE_FEED_SQL),
        (DimensionIngest, "product_catalog", streams.STREAM_PRODUCT_DIMENSION_SQL),
        (HourlyEventCounts, "shop_events", streams.STREAM_HOURLY_EVENT_MIX_SQL),
        (StreamingDailySales, "shop_events", streams.STREAM_DAILY_SALES_SQL),
        (StreamingUserActivity, "shop_events", streams.STREAM_USER_ACTIVITY_SQL),
        (StreamingVisits, "shop_events", streams.STREAM_USER_VISITS_SQL),
        (PriceAlerts, "event_delivery", streams.STREAM_PRICE_ALERTS_SQL),
        (SegmentScoring, "event_delivery", streams.STREAM_SEGMENT_SCORING_SQL),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_output_is_unaffected_by_out_of_order_rows_and_batch_replay(
    spark, warehouse, awkward_dir, tmp_path, kind, table, expected
):
    shop = ShopDataset(spark, awkward_dir)
    input_dir = tmp_path / "inbox"
    rows = make_edge_case_tables()[table]
    random.Random(8).shuffle(rows)
    if kind is WarehouseIngest:
        replace_dimension(warehouse, shop.catalog())
    if table == "event_delivery":
        kind(warehouse).prepare(shop.events())
        kind(warehouse).prepare(shop.delivery())
    for batch_id in (0, 1):
        write_table(input_dir / f"{batch_id}.parquet", rows[batch_id::3], table)
        run_stream_to_completion(kind(warehouse), input_dir)
    delete_checkpoint_commit(kind(warehouse), 1)
    write_table(input_dir / "2.parquet", rows[2::3], table)
    run_stream_to_completion(kind(warehouse), input_dir)
    assert_matches_sql(kind(warehouse).read(), expected, awkward_dir)


@pytest.mark.parametrize("kind", [StreamingDailySales, StreamingUserActivity])
def test_deduplicates_without_stateful_operators(warehouse, tmp_path, kind):
    write_table(tmp_path / "inbox/0.parquet", 50_000 * [event()])
    job = kind(warehouse)
    query = job.start(job.watch(str(tmp_path / "inbox")))
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert job.read().first()[1] == 1


def test_late_event_merges_two_visits(warehouse, tmp_path):
    times = [
        datetime(2022, 10, 1, *hour_minute)
        for hour_minute in ((10, 0), (11, 0), (10, 30), (9, 45))
    ]
    job = StreamingVisits(warehouse)
    input_dir = tmp_path / "inbox"
    write_table(input_dir / "0.parquet", [event(str(time)) for time in times[:2]])
    run_stream_to_completion(job, input_dir)
    assert job.read().count() == 2
    write_table(
        input_dir / "1.parquet", [event(str(time), "view") for time in times[2:]]
    )
    run_stream_to_completion(job, input_dir)
    assert_rows(job.read(), [(1, times[3], times[1], 4, 2)])


def test_csv_files_are_ingested_exactly_once_with_line_numbers(warehouse, tmp_path):
    job = FileIngest(warehouse)
    input_dir = tmp_path / "inbox"
    # The malformed record is synthetic test data.
    write_csv_files(
        input_dir / "monday",
        {"a [1].csv": [csv_record(event()), "damaged"], "note.txt": ["x"]},
    )
    run_stream_to_completion(job, input_dir)
    delete_checkpoint_commit(job, 0)
    write_csv_files(input_dir / "tuesday", {"b.csv": [csv_record(event())]})
    run_stream_to_completion(job, input_dir)
    expected = [("a [1].csv", 2, *event()), ("b.csv", 2, *event())]
    assert_rows(job.events.read().drop("folder"), expected)
    assert_rows(
        job.quarantine.read().drop("folder"), [("a [1].csv", 3, "damaged", "malformed")]
    )


def test_multi_file_table_is_replayed_in_place(warehouse, tmp_path):
    rows = [(1, 5, "a", "b"), (None, 1, "a", "b"), (1, 4, None, None), (1, 6, "a", "b")]
    for i, row in enumerate(rows):
        write_table(
            tmp_path / "catalog" / f"part-{i}.parquet", [row], "product_catalog"
        )
    job = DimensionIngest(warehouse)
    assert_rows(replay(str(tmp_path / "catalog"), job), [rows[2]])
    assert_rows(job.quarantine.read(), [rows[1]])
    assert job.quarantine.batches() == [0, 1, 2]
    assert not Path(job.path("inbox")).exists()


@pytest.mark.parametrize("kind", [PriceAlerts, SegmentScoring, AdaptiveSegments])
def test_job_fails_to_start_without_required_history(warehouse, tmp_path, kind):
    with pytest.raises(TillhouseError, match="prepare"):
        run_stream_to_completion(kind(warehouse), tmp_path)


def test_centroids_update_when_customer_features_change(spark, warehouse, tmp_path):
    old_views = [event("2022-10-02 12:00:00", "view", user=user) for user in range(10)]
    purchases = [
        event("2023-02-28 12:00:00", price=10, user=user) for user in range(10, 15)
    ]
    repeat_purchases = [
        event("2023-03-11 12:00:00", price=30, user=user) for user in range(10, 15)
    ]
    job = AdaptiveSegments(warehouse)
    job.prepare(make_df(spark, old_views + purchases), k=2)
    write_table(
        tmp_path / "inbox/0.parquet",
        [*repeat_purchases, *purchases, event("2999-01-01", user=None)],
    )
    run_stream_to_completion(job, tmp_path / "inbox")
    actual = job.read().select(
        "step", "segment", "customers", "mean_recency_days", "mean_monetary"
    )
    expected = [
        (0, "Gold customers", 5, 1.0, 10.0),
        (0, "Silver customers", 10, 150.0, 0.0),
        (1, "Gold customers", 5, 0.0, 40.0),
        (1, "Silver customers", 10, 160.0, 0.0),
    ]
    assert_rows(actual, expected)


def test_same_day_batches_update_centroids_incrementally(spark, tmp_path):
    history = [
        event("2023-02-28", price=user, user=user) for user in (1, 2, 3, 101, 102, 103)
    ]
    new_events = [
        event("2023-03-01 13:00:00", price=100, user=1),
        event("2023-03-01 14:00:00", price=4, user=4),
        event("2023-03-01 15:00:00", price=1, user=1),
    ]

    def run_batches(batches):
        run_dir = tmp_path / str(len(batches))
        job = AdaptiveSegments(Warehouse(spark, str(run_dir)))
        job.prepare(make_df(spark, history), k=2)
        with stopping(AdaptiveSegments, "_full_step", lambda *args: True):
            for batch_id, rows in enumerate(batches):
                write_table(run_dir / f"inbox/{batch_id}.parquet", rows)
                run_stream_to_completion(job, run_dir / "inbox")
        return job.read().filter(f"step = {len(batches)}").drop("step")

    one_batch = run_batches([new_events])
    two_batches = run_batches([new_events[:2], new_events[1:]])
    assert_rows(one_batch.select("customers", "mean_monetary"), [(3, 3.0), (4, 102.0)])
    assert_rows(two_batches, one_batch.collect())


def test_last_adaptive_step_matches_full_kmeans_iteration(spark, data_dir):
    steps = (
        streams.stream_adaptive_segments(spark, data_dir)
        .orderBy("step", "cluster")
        .collect()
    )
    prior_day_steps = [row for row in steps if row.as_of < steps[-1].as_of]
    old_centroids, new_centroids = (
        np.array(
            [(row.recency_z, row.frequency_z, row.monetary_z) for row in rows[-4:]]
        )
        for rows in (prior_day_steps, steps)
    )
    ctes = f"WITH {sql.RFM}, {sql.MERGED}, {sql.rfm_cte('latest', 'merged', steps[-1].as_of)}"
    history, latest = (
        np.array(
            fetch_sql_rows(f"{ctes} SELECT * EXCLUDE user_id FROM {name}", data_dir),
            dtype=float,
        )
        for name in ("rfm", "latest")
    )
    points = z_scores(latest, history)
    labels = squared_distances(points, old_centroids).argmin(axis=1)
    assert [row.customers for row in steps[-4:]] == np.bincount(
        labels, minlength=4
    ).tolist()
    for cluster in set(labels):
        assert np.allclose(
            new_centroids[cluster], points[labels == cluster].mean(axis=0)
        )
    assert {row.segment for row in steps[-4:]} == set(SEGMENT_NAMES)


def test_adaptive_segments_are_empty_for_empty_input(spark, empty_dir):
    assert streams.stream_adaptive_segments(spark, empty_dir).isEmpty()
