"""Tests for warehouse updates, erasure and compaction, including recovery from partial failures."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows, stored_plans
from tests.datasets import event, make_df, write_dataset
from tests.faults import InjectedFailure, stopping
from tillhouse.analytics.customers import customer_metrics
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.increments import CustomerMetricsTable
from tillhouse.plans.update import ShopTables
from tillhouse.queries import increments, streams, upkeep
from tillhouse.queries.inputs import ShopDataset
from tillhouse.sources.tables import Table


def test_update_produces_same_report_after_two_failures(spark, warehouse, awkward_dir):
    shop = ShopDataset(spark, awkward_dir)

    def run_update():
        return ShopTables(warehouse).update(shop.delivery(), shop.catalog_refresh())

    ShopTables(warehouse).create(shop.log(), shop.catalog())
    for cls, method_name in ((Table, "append"), (CustomerMetricsTable, "apply")):
        with stopping(cls, method_name, lambda *args: True), pytest.raises(
            InjectedFailure
        ):
            run_update()
    report = run_update()
    assert_matches_sql(report, upkeep.UPDATE_WAREHOUSE_AND_REPORTS_SQL, awkward_dir)
    noop_report = [
        (name, after, after, 0, *rest) for name, _, after, _, *rest in report.collect()
    ]
    assert_rows(run_update(), noop_report)


def test_initial_load_shuffles_event_log_once_and_compresses_tables(
    spark, warehouse, awkward_dir
):
    shop = ShopDataset(spark, awkward_dir)
    with stored_plans() as plans:
        ShopTables(warehouse).create(shop.log(), shop.catalog())
    assert len(re.findall(r"hashpartitioning\(.*user_session", "".join(plans[""]))) == 1
    assert {
        path.suffixes[-2] for path in Path(warehouse.folder).rglob("*.parquet")
    } == {".zstd"}


def test_retried_erasure_removes_user_from_all_data_files(spark, warehouse):
    retained_rows = [event(user=2), event(user=2), event(user=None)]
    raw_events = make_df(
        spark,
        [
            *retained_rows,
            event(user=1),
            event("2021-01-01", user=1),
            event(None, user=1),
        ],
    )
    with patch.object(SparkContext, "applicationId", "an earlier one"):
        warehouse.events().replace(raw_events)
    events, metrics, audit_table = warehouse.events(), *map(
        warehouse.table, ("metrics", "receipt")
    )
    events.replace(raw_events)
    metrics.replace(customer_metrics(raw_events))
    requests = make_df(spark, [(1,), (1,), (9,), (None,)], "user_id bigint")

    with (
        stopping(
            Table, "_overwrite", lambda table, folder, *args: folder == metrics.path
        ),
        pytest.raises(InjectedFailure),
    ):
        erase_customers(events, metrics, requests, audit_table)
    erase_customers(events, metrics, requests, audit_table)

    other_users = [
        (2, "kept", 2, 2, True),
        (None, "kept", 1, 1, False),
        (9, "not_found", 0, 0, False),
    ]
    assert_rows(audit_table.read(), [(1, "erased", 3, 0, False), *other_users])
    part_files = Path(warehouse.folder).rglob("*.parquet")
    data_files = [str(path) for path in part_files if path.parent.name != "receipt"]
    assert (
        spark.read.schema("user_id bigint")
        .parquet(*data_files)
        .filter("user_id = 1")
        .isEmpty()
    )
    erase_customers(events, metrics, requests, audit_table)
    assert_rows(events.read(), retained_rows)
    assert_rows(audit_table.read(), [(1, "not_found", 0, 0, False), *other_users])


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_compaction_writes_one_file_per_month_and_preserves_rows(
    spark, request, dataset
):
    dataset_dir = request.getfixturevalue(dataset)
    expected_sql = """
    SELECT strftime(event_time, '%Y-%m'), 1, count(*), count(DISTINCT e), coalesce(sum(price), 0)
    FROM (FROM shop_events UNION ALL FROM event_delivery) e GROUP BY 1
    """
    report = upkeep.compact_event_months(spark, dataset_dir)
    assert_rows(
        report.drop("files_before", "bytes_before"),
        fetch_sql_rows(expected_sql, dataset_dir),
    )
    assert report.filter("files_before < 1 OR bytes_before < 1").isEmpty()


@pytest.fixture(scope="module")
def far_future_dir(spark, tmp_path_factory):
    """Write a dataset where both event tables have purchases in 12023, beyond Python's date range."""
    base_rows = [event(user=user, price=user) for user in range(1, 4)]
    base_dir = write_dataset(tmp_path_factory.mktemp("near"), {})
    output_dir = tmp_path_factory.mktemp("far")
    future_ts = F.lit("+12023-05-06 07:00:00").cast("timestamp_ntz")
    for name, count in (("shop_events", 1), ("event_delivery", 2)):
        df = make_df(spark, base_rows).union(
            make_df(spark, base_rows[:count]).withColumn("event_time", future_ts)
        )
        df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    ShopDataset(spark, base_dir).catalog().write.parquet(
        f"{output_dir}/product_catalog.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "total", "expected"),
    [
        (increments.merge_event_delivery, "1", 5),
        (increments.preview_event_delivery, "new_events", 1),
        (increments.refresh_daily_sales, "purchases", 5),
        (increments.refresh_customer_metrics, "visit_count", 5),
        (streams.stream_warehouse_feed, "1", 4),
        (streams.stream_segment_scoring, "frequency", 5),
        (streams.stream_adaptive_segments, "if(step = 1, customers, 0)", 3),
        (upkeep.compact_event_months, "distinct_rows * files_after", 5),
    ],
)
def test_queries_handle_far_future_timestamps(
    spark, far_future_dir, query, total, expected
):
    assert (
        query(spark, far_future_dir).selectExpr(f"sum({total})").first()[0] == expected
    )
