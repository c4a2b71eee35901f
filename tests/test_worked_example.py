"""End-to-end tests from CSV to reports, using twelve synthetic events and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.datasets import make_df, write_csv_files
from tillhouse.analytics.buyers import buyer_histograms
from tillhouse.analytics.customers import rfm_features
from tillhouse.analytics.prices import price_distribution, price_outliers
from tillhouse.analytics.sales import sales_trend
from tillhouse.analytics.segments import rank_segments
from tillhouse.analytics.traffic import event_type_share
from tillhouse.plans.build import RawFiles, build_warehouse
from tillhouse.sources.tables import Warehouse

FILES = {
    "data_2022_oct.csv": [
        "2022-09-30 23:59:59,purchase,1,9.00,1,s1",
        "2022-10-01 00:00:00 UTC,purchase,1,1.00,1,s1",
        "2022-10-01 00:00:00,purchase,1,1.0,1,s1",
        "2022-10-01 00:00:01,purchase,1,1.00,1,s1",
        "2022-10-01 10:00:00,view,2,2.00,2,",
    ],
    "data_2022_nov.csv": [
        "2022-10-01 10:00:00,view,2,2.00,2,",
        "2022-11-15 12:00:00,purchase,2,2.00,2,s2",
        "2022-11-15 12:05:00,purchase,9,,2,s2",
    ],
    "data_2022_dec.csv": ["2022-12-24 08:00:00,cart,3,3.00,3,s3"],
    "data_2023_jan.csv": ["2023-01-10 09:00:00,purchase,3,3.00,,s4"],
    "data_2023_feb.csv": [
        "2023-02-28 23:59:59,purchase,1,100.00,4,s5",
        "2023-02-28 23:59:59.500000,purchase,1,7.00,4,s5",
    ],
    "item.csv": [
        "1,1000000000000000001,,acme",
        "1,1000000000000000001,home.lamp,acme",
        "2,,,zenith",
        "3,1000000000000000003,garden.hose,",
        "4,1000000000000000004,toys.kite,acme",
    ],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    landing_dir = write_csv_files(tmp_path_factory.mktemp("drop"), FILES)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_warehouse(warehouse, RawFiles([landing_dir], [landing_dir]))
    return warehouse


@pytest.fixture
def events(built):
    return built.events().read()


def test_audit_totals(built):
    totals = built.table("events_audit").read().filter("label IS NULL").drop("label")
    assert dict(totals.collect()) == {
        "total_rows": 12,
        "total_rows_after_dedup": 10,
        "items_count": 4,
        "rows_with_category": 7,
    }
    assert (
        built.products().read().filter("product_id = 1").first().category_code
        == "home.lamp"
    )


def test_event_type_share(events):
    expected = [
        ("purchase", 8, 80.0, "80.0%", 1),
        ("cart", 1, 10.0, "10.0%", 2),
        ("view", 1, 10.0, "10.0%", 3),
    ]
    assert_rows(event_type_share(events), expected)


def test_sales_trend(events):
    trend = sales_trend(events)
    expected_daily = [
        (date(2022, 10, 1), 2, 1.0),
        (date(2022, 11, 15), 2, 2.0),
        (date(2023, 1, 10), 1, 3.0),
        (date(2023, 2, 28), 1, 100.0),
    ]
    expected_monthly = [("Oct", 2), ("Nov", 2), ("Jan", 3), ("Feb", 100)]
    assert_rows(
        trend.filter("grain = 'day'").select("period_start", "purchases", "avg_price"),
        expected_daily,
    )
    assert_rows(
        trend.filter("grain = 'month'").select("month_name", "revenue"),
        expected_monthly,
    )


def test_price_distribution_and_outliers(events):
    price_stats = (
        price_distribution(events)
        .filter("series = 'item_price'")
        .drop("series")
        .first()
    )
    assert tuple(price_stats) == pytest.approx(
        (5, 21.4, 43.946558, 1, 1, 2, 3, 100, 1, 3, 1)
    )
    assert_rows(
        price_outliers(events).select("price", "side"), [(Decimal(100), "high")]
    )


def test_spend_histogram(events):
    bins = (
        buyer_histograms(events)
        .filter("measure = 'spend'")
        .orderBy("bin_low")
        .collect()
    )
    assert [row.customers for row in bins] == [2, 0, 1, 0, 0]


def test_rfm_features(events):
    expected = [(1, 151, 3, 11), (2, 105, 2, 2), (3, 67, 0, 0), (4, 0, 2, 107)]
    assert_rows(rfm_features(events), expected)


def test_segments_are_named_by_loyalty_rank(spark):
    rows = [(0, 99, 0, 0), (1, 9, 10, 100), (2, 4, 1, 5), (3, 19, 5, 40), (4, -1, 9, 9)]
    clustered = make_df(
        spark, rows, "cluster int, recency_days int, frequency int, monetary int"
    )
    expected = [
        (0, 0.0, "Inactive customers"),
        (1, 100.0, "Gold customers"),
        (2, 1.0, "New customers"),
        (3, 10.0, "Silver customers"),
        (4, None, "Cluster 5"),
    ]
    assert_rows(
        rank_segments(clustered).select("cluster", "loyalty_score", "segment"), expected
    )
