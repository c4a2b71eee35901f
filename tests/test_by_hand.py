"""Check reports on small synthetic event logs against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows
from tests.datasets import SESSION_ID, event, make_line_rows, write_dataset
from tillhouse.queries import (
    customers,
    loads,
    merchandise,
    quality,
    sales,
    segments,
    traffic,
)

OCTOBER = date(2022, 10, 1)
DECEMBER = date(2022, 12, 1)
# Two users last seen 100 days before the season's end, and two on its last day. Their recency has
# z-scores of 1 and -1 and all other features are constant, so they fall on centroids 0 and 1.
INACTIVE_AND_RECENT_EVENTS = [
    *(event("2022-11-21 12:00:00", "view", user=user) for user in (1, 2)),
    *(event("2023-03-01 11:00:00", "view", user=user) for user in (3, 4)),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, events, **extra_tables):
        return query(
            spark, write_dataset(tmp_path, {"shop_events": events, **extra_tables})
        )

    return run_query


def event_at(minute, event_type, **fields):
    return event(f"2022-10-01 10:{minute:02}:00", event_type, **fields)


def test_funnel_requires_ordered_steps_within_one_session(run):
    events = [
        *(
            event_at(0, event_type, user=1)
            for event_type in ("view", "cart", "purchase")
        ),
        *(
            event_at(minute, event_type, user=2)
            for minute, event_type in enumerate(["view", "purchase", "cart"])
        ),
        *(
            event_at(minute, event_type, user=3)
            for minute, event_type in enumerate(["cart", "view", "purchase"])
        ),
        event_at(0, "view", user=4),
        event_at(1, "cart", user=4, session="another"),
        event_at(0, "view", product=2),
        event_at(0, "purchase", product=3),
    ]
    assert_rows(
        run(traffic.product_funnel, events),
        [(1, 4, 2, 1, 0.5, 0.5), (2, 1, 0, 0, 0.0, 0.0)],
    )


def test_cart_is_abandoned_unless_emptied_or_purchased_within_a_week(run):
    events = [
        *(event_at(5, "cart", user=user, price=2) for user in range(1, 6)),
        event("2022-10-08 10:05:00", user=1, session=None),
        event("2022-10-08 10:05:01", user=2),
        event_at(5, "remove_from_cart", user=3),
        event_at(4, "remove_from_cart", user=4),
        event_at(5, "cart", user=4, price=3),
        event_at(4, "purchase", user=5),
        event_at(6, "cart", user=5, price=None),
    ]
    cart_time = datetime(2022, 10, 1, 10, 5)
    later_cart_time = datetime(2022, 10, 1, 10, 6)
    expected = [
        (2, "s", 1, cart_time, 2),
        (4, "s", 1, cart_time, 3),
        (5, "s", 1, later_cart_time, None),
    ]
    assert_rows(run(traffic.abandoned_carts, events), expected)


def test_cohorts_count_calendar_months_from_first_event(run):
    events = [
        event("2022-10-31 23:59:59", "view", user=1),
        *2 * [event("2022-12-01", price=4, user=1)],
        event("2022-10-05", price=None, user=2),
        event("2022-12-24", "cart", user=3),
        event(None, user=4),
    ]
    expected = [
        (OCTOBER, 0, 2, 2, 1.0, 1, 0),
        (OCTOBER, 2, 2, 1, 0.5, 1, 4),
        (DECEMBER, 0, 1, 1, 1.0, 0, 0),
    ]
    assert_rows(run(customers.cohort_retention, events), expected)


def test_shared_session_is_aggregated_per_user(run):
    events = [
        event_at(0, "view", product=None),
        *2 * [event_at(2, "purchase", price=5)],
        event("2022-10-01 10:03:00.9", product=2, price=None),
        event(None, "view", user=2),
        event_at(0, "view", session=None),
    ]
    start = datetime(2022, 10, 1, 10)
    end = datetime(2022, 10, 1, 10, 3, 0, 900_000)
    expected = [
        (1, "s", 3, 2, start, end, 180, 2, 5),
        (2, "s", 1, 1, None, None, None, 0, 0),
    ]
    assert_rows(run(traffic.session_summaries, events), expected)


def test_four_buyers_fall_into_four_deciles(run):
    events = [
        event(user=user, price=price) for user, price in enumerate([60, 30, 20, -10])
    ]
    events += [event(user=None, price=500), event("2023-03-01", user=1, price=500)]
    expected = [
        (1, 1, 60, 60, 0.6, 0.6),
        (3, 1, 30, 30, 0.3, 0.9),
        (6, 1, 20, 20, 0.2, 1.1),
        (8, 1, -10, -10, -0.1, 1.0),
    ]
    assert_rows(run(sales.revenue_concentration, events), expected)


def test_quintile_scores_count_strictly_lower_ranked_users(run):
    events = [
        event("2023-02-19 12:00:00", "view", user=1),
        event("2023-02-19 11:00:00", price=9, user=2),
        event("2023-03-01 00:00:00", price=2, user=3),
    ]
    expected = [(1, 10, 0, 0, 1, 1, 1), (2, 10, 1, 9, 1, 2, 4), (3, 0, 1, 2, 4, 2, 2)]
    assert_rows(run(customers.rfm_quintile_scores, events), expected)


def test_category_rollup_sums_totals_and_counts_distinct_buyers(run):
    catalog = [
        (1, 1, "home.lamp.small", None),
        (2, 2, "home", None),
        (2, 3, "toys.kite", None),
    ]
    events = [
        event(product=1, price=5),
        event(product=2, price=2),
        event(product=9, user=None),
    ]
    expected = [
        (2, "home", "lamp", 1, 1, 5),
        (2, "home", "unknown", 1, 1, 2),
        (2, "unknown", "unknown", 1, 0, 1),
        (1, "home", None, 2, 1, 7),
        (1, "unknown", None, 1, 0, 1),
        (0, None, None, 3, 1, 8),
    ]
    assert_rows(
        run(merchandise.category_revenue_rollup, events, product_catalog=catalog),
        expected,
    )


def test_monthly_top_ten_brands_include_unbranded_sales_in_share_denominator(run):
    brands = "Zabcdefghij"
    catalog = [(product, None, None, brand) for product, brand in enumerate(brands)]
    events = [
        event(product=product, price=4 if product == 10 else 1) for product in range(11)
    ]
    events.append(event(product=99, price=6))
    tied_rows = [
        (OCTOBER, brand, rank, 1, 1, 0.05)
        for rank, brand in enumerate(brands[:9], start=2)
    ]
    actual = run(merchandise.top_brands_by_month, events, product_catalog=catalog)
    assert_rows(actual, [(OCTOBER, "j", 1, 1, 4, 0.2), *tied_rows])


def test_reactivated_user_changes_segment(run):
    new_events = [event("2023-03-31", "view", user=user) for user in (1, 5)]
    actual = run(
        segments.segment_migration,
        INACTIVE_AND_RECENT_EVENTS,
        event_delivery=new_events,
    )
    assert_rows(actual, [(0, 0, 1), (0, 1, 1), (1, 1, 2), (None, 1, 1)])


def test_backtest_counts_only_purchases_after_season_end(run):
    new_events = [
        *2 * [event("2023-03-02", price=7, user=3)],
        event("2023-03-01 12:00:00", user=1),
        event("2023-03-02", user=5),
    ]
    actual = run(
        segments.segment_purchase_backtest,
        INACTIVE_AND_RECENT_EVENTS,
        event_delivery=new_events,
    )
    assert_rows(actual, [(0, 2, 0, 0.0, 0), (1, 2, 1, 0.5, 7)])


def test_only_recency_drifts_in_month_without_events(run):
    expected = [
        ("recency_days", 4, 4, 50.0, 81.0, 50.0, 50.0, 0.5),
        *((name, 4, 4, 0.0, 0.0, 0.0, 0.0, 0.0) for name in ("frequency", "monetary")),
    ]
    assert_rows(run(customers.rfm_feature_drift, INACTIVE_AND_RECENT_EVENTS), expected)


def test_file_audit_distinguishes_both_layouts(run):
    october_lines = [
        "header",
        f"2022-10-02 00:00:00,view,1,1,1,{SESSION_ID}",
        "2022-09-30 00:00:00,view,1,1,1,no-uuid",
        f"2022-12-01 00:00:00,view,sku,1,1,{SESSION_ID}",
        "too,short",
    ]
    lines = make_line_rows("a", "data_2022_oct.csv", october_lines) + make_line_rows(
        "a", "note.txt", ["hello"]
    )
    time_range = datetime(2022, 9, 30), datetime(2022, 10, 2)
    expected = [
        ("a", "data_2022_oct.csv", 4, 2, 2, 3, *time_range, 1),
        ("a", "note.txt", 0, 0, 0, None, None, None, None),
    ]
    assert_rows(run(loads.event_file_audit, [], event_csv_lines=lines), expected)


def test_daily_health_compares_volume_to_trailing_median(run):
    rows_per_day = {1: 6, 2: 1, 5: 11}
    events = [
        event(f"2022-10-0{day}")
        for day, row_count in rows_per_day.items()
        for _ in range(row_count)
    ]
    events += 6 * [event("2022-10-06", "view", price=None)]
    expected = [
        (date(2022, 10, 1), 1, 6, 6, 6, None, "ok"),
        (date(2022, 10, 2), 1, 1, 1, 1, 6.0, "low"),
        (date(2022, 10, 3), 2, 0, 0, 0, None, "missing"),
        (date(2022, 10, 5), 1, 11, 11, 11, 3.5, "high"),
        (date(2022, 10, 6), 1, 6, 0, 0, 6.0, "no_prices"),
    ]
    assert_rows(run(quality.daily_log_health, events), expected)
