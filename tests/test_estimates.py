"""Tests that approximate queries match exact DuckDB results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import fetch_sql_rows
from tillhouse.queries import common_sql as sql
from tillhouse.queries import estimates
from tillhouse.schemas import EVENT_SCHEMA


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write an event log whose cardinality far exceeds the capacity of every sketch."""
    output_dir = tmp_path_factory.mktemp("crowded")
    row_id = F.col("id")
    events_df = spark.range(400_000, numPartitions=12).select(
        F.date_add(F.lit("2022-10-30"), (row_id % 4).cast("int")).cast("timestamp_ntz"),
        F.when(row_id % 3 > 0, "purchase"),
        F.when(row_id % 2 == 0, row_id).otherwise(-F.floor(2000 * F.rand(1) ** 3)),
        F.exp(12 * F.rand(2)).cast("decimal(18,2)"),
        F.pmod(F.xxhash64(row_id), 300_000),
        F.lit("s"),
    )
    events_df.toDF(*EVENT_SCHEMA.names).write.parquet(
        str(output_dir / "shop_events.parquet")
    )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def several_merges(monkeypatch):
    """Force a two-level sketch merge even when there are only a few tasks."""
    monkeypatch.setattr("tillhouse.analytics.sketches.TASKS_PER_MERGE", 2)


def assert_quartiles_close(actual, values_by_label):
    assert sorted(row[0] for row in actual) == sorted(values_by_label)
    for label, n, min_value, *quartiles, max_value in actual:
        values = np.array(values_by_label[label])
        assert n == len(values)
        assert (float(min_value), float(max_value)) == pytest.approx(
            (values.min(), values.max())
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate - 1e-9).sum() <= (probability + 0.001) * n + 1
            assert (values <= estimate + 1e-9).sum() >= (probability - 0.001) * n - 1


def test_price_quartiles(spark, data_dir):
    exact_sql = f"""
    SELECT label, list(price::DOUBLE)
    FROM shop_events, unnest([strftime(event_time, '%Y-%m'), 'all']) labels(label)
    WHERE event_type = 'purchase' AND {sql.IN_PERIOD} AND price IS NOT NULL GROUP BY label
    """
    actual = estimates.approx_price_quartiles(spark, data_dir).collect()
    assert_quartiles_close(actual, dict(fetch_sql_rows(exact_sql, data_dir)))


def test_buyer_quartiles(spark, data_dir):
    exact_sql = f"""
    WITH {sql.BUYERS}
    SELECT name, list(value) FROM (UNPIVOT buyers ON frequency, total_spent, avg_price) GROUP BY ALL
    """
    actual = estimates.approx_user_quartiles(spark, data_dir).collect()
    assert_quartiles_close(actual, dict(fetch_sql_rows(exact_sql, data_dir)))


def test_distinct_users_and_buyers(spark, data_dir):
    exact_sql = """
    SELECT label, count(*), count(DISTINCT user_id),
           count(DISTINCT user_id) FILTER (event_type = 'purchase')
    FROM shop_events,
         unnest([event_time::DATE::VARCHAR, strftime(event_time, '%Y-%m'), 'all']) labels(label)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY label ORDER BY label
    """
    actual = sorted(
        estimates.approx_active_users(spark, data_dir).drop("grain").collect()
    )
    for approx_row, exact_row in zip(
        actual, fetch_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_frequent_keys(spark, data_dir):
    actual = estimates.approx_frequent_keys(spark, data_dir).collect()
    for column in ("product_id", "user_id"):
        exact_sql = f"SELECT {column}, count(*) FROM shop_events WHERE {column} NOT NULL GROUP BY ALL"
        exact_counts = dict(fetch_sql_rows(exact_sql, data_dir))
        total = sum(exact_counts.values())
        estimates_by_key = {
            row.key_value: row for row in actual if row.key_column == column
        }
        assert {
            key for key, count in exact_counts.items() if count >= total / 1000
        } <= set(estimates_by_key)
        for key, row in estimates_by_key.items():
            assert row.total_rows == total and exact_counts[key] >= total / 2000
            assert abs(row.estimated_rows - exact_counts[key]) <= total / 4000
