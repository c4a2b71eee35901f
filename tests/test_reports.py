"""Test that the report suite rebuilds only missing or stale tables."""

import logging
import re
from datetime import datetime

import pytest

from tests.datasets import event, write_dataset
from tests.faults import stopping
from tillhouse.errors import MissingTableError, StageError
from tillhouse.plans.reports import publish_reports
from tillhouse.queries import prices, sales, traffic
from tillhouse.sources.tables import Table


def test_failed_stage_is_reported_and_rerun_builds_remaining_tables(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tillhouse")
    input_dir = write_dataset(
        tmp_path / "in", {"shop_events": [event(), event(), event(kind="view")]}
    )

    def publish(**settings):
        caplog.clear()
        input_paths = (
            f"{input_dir}/shop_events.parquet",
            f"{input_dir}/product_catalog.parquet",
        )
        row_counts = publish_reports(
            spark, *input_paths, str(tmp_path / "out"), **settings
        )
        return dict(row_counts.collect()), set(
            re.findall(r"Built table (\w+)", caplog.text)
        )

    with (
        stopping(
            Table, "replace", lambda table, *args: table.name.startswith("customer_")
        ),
        pytest.raises(StageError, match="customer_histograms"),
    ):
        publish()
    row_counts, built_tables = publish()
    assert built_tables == {"customer_histograms", "customer_metrics"}
    assert list(row_counts.values()) == [2, 2, 2, 2, 9, 1]
    assert publish() == (row_counts, set())
    assert publish(as_of=datetime(2024, 1, 1)) == (row_counts, {"customer_metrics"})

    write_dataset(tmp_path / "in", {"shop_events": [event()]})
    row_counts, built_tables = publish()
    assert row_counts["warehouse"] == 1 and built_tables == set(row_counts)


@pytest.mark.parametrize(
    "query", [sales.sales_trend_report, prices.price_distribution_report]
)
def test_period_without_purchases_is_logged(spark, empty_dir, caplog, query):
    assert query(spark, empty_dir).isEmpty()
    assert "There are no purchases from 2022-10-01" in caplog.text


def test_report_raises_when_events_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="shop_events"):
        traffic.event_type_share(spark, str(tmp_path))
