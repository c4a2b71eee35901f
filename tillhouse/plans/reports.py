"""Restartable job that builds the standard report tables from raw events."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.buyers import buyer_histograms
from tillhouse.analytics.customers import customer_metrics
from tillhouse.analytics.prices import price_distribution
from tillhouse.analytics.sales import sales_trend
from tillhouse.analytics.traffic import event_type_share
from tillhouse.operators.catalog import dedup_products
from tillhouse.operators.cleaning import purchases
from tillhouse.plans.build import dedup_and_enrich_events
from tillhouse.plans.stages import run_stage
from tillhouse.schemas import EVENT_SCHEMA, PRODUCT_SCHEMA
from tillhouse.settings import AS_OF, REPORTING_PERIOD, Period
from tillhouse.sources import files
from tillhouse.sources.tables import (
    Table,
    Warehouse,
    scan_table,
    period_partition_filter,
)

log = logging.getLogger(__name__)

WAREHOUSE_TABLE = "warehouse"


def warn_if_no_purchases(events: DataFrame, period: Period) -> None:
    """Log a warning if the purchase reports will be empty. The scan stops at the first purchase."""
    if not purchases(events, period).select().take(1):
        log.warning("There are no purchases from %s.", period)


def publish_reports(
    spark: SparkSession,
    events_path: str,
    catalog_path: str,
    output_dir: str,
    period: Period = REPORTING_PERIOD,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the warehouse table and five reports to ``output_dir`` and return their row counts.

    A table is built only if it is missing or its input files or settings have changed, so an
    interrupted run resumes where it stopped. Raises ``StageError`` if a stage fails.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_events = scan_table(spark, events_path, EVENT_SCHEMA)
    catalog = scan_table(spark, catalog_path, PRODUCT_SCHEMA)
    input_fingerprint = files.fingerprint_files(spark, [events_path, catalog_path])

    events_table = warehouse.events(WAREHOUSE_TABLE)
    run_stage(
        events_table,
        input_fingerprint,
        lambda: dedup_and_enrich_events(raw_events, dedup_products(catalog)),
    )
    events = events_table.read()
    period_events = events_table.read(period_partition_filter(period))
    warn_if_no_purchases(period_events, period)

    reports: dict[str, tuple[object, Callable[[], DataFrame]]] = {
        "event_type_share": ("all time", lambda: event_type_share(events)),
        "sales_trend_report": (period, lambda: sales_trend(period_events, period)),
        "price_distribution_report": (
            period,
            lambda: price_distribution(period_events, period),
        ),
        "customer_histograms": (
            period,
            lambda: buyer_histograms(period_events, period),
        ),
        "customer_metrics": (as_of, lambda: customer_metrics(events, as_of)),
    }

    def publish_report(name: str) -> None:
        setting, build_report = reports[name]
        run_stage(
            warehouse.table(name), f"{input_fingerprint} for {setting}", build_report
        )

    # Run reports concurrently, as each ends in small stages that would leave the cluster idle.
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish_report), name)
            for name in reports
        ]
    for future in futures:
        future.result()

    row_counts = (
        _row_count(warehouse.table(name)) for name in (WAREHOUSE_TABLE, *reports)
    )
    return reduce(DataFrame.unionByName, row_counts)


def _row_count(table: Table) -> DataFrame:
    return table.read().agg(
        F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
    )
