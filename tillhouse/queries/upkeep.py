"""Queries for warehouse maintenance: incremental updates, compaction and customer data erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import customer_metrics
from tillhouse.functions.dates import month_label, month_of
from tillhouse.functions.measures import sum_amount
from tillhouse.plans import erasure, maintenance
from tillhouse.plans.update import ShopTables
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset, new_warehouse
from tillhouse.schemas import EVENT_COLUMNS

_APPEND_COUNT = 3


def update_warehouse_and_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the product, event, daily sales and customer metrics tables, then update them all.

    Returns each table's row count before and after the update, and the number of existing rows that
    changed. The revenue totals can be used to reconcile the three tables that contain sales.
    """
    dataset = ShopDataset(spark, data_dir)
    tables = ShopTables(new_warehouse(spark))
    tables.create(dataset.log(), dataset.catalog())
    return tables.update(dataset.delivery(), dataset.catalog_refresh())


UPDATE_WAREHOUSE_AND_REPORTS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.MERGED}, {sql.LATEST_PRODUCTS},
added AS (FROM event_delivery EXCEPT FROM shop_events),
old_days AS (SELECT DISTINCT event_time::DATE AS day FROM clean WHERE event_type = 'purchase')
SELECT 'products' AS table_name, (SELECT count(*) FROM dimension) AS rows_before,
       count(*) AS rows_after,
       (SELECT count(*) FROM (FROM dimension EXCEPT FROM latest)) AS rows_updated,
       count(category_id) AS rows_with_category, NULL::DECIMAL(28, 2) AS revenue
FROM latest
UNION ALL
SELECT 'warehouse', (SELECT count(*) FROM clean), count(*),
       (SELECT count(*) FROM (FROM clean LEFT JOIN dimension USING (product_id)
                              EXCEPT FROM clean LEFT JOIN latest USING (product_id))),
       count(category_id), {sql.REVENUE}
FROM merged LEFT JOIN latest USING (product_id)
UNION ALL
SELECT 'daily_sales', (SELECT count(day) FROM old_days), count(DISTINCT event_time::DATE),
       (SELECT count(day) FROM old_days
        WHERE day IN (SELECT event_time::DATE FROM added WHERE event_type = 'purchase')),
       NULL, {sql.REVENUE}
FROM merged WHERE event_type = 'purchase' AND event_time IS NOT NULL
UNION ALL
SELECT 'customer_metrics', (SELECT count(DISTINCT user_id) FROM clean), count(DISTINCT user_id),
       (SELECT count(DISTINCT user_id) FROM clean SEMI JOIN added USING (user_id)),
       NULL, {sql.REVENUE}
FROM merged WHERE user_id IS NOT NULL
"""


def compact_event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log, append new events in batches, and compact the resulting small files.

    Returns per-month file counts before and after compaction, along with row counts and price
    totals for the compacted table.
    """
    dataset = ShopDataset(spark, data_dir)
    events_table = new_warehouse(spark).events()
    events_table.replace(dataset.log())
    for batch_id in range(_APPEND_COUNT):
        events_table.append(
            dataset.delivery().filter(
                F.pmod(F.hash(*EVENT_COLUMNS), _APPEND_COUNT) == batch_id
            )
        )
    file_stats_df = maintenance.compact(events_table)
    row_stats_df = (
        events_table.read()
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"), F.sum("price").alias("prices"))
        .groupBy(month_of("event_time").alias("stored_month"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            sum_amount("prices").alias("price_sum"),
        )
    )
    joined_df = file_stats_df.join(
        row_stats_df, F.col("month").eqNullSafe(F.col("stored_month"))
    )
    return joined_df.select(month_label("month").alias("event_month"), "*").drop(
        "month", "stored_month"
    )


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events and customer metrics, delete the requested users, and return the audit report.

    User IDs in ``event_delivery`` simulate a list of erasure requests. Events with a null user ID
    are always retained.
    """
    dataset = ShopDataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    events_table = warehouse.events()
    metrics_table = warehouse.table("customer_metrics")
    events_table.replace(dataset.log())
    metrics_table.replace(customer_metrics(dataset.events()))
    audit_table = warehouse.table(erasure.RECEIPT)
    erasure.erase_customers(
        events_table, metrics_table, dataset.delivery(), audit_table
    )
    return audit_table.read()


ERASE_CUSTOMERS_SQL = """
SELECT user_id,
       CASE WHEN count(requested) = 0 THEN 'kept'
            WHEN count(stored) > 0 THEN 'erased' ELSE 'not_found' END AS outcome,
       count(stored) AS events_before, if(outcome = 'kept', events_before, 0) AS events_after,
       outcome = 'kept' AND user_id IS NOT NULL AS has_metrics
FROM (SELECT user_id, 1 AS stored, NULL AS requested FROM shop_events
      UNION ALL SELECT user_id, NULL, 1 FROM event_delivery WHERE user_id IS NOT NULL)
GROUP BY user_id
"""
