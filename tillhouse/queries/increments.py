"""Queries that build a table from historical events, then apply the next delivery incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import increments
from tillhouse.plans.build import dedup_and_enrich_events
from tillhouse.plans.dimension import replace_dimension
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset, new_warehouse

_WITH_ORIGIN = """sourced AS (
    SELECT DISTINCT *, 'history' AS origin FROM shop_events
    UNION ALL SELECT *, 'delivery' FROM (FROM event_delivery EXCEPT FROM shop_events))"""


def preview_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's duplicate, redelivered and new events per month without merging it.

    Use this dry run to detect a delivery that was already merged or contains very late events.
    """
    dataset = ShopDataset(spark, data_dir)
    events_table = new_warehouse(spark).events()
    events_table.replace(dataset.log())
    return increments.preview_delivery(events_table, dataset.delivery())


PREVIEW_EVENT_DELIVERY_SQL = """
SELECT strftime(event_time, '%Y-%m') AS event_month,
       count(*) FILTER (kind = 'row') AS delivered_rows,
       delivered_rows - count(*) FILTER (kind <> 'row') AS copies,
       count(*) FILTER (kind = 'resent') AS resent_events,
       count(*) FILTER (kind = 'new') AS new_events
FROM (SELECT *, 'row' AS kind FROM event_delivery
      UNION ALL SELECT *, 'resent' FROM (FROM event_delivery INTERSECT FROM shop_events)
      UNION ALL SELECT *, 'new' FROM (FROM event_delivery EXCEPT FROM shop_events))
GROUP BY event_month
"""


def merge_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery's new events into the warehouse, tagging each row with its origin.

    Late-arriving events are inserted regardless of age and redelivered events are skipped, so
    existing months do not need to be reloaded.
    """
    dataset = ShopDataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    products = replace_dimension(warehouse, dataset.catalog()).read()
    events_table = warehouse.events()
    events_table.replace(
        dedup_and_enrich_events(dataset.log(), products).withColumn(
            "origin", F.lit("history")
        )
    )
    increments.merge_delivery(
        events_table, dataset.delivery(), products, origin="delivery"
    )
    return events_table.read()


MERGE_EVENT_DELIVERY_SQL = f"""
WITH {_WITH_ORIGIN}, {sql.DIMENSION}
SELECT {sql.EVENT_FIELDS}, category_id, category_code, brand, origin
FROM sourced LEFT JOIN dimension USING (product_id)
"""


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sales from the delivery, including late-arriving purchases.

    Only days with new purchases are written. ``added_purchases`` shows how much each day's
    purchase count has changed.
    """
    dataset = ShopDataset(spark, data_dir)
    sales_table = increments.DailySalesTable(new_warehouse(spark))
    sales_table.apply(dataset.log())
    sales_table.apply(dataset.delivery())
    return sales_table.read()


REFRESH_DAILY_SALES_SQL = f"""
WITH {_WITH_ORIGIN}
SELECT event_time::DATE AS sale_day, count(*) AS purchases, {sql.REVENUE} AS revenue,
       avg(price) AS avg_price, count(*) FILTER (origin = 'delivery') AS added_purchases
FROM sourced WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY sale_day
"""


def refresh_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-customer metrics from the delivery.

    Only users with new events are written. ``outcome`` records whether each row was inserted,
    updated or left unchanged.
    """
    dataset = ShopDataset(spark, data_dir)
    metrics_table = increments.CustomerMetricsTable(new_warehouse(spark))
    metrics_table.apply(dataset.log())
    metrics_table.apply(dataset.delivery())
    return metrics_table.read()


REFRESH_CUSTOMER_METRICS_SQL = f"""
WITH {_WITH_ORIGIN}
SELECT user_id, count(*) AS visit_count, {sql.PURCHASES} AS purchase_count,
       {sql.SPEND} AS total_spent, count(DISTINCT event_time::DATE) AS days_active,
       min(event_time) AS first_visit, max(event_time) AS last_visit,
       CASE WHEN bool_and(origin = 'delivery') THEN 'inserted'
            WHEN bool_or(origin = 'delivery') THEN 'updated' ELSE 'unchanged' END AS outcome
FROM sourced WHERE user_id IS NOT NULL GROUP BY user_id
"""
