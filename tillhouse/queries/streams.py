"""Queries that replay a table through a streaming job, stopping and resuming it mid-stream."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimension import replace_dimension
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset, new_warehouse
from tillhouse.settings import NEXT_AS_OF
from tillhouse.streaming.alerts import PriceAlerts
from tillhouse.streaming.ingest import DimensionIngest, LineIngest, WarehouseIngest
from tillhouse.streaming.replay import replay
from tillhouse.streaming.segments import AdaptiveSegments, SegmentScoring
from tillhouse.streaming.totals import (
    HourlyEventCounts,
    StreamingDailySales,
    StreamingUserActivity,
)
from tillhouse.streaming.visits import StreamingVisits


def stream_ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files into a typed table and a quarantine table, and return per-file statistics.

    Each record is written to exactly one of the tables, so a malformed line does not block the rest
    of its file.
    """
    return replay(
        ShopDataset(spark, data_dir).path("event_csv_lines"),
        LineIngest(new_warehouse(spark)),
    )


STREAM_INGEST_EVENT_LINES_SQL = f"""
WITH {sql.FACT_RECORDS}
SELECT folder, file_name, count(*) - count(reason) AS loaded, count(reason) AS quarantined,
       coalesce(sum(price) FILTER (reason IS NULL), 0)::DECIMAL(28, 2) AS price_sum,
       max(event_time) FILTER (reason IS NULL) AS max_time
FROM fact GROUP BY folder, file_name
"""


def stream_warehouse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and enrich streaming events and write them to the warehouse.

    Deduplication has no time limit, and late events are never dropped.
    """
    dataset = ShopDataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    replace_dimension(warehouse, dataset.catalog())
    return replay(dataset.path("shop_events"), WarehouseIngest(warehouse))


STREAM_WAREHOUSE_FEED_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DIMENSION} SELECT * FROM clean LEFT JOIN dimension USING (product_id)
"""


def stream_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming catalog rows into the product dimension.

    An incoming row replaces the existing row only if it sorts first, so the result matches the
    batch-built dimension.
    """
    catalog_path = ShopDataset(spark, data_dir).path("product_catalog")
    return replay(catalog_path, DimensionIngest(new_warehouse(spark)))


STREAM_PRODUCT_DIMENSION_SQL = f"WITH {sql.DIMENSION} SELECT * FROM dimension"


def stream_hourly_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly count and share of each event type.

    This monitors raw traffic, so duplicates are counted. A late event updates its event-time
    window.
    """
    return replay(
        ShopDataset(spark, data_dir).path("shop_events"),
        HourlyEventCounts(new_warehouse(spark)),
    )


STREAM_HOURLY_EVENT_MIX_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS event_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS "percent"
FROM shop_events WHERE event_time IS NOT NULL GROUP BY window_start, event_type
"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily purchase count, revenue and average price.

    Events are deduplicated, and a late purchase updates the totals for its event date.
    """
    return replay(
        ShopDataset(spark, data_dir).path("shop_events"),
        StreamingDailySales(new_warehouse(spark)),
    )


STREAM_DAILY_SALES_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT event_time::DATE AS sale_day, count(*) AS purchases, {sql.REVENUE} AS revenue,
       avg(price) AS avg_price
FROM clean WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY sale_day
"""


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's event count, purchases, spend and first and last visit.

    Events are deduplicated, and per-user state never expires.
    """
    return replay(
        ShopDataset(spark, data_dir).path("shop_events"),
        StreamingUserActivity(new_warehouse(spark)),
    )


STREAM_USER_ACTIVITY_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT user_id, count(*) AS visit_count, {sql.PURCHASES} AS purchase_count,
       {sql.SPEND} AS total_spent, min(event_time) AS first_visit, max(event_time) AS last_visit
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streaming events into visits using a 30-minute inactivity gap.

    Browser session IDs are ignored. A late event can extend an existing visit or merge two visits.
    """
    return replay(
        ShopDataset(spark, data_dir).path("shop_events"),
        StreamingVisits(new_warehouse(spark)),
    )


STREAM_USER_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(event_time - INTERVAL 30 MINUTE > lag(event_time) OVER (
        PARTITION BY user_id ORDER BY event_time), true) AS opens
    FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, visit_start, max(event_time) AS visit_end, count(*) AS event_count,
       {sql.PURCHASES} AS purchases
FROM (SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time)
                    AS visit_start
      FROM marked)
GROUP BY user_id, visit_start
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming purchases priced outside the box plot bounds of historical prices.

    The bounds are precomputed, so a series of incorrect prices cannot shift the baseline.
    """
    dataset = ShopDataset(spark, data_dir)
    job = PriceAlerts(new_warehouse(spark))
    job.prepare(dataset.events())
    return replay(dataset.path("event_delivery"), job)


STREAM_PRICE_ALERTS_SQL = f"""
WITH {sql.PRICED_PURCHASES}, delivered AS (FROM event_delivery WHERE event_type = 'purchase')
{sql.select_outliers("delivered", "price", "priced")}
"""


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign customers to the fixed segments as their new events arrive.

    Only users with incoming events are scored, using their full history and the scaler fitted on
    the historical data.
    """
    dataset = ShopDataset(spark, data_dir)
    job = SegmentScoring(new_warehouse(spark))
    job.prepare(dataset.log())
    return replay(dataset.path("event_delivery"), job)


STREAM_SEGMENT_SCORING_SQL = f"""
WITH {sql.RECLUSTERED}
SELECT user_id, recency_days, frequency, monetary, cluster
FROM reclustered SEMI JOIN event_delivery USING (user_id)
"""


def stream_adaptive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four fitted centroids from incoming events and return them for each step.

    Step 0 is the initial fit on historical data. ``moved`` measures centroid drift in later steps.
    """
    dataset = ShopDataset(spark, data_dir)
    job = AdaptiveSegments(new_warehouse(spark), NEXT_AS_OF)
    job.prepare(dataset.log())
    return replay(dataset.path("event_delivery"), job)
