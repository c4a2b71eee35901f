"""Data quality queries for the event log and the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import quality
from tillhouse.operators.catalog import key_violations
from tillhouse.operators.cleaning import drop_double_clicks
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset


def catalog_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate product IDs in the catalogue, flagging conflicting attributes.

    Duplicates that differ only in which fields are null are harmless. ``conflicting`` flags those
    that need to be resolved.
    """
    return key_violations(ShopDataset(spark, data_dir).catalog())


CATALOG_KEY_VIOLATIONS_SQL = """
SELECT product_id, count(*) AS row_count,
       count(DISTINCT (category_id, category_code, brand)) AS distinct_rows,
       greatest(count(DISTINCT category_id), count(DISTINCT category_code),
                count(DISTINCT brand)) > 1 AS conflicting
FROM product_catalog GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication, by month and event type.

    ``max_copies`` distinguishes one heavily duplicated event from an entire file delivered twice.
    """
    return quality.duplicate_audit(ShopDataset(spark, data_dir).log())


DUPLICATE_AUDIT_SQL = """
SELECT strftime(event_time, '%Y-%m') AS event_month, event_type,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(copies - 1)::BIGINT AS rows_removed, max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL) GROUP BY ALL
"""


def daily_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which the event log has no data, no prices or anomalous volume.

    Use this to rule out data issues before interpreting a dip or spike in sales.
    """
    return quality.daily_health(ShopDataset(spark, data_dir).log())


DAILY_LOG_HEALTH_SQL = f"""
WITH logged AS (
    SELECT event_time::DATE AS event_day, 1 AS days, count(*) AS log_rows, count(price) AS priced,
           {sql.PURCHASES} AS purchases,
           median(log_rows) OVER (ORDER BY event_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
               AS usual_rows
    FROM shop_events WHERE event_time IS NOT NULL GROUP BY event_day)
SELECT *, CASE WHEN priced = 0 THEN 'no_prices' WHEN 3 * log_rows < usual_rows THEN 'low'
               WHEN log_rows > 3 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM logged
UNION ALL
SELECT event_day + 1, (lead(event_day) OVER (ORDER BY event_day) - event_day - 1)::INT AS gap,
       0, 0, 0, NULL, 'missing'
FROM logged QUALIFY gap > 0
"""


def remove_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates and double clicks (the same action repeated within one second).

    Only the first event in a run of near-duplicates is kept, regardless of the run's length.
    """
    return drop_double_clicks(ShopDataset(spark, data_dir).log())


REMOVE_NEAR_DUPLICATES_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT * FROM clean
QUALIFY coalesce(event_time - INTERVAL 1 SECOND > lag(event_time) OVER (
    PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time), true)
"""


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per month that join to a product, a category and a brand.

    Shows how much of the event log is covered by category- or brand-level reports.
    """
    dataset = ShopDataset(spark, data_dir)
    return quality.enrichment_coverage(dataset.events(), dataset.products())


ENRICHMENT_COVERAGE_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DIMENSION}
SELECT strftime(event_time, '%Y-%m') AS event_month, count(*) AS event_count,
       count(d.product_id) AS matched, count(category_id) AS rows_with_category,
       count(category_code) AS rows_with_code, count(brand) AS rows_with_brand
FROM clean c LEFT JOIN dimension d ON c.product_id = d.product_id GROUP BY event_month
"""


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have events but no matching catalogue row.

    Use their event counts and revenue to prioritise which missing products to add.
    """
    dataset = ShopDataset(spark, data_dir)
    return quality.unmatched_products(dataset.events(), dataset.catalog())


UNMATCHED_PRODUCTS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT product_id, count(*) AS event_count, {sql.PURCHASES} AS purchases, {sql.REVENUE} AS revenue,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM clean ANTI JOIN product_catalog USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""
