"""Queries for category, brand and product performance."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import affinity, merchandise
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and revenue over the category hierarchy.

    Depth 2 is a subcategory, 1 a department and 0 the grand total. ``buyers`` is a distinct count
    at each depth, so unlike the other measures it is not additive.
    """
    dataset = ShopDataset(spark, data_dir)
    return merchandise.category_rollup(dataset.events(), dataset.products())


CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DIMENSION}
SELECT (2 - grouping(department) - grouping(subcategory))::INT AS depth, department, subcategory,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, {sql.REVENUE} AS revenue
FROM (SELECT *, coalesce(nullif(split_part(category_code, '.', 1), ''), 'unknown') AS department,
             coalesce(nullif(split_part(category_code, '.', 2), ''), 'unknown') AS subcategory
      FROM clean LEFT JOIN dimension USING (product_id) WHERE event_type = 'purchase')
GROUP BY ROLLUP (department, subcategory) HAVING count(*) > 0
"""


def top_brands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten brands by revenue in each month.

    Revenue share is relative to the month's total revenue, including unbranded products.
    """
    dataset = ShopDataset(spark, data_dir)
    return merchandise.top_brands_by_month(dataset.events(), dataset.products())


TOP_BRANDS_BY_MONTH_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DIMENSION},
brands AS (
    SELECT date_trunc('month', event_time)::DATE AS sale_month, brand, count(*) AS purchases,
           {sql.REVENUE} AS revenue, sum(sum(price)) OVER (PARTITION BY sale_month) AS total
    FROM clean LEFT JOIN dimension USING (product_id)
    WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY sale_month, brand)
SELECT sale_month, brand,
       row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC, brand)::INT AS brand_rank,
       purchases, revenue, revenue::DOUBLE / nullif(total, 0) AS revenue_share
FROM brands WHERE brand IS NOT NULL QUALIFY brand_rank <= 10
"""


def event_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart actions and purchases per category.

    ``purchases_per_view`` distinguishes categories that convert from those that are only browsed.
    """
    dataset = ShopDataset(spark, data_dir)
    return merchandise.event_mix_by_category(dataset.events(), dataset.products())


EVENT_MIX_BY_CATEGORY_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DIMENSION}
SELECT category_id, count(*) FILTER (event_type = 'view') AS "views",
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'remove_from_cart') AS removals, {sql.PURCHASES} AS purchases,
       count(*) - "views" - carts - removals - purchases AS other_events,
       coalesce(purchases / nullif("views", 0), 0) AS purchases_per_view
FROM clean LEFT JOIN dimension USING (product_id) GROUP BY category_id
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, with their support and lift.

    A lift above 1 means the products co-occur more often than expected if they were independent.
    """
    return affinity.products_bought_together(ShopDataset(spark, data_dir).log())


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT user_id, user_session, product_id FROM shop_events
          WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL
            AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b USING (user_id, user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
"""
