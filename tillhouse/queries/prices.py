"""Queries for price distributions and price history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import prices
from tillhouse.plans.reports import warn_if_no_purchases
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset
from tillhouse.settings import REPORTING_PERIOD

# Box plot statistics per series. Requires a table ``amounts(series, amount)``.
_BOX_STATS_CTE = f"""boxes AS (
    SELECT series, count(*) AS n, avg(amount) AS mean_value, stddev_samp(amount) AS std_value,
           min(amount) AS min_value, q1, q2, q3, max(amount) AS max_value,
           least(q1, min(amount) FILTER (inside)) AS whisker_low,
           greatest(q3, max(amount) FILTER (inside)) AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT *, quantile_cont(amount, 0.25) OVER alike AS q1,
                 quantile_cont(amount, 0.5) OVER alike AS q2,
                 quantile_cont(amount, 0.75) OVER alike AS q3,
                 amount BETWEEN {sql.LOW_FENCE} AND {sql.HIGH_FENCE} AS inside
          FROM amounts WINDOW alike AS (PARTITION BY series))
    GROUP BY series, q1, q2, q3)"""


def price_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary and box plot statistics for item prices and per-buyer mean prices.

    The first series has one value per purchase in the reporting period; the second, one per buyer.
    """
    dataset = ShopDataset(spark, data_dir)
    warn_if_no_purchases(dataset.log(), REPORTING_PERIOD)
    return prices.price_distribution(dataset.events(), REPORTING_PERIOD)


PRICE_DISTRIBUTION_REPORT_SQL = f"""
WITH {sql.BUYERS},
amounts AS (
    SELECT 'item_price' AS series, price::DOUBLE AS amount FROM priced
    UNION ALL SELECT 'user_average_price', avg_price FROM buyers),
{_BOX_STATS_CTE}
SELECT * FROM boxes
"""


def price_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for purchase prices per category.

    A price that is an outlier overall may be typical for its category. Uncategorised products are
    grouped under a null category.
    """
    dataset = ShopDataset(spark, data_dir)
    return prices.price_box_by_category(dataset.events(), dataset.products())


PRICE_BOX_BY_CATEGORY_SQL = f"""
WITH {sql.PRICED_PURCHASES}, {sql.DIMENSION},
amounts AS (
    SELECT category_id AS series, price::DOUBLE AS amount
    FROM priced LEFT JOIN dimension USING (product_id)),
{_BOX_STATS_CTE}
SELECT series AS category_id, n, q1, q2, q3, whisker_low, whisker_high, outliers FROM boxes
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose price falls outside the box plot whiskers.

    These are the outlier points on the price box plot and a good starting point for finding
    pricing errors.
    """
    return prices.price_outliers(ShopDataset(spark, data_dir).events())


PRICE_OUTLIERS_SQL = (
    f"WITH {sql.PRICED_PURCHASES} {sql.select_outliers('priced', 'price', 'priced')}"
)


def user_average_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers whose mean item price is an outlier among all buyers.

    The quartiles weight all buyers equally, regardless of purchase volume.
    """
    return prices.buyer_price_outliers(ShopDataset(spark, data_dir).events())


USER_AVERAGE_PRICE_OUTLIERS_SQL = f"""
WITH {sql.BUYERS}, means AS (SELECT user_id, frequency AS purchases, avg_price FROM buyers)
{sql.select_outliers("means", "avg_price", "means")}
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history (SCD Type 2) from its event prices.

    The catalogue has no prices, so events are the only source of this history. Each validity
    interval lasts until the daily closing price changes; the current one has a null ``valid_to``.
    """
    return prices.price_history(ShopDataset(spark, data_dir).log())


PRODUCT_PRICE_HISTORY_SQL = """
WITH closing AS (
    SELECT product_id, event_time::DATE AS seen_on, price FROM shop_events
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, seen_on ORDER BY event_time DESC, price DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seen_on)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY seen_on) AS run
    FROM closing)
SELECT product_id, min(seen_on) AS valid_from,
       lead(min(seen_on)) OVER (PARTITION BY product_id ORDER BY min(seen_on)) AS valid_to,
       price, count(*) AS observed_days
FROM runs GROUP BY product_id, price, run
"""
