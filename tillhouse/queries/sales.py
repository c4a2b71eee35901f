"""Queries for sales trends and buyer metrics in the reporting period."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import buyers, sales
from tillhouse.plans.reports import warn_if_no_purchases
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset
from tillhouse.settings import REPORTING_PERIOD


def sales_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count, revenue and average price by day and by month.

    Covers the reporting period. Purchases count units sold, not buyers. Purchases with a null price
    are counted, but excluded from revenue and the average.
    """
    dataset = ShopDataset(spark, data_dir)
    warn_if_no_purchases(dataset.log(), REPORTING_PERIOD)
    return sales.sales_trend(dataset.events(), REPORTING_PERIOD)


SALES_TREND_REPORT_SQL = f"""
WITH {sql.PERIOD_PURCHASES},
periods AS (
    SELECT 'day' AS grain, event_time::DATE AS period_start,
           strftime(event_time, '%Y-%m-%d') AS period_label, * FROM bought
    UNION ALL
    SELECT 'month', date_trunc('month', event_time)::DATE, strftime(event_time, '%Y-%m'), *
    FROM bought)
SELECT grain, period_start, period_label, strftime(period_start, '%b') AS month_name,
       count(*) AS purchases, {sql.REVENUE} AS revenue, revenue::DOUBLE / 1e6 AS revenue_millions,
       avg(price) AS avg_price,
       row_number() OVER (PARTITION BY grain ORDER BY period_start) - 1 AS series_index,
       period_start = min(period_start) OVER (PARTITION BY grain, period_label[:7]) AS starts_month
FROM periods GROUP BY grain, period_start, period_label
"""


def daily_buyers_and_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct buyers, first-time buyers and spend per buyer for each day.

    Unlike the sales trend, this counts users rather than units. First-time buyers are identified by
    their first purchase within the reporting period.
    """
    return sales.daily_buyers(ShopDataset(spark, data_dir).events())


DAILY_BUYERS_AND_SPEND_SQL = f"""
WITH {sql.PERIOD_PURCHASES}
SELECT sale_day, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (sale_day = first_day) AS new_buyers,
       {sql.REVENUE} AS revenue, revenue::DOUBLE / buyers AS spend_per_buyer
FROM (SELECT *, event_time::DATE AS sale_day,
             min(event_time::DATE) OVER (PARTITION BY user_id) AS first_day
      FROM bought WHERE user_id IS NOT NULL)
GROUP BY sale_day
"""


def user_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase count, total spend and average item price per buyer.

    Only purchases in the reporting period with a non-null price are included. The buyer histograms
    are built from these metrics.
    """
    return buyers.buyer_stats(ShopDataset(spark, data_dir).events())


USER_PURCHASE_STATS_SQL = f"WITH {sql.BUYERS} SELECT * FROM buyers"


def customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per purchase frequency bin and per total spend bin.

    Empty bins are included with a count of 0. A buyer outside a histogram's range is excluded from
    that histogram only.
    """
    return buyers.buyer_histograms(ShopDataset(spark, data_dir).events())


CUSTOMER_HISTOGRAMS_SQL = f"""
WITH {sql.BUYERS},
bins AS (
    SELECT 'frequency' AS measure, low::INT AS bin_low, low::INT + 10 AS bin_high, 40 AS top
    FROM range(0, 40, 10) r(low)
    UNION ALL SELECT 'spend', low::INT, low::INT + 50, 250 FROM range(0, 250, 50) r(low)),
amounts AS (
    SELECT 'frequency' AS measure, frequency AS amount FROM buyers
    UNION ALL SELECT 'spend', total_spent FROM buyers)
SELECT measure, bin_low, bin_high,
       count(*) FILTER (amount >= bin_low AND amount < bin_high
                        OR amount = top AND bin_high = top) AS customers
FROM bins LEFT JOIN amounts USING (measure) GROUP BY ALL
"""


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 1,000 customers by total spend.

    Spend is net of negative prices and limited to the reporting period. Ties are broken by
    ascending user ID.
    """
    return buyers.top_spenders(ShopDataset(spark, data_dir).events())


TOP_SPENDERS_SQL = f"""
WITH {sql.BUYERS}
SELECT user_id, row_number() OVER (ORDER BY total_spent DESC, user_id)::INT AS spend_rank,
       frequency AS purchases, total_spent
FROM buyers QUALIFY spend_rank <= 1000
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue share by buyer spend decile.

    Decile 1 contains the highest spenders, so ``cumulative_share`` measures how concentrated
    revenue is among the top buyers.
    """
    return buyers.revenue_concentration(ShopDataset(spark, data_dir).events())


REVENUE_CONCENTRATION_SQL = f"""
WITH {sql.BUYERS},
deciles AS (
    SELECT decile, count(*) AS buyers, sum(total_spent)::DECIMAL(28, 2) AS revenue,
           min(total_spent) AS min_spend
    FROM (SELECT *, (1 + 10 * (row_number() OVER (ORDER BY total_spent DESC, user_id) - 1)
                         // count(*) OVER ())::INT AS decile FROM buyers)
    GROUP BY decile)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       sum(revenue) OVER (ORDER BY decile)::DOUBLE / nullif(sum(revenue) OVER (), 0)
           AS cumulative_share
FROM deciles
"""


def user_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket count and average and maximum basket value per buyer.

    A basket is one user's purchases in one session, the closest proxy for an order in the log.
    """
    return buyers.basket_stats(ShopDataset(spark, data_dir).events())


USER_BASKET_STATS_SQL = f"""
WITH {sql.PRICED_PURCHASES}
SELECT user_id, count(*) AS baskets, sum(size)::BIGINT AS units,
       sum(worth)::DECIMAL(28, 2) AS total_spent, avg(worth) AS avg_basket_value,
       max(worth)::DECIMAL(28, 2) AS max_basket_value
FROM (SELECT user_id, count(*) AS size, sum(price) AS worth FROM priced
      WHERE user_id IS NOT NULL AND user_session IS NOT NULL GROUP BY user_id, user_session)
GROUP BY user_id
"""
