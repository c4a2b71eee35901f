"""Queries for shop traffic and session activity."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import journeys, traffic
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of distinct events by event type.

    Event types are not normalized, so misspelled and null types appear as separate rows.
    """
    return traffic.event_type_share(ShopDataset(spark, data_dir).events())


EVENT_TYPE_SHARE_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT event_type, count(*) AS event_count,
       100 * count(*) / sum(count(*)) OVER () AS "percent",
       printf('%.1f%%', round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10)
           AS percent_label,
       row_number() OVER (ORDER BY count(*) DESC, event_type NULLS LAST) AS type_rank
FROM clean GROUP BY event_type
"""


def count_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per calendar month.

    Useful as a quick check that every month was loaded. Events with a null timestamp are grouped
    under a null month, which sorts last.
    """
    return traffic.monthly_event_counts(ShopDataset(spark, data_dir).events())


MONTHLY_EVENT_COUNTS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT strftime(event_time, '%Y-%m') AS event_month, count(*) AS event_count,
       row_number() OVER (ORDER BY event_month NULLS LAST) AS month_position
FROM clean GROUP BY event_month
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts.

    Returns one row per day with activity. ``stickiness`` is the ratio of daily to 30-day active
    users (DAU/MAU).
    """
    return traffic.rolling_active_users(ShopDataset(spark, data_dir).log())


ROLLING_ACTIVE_USERS_SQL = """
WITH seen AS (
    SELECT DISTINCT user_id, event_time::DATE AS seen_on FROM shop_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT event_day, count(DISTINCT user_id) FILTER (seen_on = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (seen_on > event_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT seen_on AS event_day FROM seen)
JOIN seen ON seen_on BETWEEN event_day - 29 AND event_day
GROUP BY event_day
"""


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, event count, distinct products and revenue per session.

    Sessions are keyed by user and session ID, so an ID shared by two users produces two rows.
    """
    return journeys.session_summaries(ShopDataset(spark, data_dir).events())


SESSION_SUMMARIES_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT user_id, user_session, count(*) AS event_count, count(DISTINCT product_id) AS products,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       {sql.PURCHASES} AS purchases, {sql.REVENUE} AS revenue
FROM clean WHERE user_id IS NOT NULL AND user_session IS NOT NULL GROUP BY user_id, user_session
"""


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions reaching each funnel step (view, cart, purchase) per product.

    A step counts only if it occurs at or after the previous step. The two conversion rates show
    where users drop off.
    """
    return journeys.product_funnel(ShopDataset(spark, data_dir).log())


PRODUCT_FUNNEL_SQL = """
WITH steps AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER journey AS viewed_at
    FROM shop_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL
      AND user_session IS NOT NULL
    WINDOW journey AS (PARTITION BY user_id, user_session, product_id)),
journeys AS (
    SELECT product_id,
           min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at) AS carted_at,
           max(event_time) FILTER (event_type = 'purchase') AS bought_at
    FROM steps WHERE viewed_at IS NOT NULL GROUP BY user_id, user_session, product_id)
SELECT product_id, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought_at >= carted_at) AS purchased, carted / viewed AS cart_rate,
       coalesce(purchased / nullif(carted, 0), 0) AS purchase_rate
FROM journeys GROUP BY product_id
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added to a cart but not purchased by the same user within seven days.

    These are candidates for a cart reminder. Products that the user later removed from the cart
    are excluded.
    """
    return journeys.abandoned_carts(ShopDataset(spark, data_dir).log())


ABANDONED_CARTS_SQL = """
WITH carts AS (
    SELECT user_id, user_session, product_id, event_time AS carted_at, price FROM shop_events
    WHERE event_type = 'cart' AND event_time IS NOT NULL AND product_id IS NOT NULL
      AND user_id IS NOT NULL AND user_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, user_session, product_id
                               ORDER BY event_time DESC, price DESC NULLS LAST) = 1)
SELECT * FROM carts c
WHERE NOT EXISTS (
    SELECT 1 FROM shop_events e
    WHERE e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_time >= carted_at
      AND (e.event_type = 'remove_from_cart' AND e.user_session = c.user_session
           OR e.event_type = 'purchase' AND e.event_time <= carted_at + INTERVAL 168 HOUR))
"""
