"""Queries for customer activity, lifespan and value."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, drift
from tillhouse.operators.cleaning import compact_event_log
from tillhouse.plans.features import backfill_rfm_snapshots
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset, new_warehouse
from tillhouse.settings import NEXT_AS_OF

ACTIVE_ABOVE = 65


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with more than 65 events, along with their purchase count and spend.

    Covers the full event log and includes users with no purchases.
    """
    return customers.active_users(
        ShopDataset(spark, data_dir).events(), more_than=ACTIVE_ABOVE
    )


ACTIVE_USERS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT user_id, count(*) AS visit_count, {sql.PURCHASES} AS purchase_count,
       {sql.SPEND} AS total_spent
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > {ACTIVE_ABOVE}
"""


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, lifespan and spend metrics per customer.

    Covers the full event log and includes users with no purchases. Ratios default to 0 when the
    denominator is zero.
    """
    return customers.customer_metrics(ShopDataset(spark, data_dir).events())


CUSTOMER_METRICS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT user_id, count(*) AS visit_count, count(DISTINCT event_time::DATE) AS days_active,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS time_span_seconds,
       max(event_time) AS last_visit, min(event_time) AS first_visit,
       (epoch_us(TIMESTAMP '2023-03-01 12:00:00') - epoch_us(last_visit)) // 1000000
           AS recency_seconds,
       {sql.PURCHASES} AS purchase_count, {sql.SPEND} AS total_spent,
       count(DISTINCT date_trunc('month', event_time)) AS active_months,
       if(days_active = 0, 0, visit_count / days_active) AS avg_daily_visits,
       if(purchase_count = 0, 0, total_spent::DOUBLE / purchase_count) AS avg_purchase_value,
       if(purchase_count = 0, 0, visit_count / purchase_count) AS visits_per_purchase
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) features per customer.

    All segmentation uses these features. Users with no event time or unknown spend are excluded,
    so the result contains no nulls.
    """
    return ShopDataset(spark, data_dir).rfm()


RFM_FEATURES_SQL = f"WITH {sql.RFM} SELECT * FROM rfm"


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a quintile score from 1 to 5 for each RFM feature.

    The scores need no model and are easy to interpret. Ties get the same score, so bucket sizes
    can be uneven.
    """
    return customers.quintile_scores(ShopDataset(spark, data_dir).rfm())


RFM_QUINTILE_SCORES_SQL = f"""
WITH {sql.RFM}
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM rfm
"""


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time RFM snapshots for each customer as of the start of each month.

    Each snapshot uses only earlier events, so models and campaigns can be backtested without data
    leakage.
    """
    events = compact_event_log(ShopDataset(spark, data_dir).log(), daily=True)
    return backfill_rfm_snapshots(new_warehouse(spark), events).read()


MONTHLY_RFM_SNAPSHOTS_SQL = f"""
WITH {sql.DEDUPED_EVENTS}
SELECT taken_at::DATE AS snapshot_date, user_id,
       (epoch_us(taken_at) - epoch_us(max(event_time))) // 86400000000 AS recency_days,
       {sql.PURCHASES} AS frequency, {sql.REVENUE} AS monetary
FROM generate_series(TIMESTAMP '2022-11-01', TIMESTAMP '2023-03-01', INTERVAL 1 MONTH) s(taken_at)
JOIN clean ON event_time < taken_at
WHERE user_id IS NOT NULL GROUP BY taken_at, user_id
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly user cohorts.

    A user's cohort is the month of their first event. They count as retained in each later month
    in which they have an event.
    """
    return customers.cohort_retention(
        compact_event_log(ShopDataset(spark, data_dir).log(), daily=True)
    )


COHORT_RETENTION_SQL = f"""
WITH {sql.DEDUPED_EVENTS},
placed AS (
    SELECT *, date_trunc('month', min(event_time) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM clean WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, event_time)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers, {sql.REVENUE} AS revenue
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def rfm_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure RFM feature drift one month after the end of the season.

    A ``ks_distance`` near 0 means the segments are still representative. The closer it is to 1,
    the more they need refitting.
    """
    dataset = ShopDataset(spark, data_dir)
    current_rfm = customers.rfm_features(
        compact_event_log(dataset.log_with_delivery()), NEXT_AS_OF
    )
    return drift.feature_drift(dataset.rfm(), current_rfm)


RFM_FEATURE_DRIFT_SQL = f"""
WITH {sql.RECLUSTERED},
melted AS (
    UNPIVOT (SELECT *, true AS early FROM rfm UNION ALL SELECT *, false FROM later_rfm)
    ON recency_days, frequency, monetary INTO NAME feature VALUE x),
shares AS (
    SELECT *, count(*) FILTER (early) OVER up_to / count(*) FILTER (early) OVER whole
              - count(*) FILTER (NOT early) OVER up_to / count(*) FILTER (NOT early) OVER whole
              AS gap
    FROM melted WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, count(*) FILTER (early) AS users_before, count(*) FILTER (NOT early) AS users_after,
       avg(x) FILTER (early) AS mean_before, avg(x) FILTER (NOT early) AS mean_after,
       stddev_pop(x) FILTER (early) AS std_before, stddev_pop(x) FILTER (NOT early) AS std_after,
       max(abs(gap)) AS ks_distance
FROM shares GROUP BY feature HAVING users_before > 0 AND users_after > 0
"""
