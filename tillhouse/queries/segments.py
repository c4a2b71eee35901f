"""Queries for customer segments with fixed rather than fitted centroids."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import segment_quality, segment_reports, segments
from tillhouse.analytics.customers import rfm_features
from tillhouse.operators.cleaning import compact_event_log, dedup_events, union_events
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset
from tillhouse.settings import AS_OF, NEXT_AS_OF
from tillhouse.sources.scratch import spool


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's recency, frequency and monetary (RFM) features to z-scores.

    Scaling prevents spend from dominating the distance metric. Uses the population standard
    deviation; a constant feature is mapped to 0.
    """
    return segments.standardize_rfm(ShopDataset(spark, data_dir).rfm())


STANDARDIZE_RFM_SQL = f"""
WITH {sql.CLUSTERED} SELECT user_id, recency_z, frequency_z, monetary_z FROM clustered
"""


def assign_to_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest fixed centroid and add the segment name.

    Fixed centroids keep segments comparable across runs.
    """
    _, clustered_df = segments.assign_to_centres(ShopDataset(spark, data_dir).rfm())
    return segments.name_segments(clustered_df)


ASSIGN_TO_GIVEN_CENTRES_SQL = f"""
WITH {sql.CLUSTERED}
SELECT user_id, recency_days, frequency, monetary, cluster, distance,
       ['Inactive customers', 'Cluster 2', 'Gold customers', 'Silver customers'][cluster + 1]
           AS segment
FROM clustered
"""


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each named fixed segment."""
    return segment_reports.segment_sizes(assign_to_given_centres(spark, data_dir))


SEGMENT_SIZES_SQL = f"""
SELECT cluster, segment, count(*) AS customers FROM ({ASSIGN_TO_GIVEN_CENTRES_SQL}) GROUP BY ALL
"""


def rank_segments_by_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters by loyalty score and assign segment names by rank.

    The score is ``mean_monetary * mean_frequency / (mean_recency_days + 1)``.
    """
    _, clustered_df = segments.assign_to_centres(ShopDataset(spark, data_dir).rfm())
    return segments.rank_segments(clustered_df)


RANK_SEGMENTS_BY_LOYALTY_SQL = f"""
WITH {sql.CLUSTERED}
SELECT *, row_number() OVER (ORDER BY loyalty_score DESC NULLS LAST, cluster)::INT AS loyalty_rank,
       ['Gold customers', 'Silver customers', 'New customers', 'Inactive customers'][loyalty_rank]
           AS segment
FROM (SELECT cluster, count(*) AS customers, avg(recency_days) AS mean_recency_days,
             avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
             mean_monetary * mean_frequency / nullif(mean_recency_days + 1, 0) AS loyalty_score
      FROM clustered GROUP BY cluster)
"""


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size and median recency, frequency and spend.

    Medians are used because a few high spenders would skew the means. ``weight`` is the cluster's
    marker size in a bubble chart.
    """
    _, clustered_df = segments.assign_to_centres(ShopDataset(spark, data_dir).rfm())
    return segment_reports.segment_profiles(clustered_df)


SEGMENT_PROFILES_SQL = f"""
WITH {sql.CLUSTERED}
SELECT *, trunc(median_monetary)::BIGINT AS monetary_whole,
       500 + 2000 * median_monetary / nullif(max(median_monetary) OVER (), 0) AS weight
FROM (SELECT cluster, count(*) AS customers, format('{{:,}}', count(*)) AS customers_label,
             median(recency_days) AS median_recency_days,
             median(recency_days) / 30 AS median_recency_months,
             median(frequency) AS median_frequency,
             median((100 * monetary)::HUGEINT) / 100 AS median_monetary
      FROM clustered GROUP BY cluster)
"""


def segment_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by cluster and brand.

    Unmatched products and missing brands are grouped under a null brand, so each cluster's rows sum
    to its total spend.
    """
    dataset = ShopDataset(spark, data_dir)
    events_df = spool(compact_event_log(dataset.log()))
    _, clustered_df = segments.assign_to_centres(rfm_features(events_df))
    return segment_reports.segment_brand_revenue(
        clustered_df, events_df, dataset.products()
    )


SEGMENT_BRAND_REVENUE_SQL = f"""
WITH {sql.CLUSTERED}, {sql.DIMENSION}
SELECT cluster, brand, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       {sql.REVENUE} AS revenue
FROM clean JOIN clustered USING (user_id) LEFT JOIN dimension USING (product_id)
WHERE event_type = 'purchase' GROUP BY cluster, brand
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between clusters after adding the next month's events.

    Both months use the scaler fitted on the first, so transitions reflect changes in customer
    behaviour rather than in scaling.
    """
    dataset = ShopDataset(spark, data_dir)
    history_df = spool(compact_event_log(dataset.log()))
    merged_df = compact_event_log(union_events(history_df, dataset.delivery()))
    model, baseline_df = segments.assign_to_centres(rfm_features(history_df, AS_OF))
    return segment_reports.segment_migration(
        baseline_df, model.assign(rfm_features(merged_df, NEXT_AS_OF))
    )


SEGMENT_MIGRATION_SQL = f"""
WITH {sql.RECLUSTERED}
SELECT c.cluster AS from_cluster, r.cluster AS to_cluster, count(*) AS customers
FROM reclustered r LEFT JOIN clustered c USING (user_id) GROUP BY ALL
"""


def segment_purchase_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well the clusters predict purchases in the following month.

    The later purchases are excluded from the features, so the evaluation is out of sample.
    """
    dataset = ShopDataset(spark, data_dir)
    _, clustered_df = segments.assign_to_centres(dataset.rfm())
    return segment_reports.purchase_backtest(
        clustered_df, dedup_events(dataset.delivery()), AS_OF
    )


SEGMENT_PURCHASE_BACKTEST_SQL = f"""
WITH {sql.CLUSTERED},
later AS (
    SELECT DISTINCT * FROM event_delivery
    WHERE event_type = 'purchase' AND event_time > TIMESTAMP '2023-03-01 12:00:00')
SELECT cluster, count(DISTINCT c.user_id) AS customers, count(DISTINCT l.user_id) AS later_buyers,
       later_buyers / customers AS buyer_rate, {sql.REVENUE} AS later_revenue
FROM clustered c LEFT JOIN later l ON c.user_id = l.user_id GROUP BY cluster
"""


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster cohesion and separation using silhouette scores over all customers.

    A mean score near 1 indicates a well-separated cluster; a score near 0 indicates overlap with
    another cluster.
    """
    model, clustered_df = segments.assign_to_centres(ShopDataset(spark, data_dir).rfm())
    return segment_quality.silhouettes(clustered_df, model.scaler)


SEGMENT_SILHOUETTE_SQL = f"""
WITH {sql.CLUSTERED},
moments AS (
    SELECT cluster AS other, count(*) AS n, avg(recency_z) AS r, avg(frequency_z) AS f,
           avg(monetary_z) AS m,
           var_pop(recency_z) + var_pop(frequency_z) + var_pop(monetary_z) AS spread
    FROM clustered GROUP BY cluster),
reaches AS (
    SELECT *, (recency_z - r) ** 2 + (frequency_z - f) ** 2 + (monetary_z - m) ** 2 AS to_mean
    FROM clustered, moments),
users AS (
    SELECT cluster, max(to_mean) FILTER (other = cluster) AS to_own_mean,
           max((to_mean + spread) * n / nullif(n - 1, 0)) FILTER (other = cluster) AS a,
           min(to_mean + spread) FILTER (other <> cluster) AS b
    FROM reaches GROUP BY user_id, cluster)
SELECT cluster, count(*) AS customers,
       avg(coalesce((b - a) / greatest(a, b), 0)) AS mean_silhouette, sum(to_own_mean) AS cost
FROM users GROUP BY cluster
"""
