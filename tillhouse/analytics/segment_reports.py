"""Customer segment reports: profiles, purchasing behaviour and migration.

``clustered`` has one row per customer, with the RFM features and a ``cluster`` column.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.measures import sum_amount
from tillhouse.functions.numbers import count_label, ratio
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.cleaning import filter_present, purchases
from tillhouse.operators.distributions import quartiles
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import RFM_FEATURES

DAYS_PER_MONTH = 30
# Bubble chart size is BUBBLE_BASE plus BUBBLE_RANGE scaled by the segment's relative median spend.
BUBBLE_BASE = 500
BUBBLE_RANGE = 2000


def segment_sizes(
    clustered: DataFrame, by: Sequence[str] = ("cluster", "segment")
) -> DataFrame:
    """Count the customers in each segment, ordered by cluster."""
    return clustered.groupBy(*by).agg(F.count("*").alias("customers")).orderBy(*by)


def segment_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, exact feature medians and spend relative to the top cluster."""
    unpivoted = clustered.unpivot("cluster", list(RFM_FEATURES), "feature", "amount")
    medians = [
        F.max(F.when(F.col("feature") == name, F.col("q2"))).alias(f"median_{name}")
        for name in RFM_FEATURES
    ]
    cluster_stats = (
        quartiles(unpivoted, "amount", by=["cluster", "feature"])
        .groupBy("cluster")
        .agg(F.max("n").alias("customers"), *medians)
    )
    relative_spend = ratio(
        "median_monetary", F.max("median_monetary").over(Window.partitionBy())
    )
    return cluster_stats.select(
        "cluster",
        "customers",
        count_label("customers").alias("customers_label"),
        "median_recency_days",
        (F.col("median_recency_days") / DAYS_PER_MONTH).alias("median_recency_months"),
        "median_frequency",
        "median_monetary",
        F.col("median_monetary").try_cast("long").alias("monetary_whole"),
        (BUBBLE_BASE + BUBBLE_RANGE * relative_spend).alias("weight"),
    )


def segment_brand_revenue(
    clustered: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate purchases, buyers and revenue by cluster and brand (null for unknown brands)."""
    sales = filter_present(purchases(events), "user_id").select(
        "user_id", "product_id", "price"
    )
    per_user = (
        enrich_events(sales, products)
        .groupBy("user_id", "brand")
        .agg(F.count("*").alias("units"), F.sum("price").alias("spent"))
    )
    return (
        lookup_join(
            per_user, clustered.select("user_id", "cluster"), ["user_id"], "inner"
        )
        .groupBy("cluster", "brand")
        .agg(
            F.sum("units").alias("purchases"),
            F.count("*").alias("buyers"),
            sum_amount("spent").alias("revenue"),
        )
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count customers per cluster transition. New customers have a null ``from_cluster``."""
    previous = before.select("user_id", F.col("cluster").alias("from_cluster"))
    current = after.select("user_id", F.col("cluster").alias("to_cluster"))
    transitions = current.join(previous, "user_id", "left")
    return transitions.groupBy("from_cluster", "to_cluster").agg(
        F.count("*").alias("customers")
    )


def purchase_backtest(
    clustered: DataFrame, later_events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each cluster's buyer count, buyer rate and revenue for purchases after ``as_of``."""
    later_spend = (
        purchases(later_events)
        .filter(F.col("event_time") > timestamp_literal(as_of))
        .groupBy("user_id")
        .agg(sum_amount("price").alias("spent"))
    )
    return (
        clustered.join(later_spend, "user_id", "left")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("customers"),
            F.count("spent").alias("later_buyers"),
            ratio(F.count("spent"), F.count("*")).alias("buyer_rate"),
            sum_amount("spent").alias("later_revenue"),
        )
    )
