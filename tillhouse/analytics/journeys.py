"""Session analytics: session summaries, conversion funnels and cart abandonment.

Sessions can be heavily skewed, as one crawler session may account for much of the log. This module
therefore uses aggregations, which combine map-side before the shuffle, and never a window
partitioned by session.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_bucket, seconds_between
from tillhouse.functions.measures import (
    CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
    has_event_type,
    last_price,
    purchase_count,
    purchase_revenue,
)
from tillhouse.functions.numbers import safe_ratio
from tillhouse.operators.cleaning import filter_present, purchases
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.sources.scratch import spool

# A journey consists of all events for one user and product within one session.
_JOURNEY_KEYS = ("user_id", "user_session", "product_id")


def _event_time_for_type(event_type: str) -> Column:
    return F.when(has_event_type(event_type), F.col("event_time"))


def session_summaries(events: DataFrame) -> DataFrame:
    """Return the duration, event count, distinct product count and spend of each user session."""
    start = F.min("event_time")
    end = F.max("event_time")
    return (
        filter_present(events, "user_id", "user_session")
        .groupBy("user_id", "user_session")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("product_id").alias("products"),
            start.alias("started_at"),
            end.alias("ended_at"),
            seconds_between(start, end).alias("duration_seconds"),
            purchase_count().alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
    )


def product_funnel(events: DataFrame) -> DataFrame:
    """Count each product's journeys through the ordered view, cart and purchase funnel.

    A journey converts if and only if it has a cart event between its first view and last purchase.
    Checking the first and last cart events is almost always enough. The other cart events are
    checked only when those two fall on opposite sides of the interval. Duplicate events do not
    affect the result.
    """
    funnel_events = filter_present(events, "event_time", *_JOURNEY_KEYS).filter(
        F.col("event_type").isin(VIEW, CART, PURCHASE)
    )
    journeys = funnel_events.groupBy(*_JOURNEY_KEYS).agg(
        F.min(_event_time_for_type(VIEW)).alias("first_view"),
        F.min(_event_time_for_type(CART)).alias("first_cart"),
        F.max(_event_time_for_type(CART)).alias("last_cart"),
        F.max(_event_time_for_type(PURCHASE)).alias("last_purchase"),
    )
    start = F.col("first_view")
    end = F.col("last_purchase")
    first_cart = F.col("first_cart")
    last_cart = F.col("last_cart")
    is_converted = first_cart.between(start, end) | last_cart.between(start, end)
    ambiguous_journey = F.when(
        (first_cart < start) & (start <= end) & (end < last_cart),
        F.struct("user_id", "user_session", start, end),
    )
    partial_counts = spool(
        filter_present(journeys, "first_view")
        .groupBy("product_id", ambiguous_journey.alias("unsettled"))
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(last_cart >= start).alias("carted"),
            F.count_if(is_converted).alias("sure"),
        )
    )
    carts = funnel_events.filter(has_event_type(CART)).select(
        *_JOURNEY_KEYS, "event_time"
    )
    candidates = filter_present(partial_counts, "unsettled").select(
        "product_id", "unsettled.*"
    )
    confirmed = (
        lookup_join(carts, measured(candidates), _JOURNEY_KEYS, "inner")
        .filter(F.col("event_time").between(start, end))
        .select(*_JOURNEY_KEYS, F.lit(1).alias("sure"))
        .distinct()
    )
    viewed = F.sum("viewed")
    carted = F.sum("carted")
    purchased = F.sum("sure")
    return (
        partial_counts.unionByName(confirmed, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            viewed.alias("viewed"),
            carted.alias("carted"),
            purchased.alias("purchased"),
            safe_ratio(carted, viewed).alias("cart_rate"),
            safe_ratio(purchased, carted).alias("purchase_rate"),
        )
    )


def abandoned_carts(
    events: DataFrame, timeout: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return products left in a cart that the user did not buy in any session within ``timeout``.

    Events are grouped into time buckets of length ``timeout``. A qualifying purchase exists if and
    only if the last purchase in the cart's bucket or the first in the next bucket qualifies, so an
    equi-join replaces a range join. Duplicate events do not affect the result.
    """
    valid_events = filter_present(events, "event_time", "product_id", "user_id")
    seconds = int(timeout.total_seconds())
    carted_at = F.col("carted_at")
    carts = (
        filter_present(valid_events, "user_session")
        .filter(F.col("event_type").isin(CART, REMOVE_FROM_CART))
        .groupBy(*_JOURNEY_KEYS)
        .agg(
            F.max(_event_time_for_type(CART)).alias("carted_at"),
            last_price(_event_time_for_type(CART)).alias("price"),
            F.max(_event_time_for_type(REMOVE_FROM_CART)).alias("removed_at"),
        )
        .filter(
            carted_at.isNotNull()
            & (F.isnull("removed_at") | (F.col("removed_at") < carted_at))
        )
        .select(
            *_JOURNEY_KEYS,
            "carted_at",
            "price",
            time_bucket("carted_at", seconds).alias("slot")
        )
    )
    bucket = time_bucket("event_time", seconds)
    event_time = F.col("event_time")
    purchase_buckets = (
        purchases(valid_events)
        .select("*", F.posexplode(F.array(bucket, bucket - 1)).alias("behind", "slot"))
        .groupBy("user_id", "product_id", "slot")
        .agg(
            F.max(F.when(F.col("behind") == 0, event_time)).alias("last_in_slot"),
            F.min(F.when(F.col("behind") == 1, event_time)).alias("first_in_next"),
        )
    )
    is_converted = (F.col("last_in_slot") >= carted_at) | (
        F.col("first_in_next") - carted_at <= timeout
    )
    return (
        lookup_join(carts, purchase_buckets, ["user_id", "product_id", "slot"])
        .filter(~F.coalesce(is_converted, F.lit(False)))
        .select(*_JOURNEY_KEYS, "carted_at", "price")
    )
