"""Event deduplication, filtering and data cleaning."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, time_bucket, in_period
from tillhouse.functions.fields import decimal
from tillhouse.functions.measures import is_purchase
from tillhouse.operators.joins import fits_broadcast, bloom_prefilter
from tillhouse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, PRICE_TYPE
from tillhouse.settings import ALL_TIME, Period
from tillhouse.sources.scratch import spool


def union_events(*batches: DataFrame) -> DataFrame:
    """Union event DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, (batch.to(EVENT_SCHEMA) for batch in batches))


def filter_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down."""
    return df.filter(
        reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in columns))
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate events using null-safe equality and exact string and timestamp matching.

    Extra columns, such as product attributes, come from an arbitrary duplicate.
    """
    return events.dropDuplicates(list(EVENT_COLUMNS))


def compact_event_log(raw_events: DataFrame, daily: bool = False) -> DataFrame:
    """Reduce a raw log to its distinct purchases and each user's latest non-purchase event.

    Recency, frequency and spend depend only on these rows. Non-purchase events keep only user and
    time, so partial aggregation collapses them and only a small part of the log is shuffled.
    With ``daily``, one is kept per user per day, enough for point-in-time queries at any midnight.
    """
    purchase_columns = [
        F.when(is_purchase(), F.col(name)).alias(name)
        for name in EVENT_COLUMNS
        if name not in ("event_time", "user_id")
    ]
    time_key = F.when(is_purchase(), F.col("event_time"))
    if daily:
        time_key = time_key.otherwise(day_of("event_time").cast("timestamp_ntz"))
    grouped = raw_events.groupBy("user_id", time_key.alias("slot"), *purchase_columns)
    return grouped.agg(F.max("event_time").alias("event_time")).select(*EVENT_COLUMNS)


def drop_double_clicks(events: DataFrame, seconds: int = 1) -> DataFrame:
    """Drop exact duplicates and events that repeat the same action within ``seconds``, inclusive.

    Events are grouped into time buckets of that length. Only an action's first event in a bucket
    is kept, and only if the previous bucket's last event is not too close. This takes a single
    aggregation, so no task has to sort a crawler's full history. A hash-only pass first finds the
    few consecutive buckets of the same action; only those receive the previous bucket's events.
    """
    action_columns = [name for name in EVENT_COLUMNS if name != "event_time"]
    time = F.col("event_time")
    bucket = time_bucket("event_time", seconds)

    def assign_buckets(offset: Column) -> DataFrame:
        df = events.select(*EVENT_COLUMNS, bucket.alias("slot"), offset.alias("ahead"))
        df = df.withColumn("slot", F.col("slot") + F.col("ahead"))
        return df.withColumn("key", F.xxhash64(*action_columns, "slot"))

    grouped = assign_buckets(F.explode(F.lit([0, 1]))).groupBy("key")
    overlap_flags = grouped.agg((F.min("ahead") < F.max("ahead")).alias("both"))
    adjacent_keys = spool(overlap_flags.filter("both").select("key"))
    if fits_broadcast(adjacent_keys):
        prior_events = assign_buckets(F.lit(1)).join(
            F.broadcast(adjacent_keys), "key", "left_semi"
        )
    else:
        prior_events = bloom_prefilter(assign_buckets(F.lit(1)), adjacent_keys)
    buckets = (
        assign_buckets(F.lit(0))
        .unionByName(prior_events)
        .groupBy(*action_columns, "slot")
        .agg(
            F.min(F.when(F.col("ahead") == 0, time)).alias("event_time"),
            F.max(F.when(F.col("ahead") == 1, time)).alias("previous"),
        )
    )
    is_repeat = F.coalesce(
        time - F.col("previous") <= timedelta(seconds=seconds), F.lit(False)
    )
    is_undated = F.col("slot").isNull()
    return buckets.filter(is_undated | (time.isNotNull() & ~is_repeat)).select(
        *EVENT_COLUMNS
    )


def purchases(events: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the purchase events in ``period``, including those with a null price or user."""
    return events.filter(is_purchase() & in_period("event_time", period))


def clean_prices(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column into ``price``, dropping rows where it is not a plain number."""
    price = decimal(PRICE_TYPE.precision, PRICE_TYPE.scale).convert(F.col(column))
    return filter_present(df.withColumn("price", price), "price")


def clean_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN feature and replace infinite feature values with 0."""
    floats = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    complete = df.dropna(subset=list(columns))
    return (
        complete.replace([float("inf"), float("-inf")], 0.0, floats)
        if floats
        else complete
    )
