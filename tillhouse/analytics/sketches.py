"""Approximate metrics from bounded-size sketches, for queries whose exact result needs a shuffle.

Each task sketches its own partition. Sketches are merged in a two-level tree aggregation, first
within groups of tasks and then across groups, so larger inputs add tasks rather than larger merges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.buyers import buyer_stats, priced_purchases
from tillhouse.functions.dates import day_label, day_of, month_label, month_of
from tillhouse.functions.measures import is_purchase
from tillhouse.functions.numbers import as_double
from tillhouse.operators.cleaning import filter_present
from tillhouse.settings import REPORTING_PERIOD, Period

# With a KLL sketch of this size, 99% of quartile estimates are within 0.04% of their true rank.
QUANTILE_SKETCH_SIZE = 8192
# 2^15 registers give distinct counts a standard error of 0.6%.
HLL_BITS = 15
OVERALL_LABEL = "all"
TASKS_PER_MERGE = 1024


def _partial_aggregate(df: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Run the first aggregation level: row count ``n`` and measures per key and task group."""
    grouped = df.withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_PER_MERGE))
    return (
        grouped.groupBy(key, "tasks")
        .agg(F.count("*").alias("n"), *measures)
        .drop("tasks")
    )


def _quantile_sketches(df: DataFrame, key: str, column: str) -> DataFrame:
    sketch = F.kll_sketch_agg_double(as_double(column), QUANTILE_SKETCH_SIZE).alias(
        "sketch"
    )
    return _partial_aggregate(
        df, key, F.min(column).alias("low"), F.max(column).alias("high"), sketch
    )


def _estimate_quartiles(sketches: DataFrame, key: str, value_name: str) -> DataFrame:
    merged = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quartiles = F.kll_sketch_get_quantile_double(merged, F.lit([0.25, 0.5, 0.75]))
    return sketches.groupBy(key).agg(
        F.sum("n").alias("n"),
        F.min("low").alias(f"min_{value_name}"),
        *(quartiles[quartile - 1].alias(f"q{quartile}") for quartile in (1, 2, 3)),
        F.max("high").alias(f"max_{value_name}"),
    )


def approx_price_quartiles(
    raw_events: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate monthly and overall price quartiles in one pass over the raw events."""
    prices = priced_purchases(raw_events, period).select(
        month_of("event_time").alias("month"), "price"
    )
    labels = F.explode(F.array(month_label("month"), F.lit(OVERALL_LABEL)))
    sketches = _quantile_sketches(prices, "month", "price").withColumn(
        "period_label", labels
    )
    return _estimate_quartiles(sketches, "period_label", "price")


def approx_buyer_quartiles(
    events: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate quartiles of per-buyer purchase count, total spend and mean price."""
    measures = ["frequency", "total_spent", "avg_price"]
    buyers = buyer_stats(events, period).select(
        [as_double(name).alias(name) for name in measures]
    )
    values = buyers.unpivot([], measures, "measure", "value")
    return _estimate_quartiles(
        _quantile_sketches(values, "measure", "value"), "measure", "value"
    )


def daily_user_sketches(raw_events: DataFrame) -> DataFrame:
    """Return daily row counts and HyperLogLog sketches of users and buyers."""
    user_events = filter_present(raw_events, "user_id", "event_time").select(
        day_of("event_time").alias("event_day"),
        F.col("user_id").alias("users"),
        F.when(is_purchase(), F.col("user_id")).alias("buyers"),
    )
    columns = ("users", "buyers")
    partials = _partial_aggregate(
        user_events,
        "event_day",
        *(F.hll_sketch_agg(c, HLL_BITS).alias(c) for c in columns),
    )
    return partials.groupBy("event_day").agg(
        F.sum("n").alias("event_count"), *(F.hll_union_agg(c).alias(c) for c in columns)
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct users and buyers from daily sketches alone."""
    labels = {
        "day": day_label("event_day"),
        "month": month_label("event_day"),
        OVERALL_LABEL: F.lit(OVERALL_LABEL),
    }
    periods = F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_label"))
        .groupBy("grain", "period_label")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
        )
    )


def frequent_keys(
    df: DataFrame,
    columns: Sequence[str] = ("product_id", "user_id"),
    min_share: float = 0.001,
) -> DataFrame:
    """Estimate heavy-hitter counts: values in at least ``min_share`` of a column's non-null rows.

    A frequent-items sketch tracking ``20 / min_share`` values has a frequency error below
    ``min_share / 4``. A threshold of ``0.75 * min_share`` therefore keeps every value above
    ``min_share`` and none below ``min_share / 2``.
    """
    max_items_tracked = F.lit(round(20 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(round(2 / min_share))
    )
    keys = filter_present(
        df.unpivot([], list(columns), "key_column", "key_value"), "key_value"
    )
    key_counts = (
        _partial_aggregate(keys, "key_column", sketch.alias("sketch"))
        .groupBy("key_column")
        .agg(top_k.alias("top"), F.sum("n").alias("total_rows"))
        .select(
            "key_column",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
    )
    return key_counts.filter(
        F.col("estimated_rows") >= F.col("total_rows") * min_share * 0.75
    )
