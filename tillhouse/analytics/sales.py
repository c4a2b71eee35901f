"""Purchase and revenue time series. Periods without purchases are omitted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    day_label,
    day_of,
    month_label,
    month_name,
    month_of,
)
from tillhouse.functions.measures import sum_amount
from tillhouse.functions.numbers import ratio
from tillhouse.operators.cleaning import filter_present, purchases
from tillhouse.settings import ALL_TIME, REPORTING_PERIOD, Period

MILLION = 1_000_000
DAILY_TOTALS_SCHEMA = (
    "sale_day date, purchases bigint, priced bigint, revenue decimal(28,2)"
)


def daily_totals(events: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return daily purchase count, priced purchase count and revenue. All three are additive."""
    dated_purchases = filter_present(purchases(events, period), "event_time")
    return dated_purchases.groupBy(day_of("event_time").alias("sale_day")).agg(
        F.count("*").alias("purchases"),
        F.count("price").alias("priced"),
        sum_amount("price").alias("revenue"),
    )


def summed_totals() -> list[Column]:
    """Return the aggregate expressions that roll up ``daily_totals`` rows."""
    return [
        F.sum("purchases").alias("purchases"),
        F.sum("priced").alias("priced"),
        sum_amount("revenue").alias("revenue"),
    ]


def average_price() -> Column:
    """Compute the mean price from a totals row, excluding purchases with a null price."""
    return ratio("revenue", "priced").alias("avg_price")


def sales_trend(events: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return daily and monthly time series of purchases, revenue and mean item price.

    ``series_index`` is the row's position on the chart axis, and ``starts_month`` marks where to
    place month labels. The windows process at most one row per day, regardless of input size.
    """
    day = F.col("sale_day")
    start = F.col("period_start")
    grains = F.create_map(F.lit("day"), day, F.lit("month"), month_of(day))
    series = (
        daily_totals(events, period)
        .select("*", F.explode(grains).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(*summed_totals())
    )
    window = Window.partitionBy("grain").orderBy(start)
    label = F.when(F.col("grain") == "day", day_label(start)).otherwise(
        month_label(start)
    )
    is_same_month = month_of(start).eqNullSafe(month_of(F.lag(start).over(window)))
    return series.select(
        "grain",
        "period_start",
        label.alias("period_label"),
        month_name(start).alias("month_name"),
        "purchases",
        "revenue",
        ratio("revenue", F.lit(MILLION)).alias("revenue_millions"),
        average_price(),
        (F.row_number().over(window) - 1).cast("long").alias("series_index"),
        (~is_same_month).alias("starts_month"),
    )


def daily_buyers(events: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return daily distinct buyers, new buyers (first purchase within the period) and spend."""
    user_days = (
        filter_present(purchases(events, period), "user_id", "event_time")
        .groupBy("user_id", day_of("event_time").alias("sale_day"))
        .agg(F.sum("price").alias("spent"))
        .withColumn("first_day", F.min("sale_day").over(Window.partitionBy("user_id")))
    )
    daily_stats = user_days.groupBy("sale_day").agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("sale_day") == F.col("first_day")).alias("new_buyers"),
        sum_amount("spent").alias("revenue"),
    )
    return daily_stats.withColumn("spend_per_buyer", ratio("revenue", "buyers"))
