"""Traffic metrics: event volume, event type distribution and active users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, month_label, month_of
from tillhouse.functions.numbers import percent_label, ratio
from tillhouse.operators.cleaning import filter_present
from tillhouse.operators.ranking import add_row_number

WEEK_DAYS = 7
MONTH_DAYS = 30


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events by exact event type, treating null as a separate group."""
    return events.groupBy("event_type").agg(F.count("*").alias("event_count"))


def event_type_share(events: DataFrame) -> DataFrame:
    """Return count, percentage and rank per type. Types are free text, so cardinality may be high."""
    sort_order = [F.desc("event_count"), F.asc_nulls_last("event_type")]
    ranked = add_row_number(event_type_counts(events), sort_order, "type_rank")
    total = ranked.agg(F.sum("event_count")).first()[0]
    percent = ratio(F.col("event_count") * 100, F.lit(total))
    return ranked.select(
        "event_type",
        "event_count",
        percent.alias("percent"),
        percent_label(percent).alias("percent_label"),
        "type_rank",
    )


def monthly_event_counts(events: DataFrame) -> DataFrame:
    """Count events per calendar month and number the months chronologically, nulls last."""
    monthly_counts = events.groupBy(month_of("event_time").alias("month")).count()
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("month")))
    return monthly_counts.select(
        month_label("month").alias("event_month"),
        F.col("count").alias("event_count"),
        position.cast("long").alias("month_position"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1-, 7- and 30-day windows for each active day.

    Each of a user's active days is carried forward until their next one. This counts every user
    once per window and reduces the distinct counts to sums. Duplicate events have no effect.
    """
    user_days = (
        filter_present(events, "user_id", "event_time")
        .select("user_id", day_of("event_time").alias("day"))
        .distinct()
    )
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_covered = F.least(F.datediff(next_active_day, "day"), F.lit(MONTH_DAYS))
    exploded_counts = (
        user_days.withColumn("reach", days_covered)
        .groupBy("day", "reach")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
    )
    rolling_sums = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(f"users_{days}d")
        for days in (1, WEEK_DAYS, MONTH_DAYS)
    ]
    daily_users = exploded_counts.groupBy(
        F.date_add("day", "age").alias("event_day")
    ).agg(*rolling_sums)
    return filter_present(daily_users, "users_1d").withColumn(
        "stickiness", ratio("users_1d", "users_30d")
    )
