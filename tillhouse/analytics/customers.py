"""All-time activity, lifespan and spend metrics per customer, including non-buyers.

Recency, frequency and monetary value (RFM) and cohort metrics count only purchases and users. For
these, ``compact_event_log`` is a cheaper way to prepare raw events than full deduplication.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    day_of,
    timestamp_literal,
    month_of,
    full_days_between,
    seconds_between,
)
from tillhouse.functions.measures import (
    customer_spend,
    is_purchase,
    sum_amount,
    purchase_count,
    purchase_revenue,
)
from tillhouse.functions.numbers import integer_quotient, ratio, safe_ratio
from tillhouse.operators.cleaning import clean_features, dedup_events, filter_present
from tillhouse.operators.ranking import rank_values, value_up_to
from tillhouse.schemas import ACTIVITY_FEATURES, MONEY_TYPE, RFM_FEATURES
from tillhouse.settings import AS_OF, SEED, SNAPSHOT_DATES
from tillhouse.sources.scratch import materialize

SCORE_LEVELS = 5
_MAX_BROADCAST_USERS = 1_000_000


def activity_measures() -> list[Column]:
    """Return aggregate expressions for event count ("visits"), purchase count and spend."""
    return [
        F.count("*").alias("visit_count"),
        purchase_count().alias("purchase_count"),
        customer_spend().alias("total_spent"),
    ]


def lifespan_measures() -> list[Column]:
    """Return aggregate expressions for a user's first and last event timestamps."""
    return [
        F.min("event_time").alias("first_visit"),
        F.max("event_time").alias("last_visit"),
    ]


def merged_measures() -> list[Column]:
    """Return expressions that merge a user's partial activity and lifespan aggregates."""
    return [
        F.sum("visit_count").alias("visit_count"),
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("total_spent").cast(MONEY_TYPE).alias("total_spent"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    ]


def user_activity(events: DataFrame) -> DataFrame:
    """Return each user's event count, purchase count and spend."""
    return (
        filter_present(events, "user_id").groupBy("user_id").agg(*activity_measures())
    )


def active_users(events: DataFrame, more_than: int = 0) -> DataFrame:
    """Return activity metrics for users whose event count exceeds ``more_than``."""
    return user_activity(events).filter(F.col("visit_count") > more_than)


def activity_features(events: DataFrame) -> DataFrame:
    """Build activity features for clustering, excluding users with unknown spend."""
    return clean_features(user_activity(events), ACTIVITY_FEATURES)


def sample_users(
    raw_events: DataFrame, sample_size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Build activity features for a uniform, deterministic sample of users from raw events.

    Users are sampled first, by lowest seeded hash, so only their events need deduplicating.
    """
    has_known_spend = ~is_purchase() | F.col("price").isNotNull()
    sampled_users = (
        filter_present(raw_events, "user_id")
        .filter(has_known_spend)
        .select("user_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "user_id"), "user_id")
        .limit(sample_size)
    )
    if sample_size <= _MAX_BROADCAST_USERS:
        sampled_users = F.broadcast(sampled_users)
    return activity_features(
        dedup_events(raw_events.join(sampled_users, "user_id", "left_semi"))
    )


def customer_metrics(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Compute activity, lifespan and spend metrics for each user.

    Each month's active days are aggregated into a bitmask, which gives exact distinct day and
    month counts without expanding rows or collecting sets.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1), F.dayofmonth(day_of("event_time")) - 1
    )
    user_months = (
        filter_present(events, "user_id")
        .groupBy("user_id", month_of("event_time").alias("month"))
        .agg(
            *activity_measures(),
            *lifespan_measures(),
            F.bit_or(day_bit).alias("day_bits"),
        )
    )
    user_totals = user_months.groupBy("user_id").agg(
        *merged_measures(),
        F.coalesce(F.sum(F.bit_count("day_bits")), F.lit(0)).alias("days_active"),
        F.count("month").alias("active_months"),
    )
    return user_totals.select(
        "user_id",
        "visit_count",
        "days_active",
        seconds_between("first_visit", "last_visit").alias("time_span_seconds"),
        "last_visit",
        "first_visit",
        seconds_between("last_visit", timestamp_literal(as_of)).alias(
            "recency_seconds"
        ),
        "purchase_count",
        "total_spent",
        "active_months",
        safe_ratio("visit_count", "days_active").alias("avg_daily_visits"),
        safe_ratio("total_spent", "purchase_count").alias("avg_purchase_value"),
        safe_ratio("visit_count", "purchase_count").alias("visits_per_purchase"),
    )


def rfm_totals(events: DataFrame) -> DataFrame:
    """Aggregate RFM inputs per user: last event time (any type), purchase count and spend."""
    return (
        filter_present(events, "user_id")
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_visit"),
            purchase_count().alias("frequency"),
            customer_spend().alias("monetary"),
        )
    )


def recency_days(as_of: datetime) -> Column:
    """Return the number of full days from ``last_visit`` to ``as_of``."""
    return full_days_between("last_visit", timestamp_literal(as_of)).alias(
        "recency_days"
    )


def rfm_as_of(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Derive RFM features from ``rfm_totals``, excluding users with a null last visit or spend."""
    features = totals.select("user_id", recency_days(as_of), "frequency", "monetary")
    return clean_features(features, RFM_FEATURES)


def rfm_features(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Return each user's days since last event, purchase count and spend."""
    return rfm_as_of(rfm_totals(events), as_of)


def rfm_snapshots(
    events: DataFrame, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Compute point-in-time RFM features per user as of the start of each snapshot date.

    Events are scanned once and pre-aggregated by the first snapshot that includes them. Only
    these partial aggregates are exploded to the later snapshots.
    """
    sorted_dates = sorted(set(dates))
    event_date = day_of("event_time")
    first_snapshot_index = sum(
        (event_date >= snapshot).cast("int") for snapshot in sorted_dates
    )
    partial_totals = (
        filter_present(events, "user_id")
        .filter(F.col("event_time") < F.lit(sorted_dates[-1]).cast("timestamp_ntz"))
        .groupBy("user_id", first_snapshot_index.alias("passed"))
        .agg(
            F.max("event_time").alias("last_visit"),
            purchase_count().alias("frequency"),
            purchase_revenue().alias("monetary"),
        )
    )
    later_dates = F.slice(F.lit(sorted_dates), F.col("passed") + 1, len(sorted_dates))
    snapshot_ts = F.col("snapshot_date").cast("timestamp_ntz")
    return (
        partial_totals.withColumn("snapshot_date", F.explode(later_dates))
        .groupBy("snapshot_date", "user_id")
        .agg(
            full_days_between(F.max("last_visit"), snapshot_ts).alias("recency_days"),
            F.sum("frequency").alias("frequency"),
            sum_amount("monetary").alias("monetary"),
        )
    )


def quintile_scores(features: DataFrame) -> DataFrame:
    """Add quintile scores from 1 (worst) to 5 (best) for recency, frequency and spend.

    A score increases by one for each 20% of users that rank strictly lower, which is equivalent to
    exceeding that quintile's maximum. Twelve exact thresholds are therefore enough for all users.
    """
    features = materialize(features)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = features.select(
        [metric.alias(name) for name, metric in metrics.items()]
    ).unpivot([], list(metrics), "score", "merit")
    threshold_exprs = [
        F.max(value_up_to(integer_quotient(F.col("n") * quintile - 1, SCORE_LEVELS)))
        for quintile in range(1, SCORE_LEVELS)
    ]
    ranked = rank_values(unpivoted, "merit", by=["score"])
    thresholds = dict(
        ranked.groupBy("group.score").agg(F.array(*threshold_exprs)).collect()
    )
    scores = {
        name: sum(
            ((metric > cutoff).cast("int") for cutoff in thresholds.get(name, ())),
            F.lit(1),
        )
        for name, metric in metrics.items()
    }
    return features.withColumns(scores)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention, buyers and revenue for cohorts defined by first active month."""
    user_months = (
        filter_present(events, "user_id", "event_time")
        .groupBy("user_id", month_of("event_time").alias("month"))
        .agg(
            F.bool_or(is_purchase()).alias("bought"), purchase_revenue().alias("spent")
        )
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohorts = user_months.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_users"),
        F.count_if("bought").alias("buyers"),
        sum_amount("spent").alias("revenue"),
    )
    # Every user is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_users",
        ratio("active_users", cohort_size).alias("retention"),
        "buyers",
        "revenue",
    )
