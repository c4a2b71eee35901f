"""Incremental jobs that apply an event delivery to stored tables without a full recompute.

Deliveries can contain arbitrarily late events as well as redelivered ones. Each job first
deduplicates the delivery against the events already processed, so it is idempotent: applying the
same delivery twice or restarting does not change the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillhouse.analytics.customers import (
    activity_measures,
    lifespan_measures,
    merged_measures,
)
from tillhouse.analytics.sales import (
    DAILY_TOTALS_SCHEMA,
    average_price,
    daily_totals,
    summed_totals,
)
from tillhouse.functions.dates import (
    day_of,
    month_label,
    month_start_epoch_day,
    month_of,
)
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.cleaning import dedup_events, filter_present, purchases
from tillhouse.operators.joins import bloom_prefilter, distinct_anti_join
from tillhouse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tillhouse.session import use_small_splits
from tillhouse.sources.batches import BatchTable, KeyedTable
from tillhouse.sources.tables import (
    MONTH_PARTITION_COLUMN,
    Table,
    Warehouse,
    month_partition_filter,
)

# The Bloom prefilter has no benefit once a delivery has this many times the stored row count.
_LARGE_DELIVERY_RATIO = 8


def find_new_events(
    delivery: DataFrame, read_stored: Callable[[Column], DataFrame]
) -> DataFrame:
    """Return the distinct delivered events that are not already stored.

    ``read_stored`` takes a month partition filter, so only the delivery's months are read. A Bloom
    filter limits the stored rows shuffled for the anti join to roughly the redelivered ones. It is
    skipped when the stored row count is small relative to the delivery.
    """
    delivery = delivery.select(*EVENT_COLUMNS)
    counts_by_month = dict(
        delivery.groupBy(month_start_epoch_day("event_time")).count().collect()
    )
    existing_df = read_stored(month_partition_filter(counts_by_month))
    if existing_df.count() * _LARGE_DELIVERY_RATIO > sum(counts_by_month.values()):
        existing_df = bloom_prefilter(existing_df, delivery)
    return distinct_anti_join(delivery, existing_df)


def preview_delivery(events: Table, delivery: DataFrame) -> DataFrame:
    """Dry-run a merge and return monthly counts of delivered, duplicate, resent and new rows."""
    event_counts = (
        delivery.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("rows"))
        .select(month_of("event_time").alias("month"), "rows")
    )
    new_events = find_new_events(delivery, events.read).select(
        month_of("event_time").alias("month")
    )
    total_count = F.sum("rows")
    distinct_count = F.count("rows")
    new_count = F.count_if(F.isnull("rows"))
    return (
        event_counts.unionByName(new_events, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            month_label("month").alias("event_month"),
            total_count.alias("delivered_rows"),
            (total_count - distinct_count).alias("copies"),
            (distinct_count - new_count).alias("resent_events"),
            new_count.alias("new_events"),
        )
        .drop("month")
    )


def merge_delivery(
    events: Table, delivery: DataFrame, products: DataFrame, origin: str | None = None
) -> None:
    """Enrich and append the delivery's new events, leaving existing rows unchanged.

    If given, ``origin`` tags the appended rows. The table must then have an ``origin`` column.
    """
    events.recover()
    enriched_df = enrich_events(
        find_new_events(delivery, events.read), products, skew_like=delivery
    )
    if origin is not None:
        enriched_df = enriched_df.withColumn("origin", F.lit(origin))
    # Rebalance by month, or every task would write a small file to each partition with late events.
    rebalanced_df = enriched_df.withColumn("_month", month_of("event_time")).hint(
        "rebalance", "_month"
    )
    events.append(rebalanced_df.drop("_month"))


class ProcessedEvents:
    """Tracks the events already included in a running aggregate, partitioned by batch and month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*EVENT_SCHEMA]).add(MONTH_PARTITION_COLUMN, DateType())
        self._table = BatchTable(spark, path, schema, [MONTH_PARTITION_COLUMN])

    def admit(
        self, delivery: DataFrame, batch_id: int, distinct: DataFrame | None = None
    ) -> DataFrame:
        """Record and return the distinct delivered events not seen in any earlier batch.

        If a deduplicated copy of the first delivery is already stored, pass it as ``distinct``.
        The delivery is then written without a shuffle, in arrival order, which compresses best.
        """
        if batch_id == 0 and distinct is not None:
            self._record(delivery.select(*EVENT_COLUMNS), batch_id)
            return distinct.select(*EVENT_COLUMNS).to(EVENT_SCHEMA)
        if batch_id == 0:
            new_events = dedup_events(delivery.select(*EVENT_COLUMNS))
        else:
            new_events = find_new_events(
                delivery, self._table.read(before=batch_id).where
            )
        self._record(new_events, batch_id)
        return self._table.read_batches([batch_id]).select(*EVENT_COLUMNS)

    def _record(self, events: DataFrame, batch_id: int) -> None:
        with use_small_splits(events.sparkSession):
            self._table.write(
                events.withColumn(MONTH_PARTITION_COLUMN, month_of("event_time")),
                batch_id,
            )


class DailySalesTable:
    """Daily sales table. The first delivery is the initial load; later ones can update any day."""

    def __init__(self, warehouse: Warehouse, name: str = "daily_sales"):
        schema = f"{DAILY_TOTALS_SCHEMA}, added_purchases bigint"
        self._days = KeyedTable(
            warehouse.spark, warehouse.path(name), schema, ["sale_day"]
        )
        self._counted = ProcessedEvents(
            warehouse.spark, warehouse.path(f"{name}_counted")
        )

    def apply(
        self,
        delivery: DataFrame,
        batch_id: int | None = None,
        distinct: DataFrame | None = None,
    ) -> None:
        """Upsert the days with new purchases, writing the next batch or overwriting the last one.

        For ``distinct``, see ``ProcessedEvents.admit``.
        """
        batch_id = self._days.next_batch() if batch_id is None else batch_id
        if distinct is not None:
            distinct = filter_present(purchases(distinct), "event_time")
        new_purchases = self._counted.admit(
            filter_present(purchases(delivery), "event_time"), batch_id, distinct
        )
        added_purchases = F.col("purchases") if batch_id > 0 else F.lit(0)
        increment_df = daily_totals(new_purchases).withColumn(
            "added_purchases", added_purchases
        )
        existing_df = self._days.read(
            before=batch_id, matching=increment_df.select("sale_day")
        )
        merged_df = (
            increment_df.unionByName(existing_df)
            .groupBy("sale_day")
            .agg(*summed_totals(), F.sum("added_purchases").alias("added_purchases"))
        )
        self._days.upsert(merged_df, batch_id)

    def read(self) -> DataFrame:
        """Return daily totals; ``added_purchases`` counts purchases added after the initial load."""
        return self._days.read().select(
            "sale_day", "purchases", "revenue", average_price(), "added_purchases"
        )


class CustomerMetricsTable:
    """Per-user metrics table. The first delivery is the initial load; later ones upsert users.

    Distinct day counts are not additive, so each row stores the user's distinct active dates.
    """

    _SCHEMA = (
        "user_id bigint, visit_count bigint, purchase_count bigint, total_spent decimal(28,2), "
        "first_visit timestamp_ntz, last_visit timestamp_ntz, active_dates array<date>, "
        "inserted_in bigint, updated_in bigint"
    )

    def __init__(self, warehouse: Warehouse, name: str = "running_customer_metrics"):
        self._users = KeyedTable(
            warehouse.spark, warehouse.path(name), self._SCHEMA, ["user_id"]
        )
        self._counted = ProcessedEvents(
            warehouse.spark, warehouse.path(f"{name}_counted")
        )

    def apply(
        self,
        delivery: DataFrame,
        batch_id: int | None = None,
        distinct: DataFrame | None = None,
    ) -> None:
        """Upsert the users with new events, writing the next batch or overwriting the last one.

        For ``distinct``, see ``ProcessedEvents.admit``.
        """
        batch_id = self._users.next_batch() if batch_id is None else batch_id
        if distinct is not None:
            distinct = filter_present(distinct, "user_id")
        new_events = self._counted.admit(
            filter_present(delivery, "user_id"), batch_id, distinct
        )
        increment_df = (
            new_events.groupBy("user_id", day_of("event_time").alias("day"))
            .agg(*activity_measures(), *lifespan_measures())
            .withColumn("active_dates", F.when(F.isnotnull("day"), F.array("day")))
            .withColumns(
                {"inserted_in": F.lit(batch_id), "updated_in": F.lit(batch_id)}
            )
            .drop("day")
        )
        existing_df = self._users.read(
            before=batch_id, matching=new_events.select("user_id").distinct()
        )
        merged_df = (
            increment_df.unionByName(existing_df)
            .groupBy("user_id")
            .agg(
                *merged_measures(),
                F.array_distinct(F.flatten(F.collect_list("active_dates"))).alias(
                    "active_dates"
                ),
                F.min("inserted_in").alias("inserted_in"),
                F.max("updated_in").alias("updated_in"),
            )
        )
        self._users.upsert(merged_df, batch_id)

    def read(self) -> DataFrame:
        """Return per-user metrics with the ``outcome`` of the latest incremental delivery."""
        latest_batch_id = max(self._users.next_batch() - 1, 1)
        outcome = (
            F.when(F.col("inserted_in") == latest_batch_id, "inserted")
            .when(F.col("updated_in") == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        return self._users.read().select(
            "user_id",
            "visit_count",
            "purchase_count",
            "total_spent",
            F.array_size("active_dates").cast("long").alias("days_active"),
            "first_visit",
            "last_visit",
            outcome.alias("outcome"),
        )
