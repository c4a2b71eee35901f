"""Sessionize each user's events into visits, split at gaps longer than the inactivity timeout.

Spark's session windows need a watermark to emit results incrementally, which would drop late
events that could merge two existing visits. The visits table therefore serves as the state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import time_bucket
from tillhouse.functions.measures import purchase_count
from tillhouse.operators.cleaning import filter_present
from tillhouse.sources.batches import KeyedTable
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.job import StreamJob

INACTIVITY_TIMEOUT = timedelta(minutes=30)
_VISIT_SCHEMA = (
    "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint, "
    "purchases bigint"
)


def _aggregate_partial_visits(
    events_df: DataFrame, inactivity_timeout: timedelta
) -> DataFrame:
    """Pre-aggregate events into timeout-sized buckets, which cannot contain a visit boundary.

    This limits the downstream window to one row per user and bucket, even for very active users.
    """
    bucket = time_bucket("event_time", int(inactivity_timeout.total_seconds())).alias(
        "slot"
    )
    return (
        events_df.groupBy("user_id", bucket)
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            F.count("*").alias("event_count"),
            purchase_count().alias("purchases"),
        )
        .drop("slot")
    )


def _compute_visit_changes(
    existing_df: DataFrame, partial_visits_df: DataFrame, inactivity_timeout: timedelta
) -> DataFrame:
    """Return new or extended visits; ``absorb`` lists start times of merged existing visits."""
    combined_df = existing_df.withColumn("new", F.lit(False)).unionByName(
        partial_visits_df.withColumn("new", F.lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "new")
    max_previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined_df.withColumn(
            "after_pause", F.col("visit_start") - max_previous_end > inactivity_timeout
        )
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
            F.collect_list(F.when(~F.col("new"), F.col("visit_start"))).alias("absorb"),
            F.bool_or("new").alias("changed"),
        )
        .filter("changed")
    )


class StreamingVisits(StreamJob):
    """Maintains each user's visits, including open ones. Duplicate events are counted."""

    name = "live_visits"

    def __init__(
        self, warehouse: Warehouse, inactivity_timeout: timedelta = INACTIVITY_TIMEOUT
    ):
        super().__init__(warehouse)
        self._idle = inactivity_timeout
        self._visits = KeyedTable(
            self.spark, self.path(), _VISIT_SCHEMA, ["user_id", "visit_start"]
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = stream_df.select("user_id", "event_time", "event_type")
        return filter_present(
            events_df, "user_id", "event_time"
        ).writeStream.foreachBatch(self._store)

    def _store(self, events_df: DataFrame, batch_id: int) -> None:
        existing_df = self._visits.read(
            batch_id, matching=events_df.select("user_id").distinct()
        )
        visits_df = _compute_visit_changes(
            existing_df, _aggregate_partial_visits(events_df, self._idle), self._idle
        )
        changes_df = visits_df.withColumnRenamed("visit_start", "new_start").withColumn(
            "visit_start", F.explode(F.array_union(F.array("new_start"), "absorb"))
        )
        self._visits.upsert(
            changes_df, batch_id, removed=F.col("visit_start") != F.col("new_start")
        )

    def read(self) -> DataFrame:
        """Return one row per visit."""
        return self._visits.read()
