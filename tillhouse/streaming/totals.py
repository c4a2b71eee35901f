"""Streaming aggregations. Each micro-batch upserts the groups it changed.

Events can be arbitrarily late, so deduplicated totals must track every event already counted.
These events are kept in a Parquet table, filtered before any shuffle, instead of the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.numbers import ratio
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.increments import CustomerMetricsTable, DailySalesTable
from tillhouse.sources.batches import KeyedTable
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.job import StreamJob

_HOURLY_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, event_type string, event_count bigint"
)
_HOURLY_KEYS = ("window_start", "event_type")


class HourlyEventCounts(StreamJob):
    """Counts events, including duplicates, per hourly window and type using Spark's state store."""

    name = "live_hourly_events"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._table = KeyedTable(
            self.spark, self.path(), _HOURLY_COUNTS_SCHEMA, _HOURLY_KEYS
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts_df = stream_df.groupBy(
            F.window("event_time", "1 hour"), "event_type"
        ).count()
        counts_df = counts_df.select("window.start", "event_type", "count")
        writer = counts_df.toDF(*_HOURLY_KEYS, "event_count").writeStream.outputMode(
            "update"
        )
        return writer.foreachBatch(self._table.upsert)

    def read(self) -> DataFrame:
        """Return each count with its percentage of the hourly total."""
        counts_df = self._table.read()
        hourly_totals_df = counts_df.groupBy("window_start").agg(
            F.sum("event_count").alias("total")
        )
        percent = ratio(F.col("event_count") * 100, "total").alias("percent")
        return lookup_join(counts_df, hourly_totals_df, ["window_start"]).select(
            *counts_df.columns, percent
        )


class StreamingDailySales(StreamJob):
    """Maintains daily purchase counts and revenue. Only purchases are tracked for deduplication."""

    name = "live_daily_sales"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._sales = DailySalesTable(warehouse, self.name)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._sales.apply)

    def read(self) -> DataFrame:
        """Return the purchase count, revenue and mean price per day."""
        return self._sales.read().drop("added_purchases")


class StreamingUserActivity(StreamJob):
    """Maintains distinct event and purchase counts, spend, and first and last visit per user."""

    name = "live_user_activity"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._metrics = CustomerMetricsTable(warehouse, self.name)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._metrics.apply)

    def read(self) -> DataFrame:
        """Return one row per user."""
        return self._metrics.read().drop("days_active", "outcome")
