"""Feature tables for downstream analysis: dated RFM snapshots and daily user sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import rfm_snapshots
from tillhouse.analytics.sketches import daily_user_sketches
from tillhouse.settings import SNAPSHOT_DATES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, Warehouse


def backfill_rfm_snapshots(
    warehouse: Warehouse, events: DataFrame, dates: Sequence[date] = SNAPSHOT_DATES
) -> Table:
    """Write or overwrite the RFM snapshots for ``dates``, leaving other dates unchanged."""
    table = warehouse.table("rfm_snapshots", partition_by=["snapshot_date"])
    snapshots = rfm_snapshots(events, dates)
    if not table.exists():
        table.replace(snapshots)
        return table
    snapshots = materialize(snapshots)
    # Partition overwrite cannot clear a partition. If any snapshot is empty, so is the earliest.
    if snapshots.filter(F.col("snapshot_date") == min(dates)).isEmpty():
        is_other_date = ~F.col("snapshot_date").isin(*dates)
        table.rewrite(
            lambda existing: existing.filter(is_other_date).unionByName(snapshots)
        )
    else:
        table.replace_partitions(snapshots)
    return table


def store_user_sketches(warehouse: Warehouse, events: DataFrame) -> Table:
    """Store compact, mergeable sketches of users and buyers for each day in the event log."""
    table = warehouse.table("daily_user_sketches")
    table.replace(daily_user_sketches(events))
    return table
