"""Apply customer erasure requests to stored tables and write an audit receipt."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import filter_present
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.plans.stages import compute_fingerprint, run_stage
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

RECEIPT = "erasure_receipt"


def erase_customers(
    events: Table, metrics: Table, requests: DataFrame, receipt: Table
) -> None:
    """Delete all rows for the requested ``user_id`` values from both tables, ignoring null IDs.

    The tables are rewritten in place, so no erased row remains in the files of current or earlier
    versions. ``receipt`` gets one row per stored or requested user, with its ``outcome``: erased,
    not_found or kept. Pre-erasure counts are written there first, so restarting an interrupted
    run produces the same receipt.
    """
    requested_users = measured(
        filter_present(requests, "user_id").select("user_id").distinct()
    )

    def count_user_events(output_col: str) -> DataFrame:
        return events.read().groupBy("user_id").agg(F.count("*").alias(output_col))

    def build_initial_receipt() -> DataFrame:
        flagged = requested_users.withColumn("requested", F.lit(True))
        return count_user_events("events_before").unionByName(
            flagged, allowMissingColumns=True
        )

    def drop_requested_users(df: DataFrame) -> DataFrame:
        return lookup_join(df, requested_users, ["user_id"], "left_anti")

    run_stage(
        receipt,
        f"requests of {compute_fingerprint(requested_users)}",
        build_initial_receipt,
    )
    for table in (events, metrics):
        table.rewrite(drop_requested_users, in_place=True)
        log.info("Erased the requested users from %s.", table.name)

    before, after = (
        F.coalesce(F.sum(f"events_{phase}"), F.lit(0)) for phase in ("before", "after")
    )
    outcome = F.when(F.count("requested") == 0, "kept").when(before > 0, "erased")
    users_with_metrics = metrics.read().select("user_id", F.lit(True).alias("measured"))
    receipt.replace(
        receipt.read()
        .unionByName(count_user_events("events_after"), allowMissingColumns=True)
        .unionByName(users_with_metrics, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            outcome.otherwise("not_found").alias("outcome"),
            before.alias("events_before"),
            after.alias("events_after"),
            (F.count("measured") > 0).alias("has_metrics"),
        )
    )
