"""Data quality audits of typed data: duplicates, daily volume and enrichment coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, month_label, month_of
from tillhouse.functions.measures import purchase_count, purchase_revenue
from tillhouse.operators.cleaning import filter_present
from tillhouse.operators.joins import bloom_prefilter
from tillhouse.schemas import EVENT_COLUMNS
from tillhouse.sources.scratch import spool


def duplicate_audit(raw_events: DataFrame) -> DataFrame:
    """Count raw events before and after deduplication, by month and event type."""
    counts = (
        raw_events.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(month_of("event_time").alias("event_month"), "event_type")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.count("*").alias("rows_after"),
            (F.sum("copies") - F.count("*")).alias("rows_removed"),
            F.max("copies").alias("max_copies"),
        )
    )
    return counts.withColumn("event_month", month_label("event_month"))


def daily_health(
    raw_events: DataFrame, lookback: int = 7, factor: float = 3.0
) -> DataFrame:
    """Return a ``status`` per logged day and one ``missing`` row per gap, with its ``days``.

    This exposes days that were never loaded, which the sales series silently skip. A day is ``low``
    or ``high`` if its row count differs by more than a factor of ``factor`` from ``usual_rows``,
    the median of the previous ``lookback`` logged days. The windows process one row per day.
    """
    counts = {
        "log_rows": F.count("*"),
        "priced": F.count("price"),
        "purchases": purchase_count(),
    }
    window = Window.orderBy("day")
    row_count = F.col("log_rows")
    baseline = F.col("usual_rows")
    daily_stats = (
        filter_present(raw_events, "event_time")
        .groupBy(day_of("event_time").alias("day"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn(
            "usual_rows",
            F.percentile(row_count, 0.5).over(window.rowsBetween(-lookback, -1)),
        )
        .withColumn("gap_after", F.datediff(F.lead("day").over(window), "day") - 1)
    )
    is_gap = F.col("is_gap")
    with_gaps = daily_stats.withColumn(
        "is_gap", F.explode(F.lit([False, True]))
    ).filter(~is_gap | (F.col("gap_after") > 0))
    status = (
        F.when(is_gap, "missing")
        .when(F.col("priced") == 0, "no_prices")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return with_gaps.select(
        F.date_add("day", is_gap.cast("int")).alias("event_day"),
        F.when(is_gap, F.col("gap_after")).otherwise(1).alias("days"),
        *(F.when(is_gap, 0).otherwise(F.col(name)).alias(name) for name in counts),
        F.when(~is_gap, baseline).alias("usual_rows"),
        status.alias("status"),
    )


def enrichment_coverage(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count, per month, the events that match a product and those enriched with each attribute."""

    def count_events_with(column: str) -> Column:
        return F.sum(F.when(F.isnotnull(column), F.col("count")).otherwise(0))

    coverage = (
        events.groupBy(month_of("event_time").alias("event_month"), "product_id")
        .count()
        .join(products.withColumn("found", F.lit(True)), "product_id", "left")
        .groupBy("event_month")
        .agg(
            F.sum("count").alias("event_count"),
            count_events_with("found").alias("matched"),
            count_events_with("category_id").alias("rows_with_category"),
            count_events_with("category_code").alias("rows_with_code"),
            count_events_with("brand").alias("rows_with_brand"),
        )
    )
    return coverage.withColumn("event_month", month_label("event_month"))


def unmatched_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return traffic and revenue for products missing from the catalogue.

    Unmatched IDs are found first by reading only ``product_id``. Events for matched products are
    then filtered out at the scan, before any pending deduplication in the ``events`` plan.
    """
    events = filter_present(events, "product_id")
    product_ids, catalog_ids = (
        df.select("product_id").distinct() for df in (events, catalog)
    )
    unmatched_ids = spool(product_ids.join(catalog_ids, "product_id", "left_anti"))
    product_stats = (
        bloom_prefilter(events, unmatched_ids)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("event_count"),
            purchase_count().alias("purchases"),
            purchase_revenue().alias("revenue"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return product_stats.join(unmatched_ids, "product_id", "left_semi")
