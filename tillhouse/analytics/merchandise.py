"""Sales and engagement metrics by category and brand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of
from tillhouse.functions.measures import (
    CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
    has_event_type,
    sum_amount,
)
from tillhouse.functions.numbers import ratio, safe_ratio
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.cleaning import filter_present, purchases
from tillhouse.sources.scratch import materialize

UNKNOWN_CATEGORY = "unknown"
_COUNTED_TYPES = {
    "views": VIEW,
    "carts": CART,
    "removals": REMOVE_FROM_CART,
    "purchases": PURCHASE,
}


def _category_level(level: int) -> Column:
    part = F.split_part("category_code", F.lit("."), F.lit(level))
    return F.when(part != "", part).otherwise(UNKNOWN_CATEGORY)


def category_rollup(events: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up purchases, distinct buyers and revenue by subcategory, department and grand total."""
    enriched = enrich_events(
        purchases(events).select("product_id", "user_id", "price"), products
    )
    per_user = enriched.groupBy(
        _category_level(1).alias("department"),
        _category_level(2).alias("subcategory"),
        "user_id",
    ).agg(F.count("*").alias("units"), F.sum("price").alias("spent"))
    depth = 2 - F.grouping("department").cast("int") - F.grouping("subcategory")
    rollup = per_user.rollup("department", "subcategory").agg(
        depth.alias("depth"),
        F.sum("units").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        sum_amount("spent").alias("revenue"),
    )
    return filter_present(rollup, "purchases").select(
        "depth", "department", "subcategory", "purchases", "buyers", "revenue"
    )


def top_brands_by_month(
    events: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top brands by revenue, with their share of total monthly revenue."""
    brand_sales = materialize(
        filter_present(purchases(events), "event_time")
        .groupBy(month_of("event_time").alias("sale_month"), "product_id")
        .agg(F.count("*").alias("units"), F.sum("price").alias("spent"))
        .join(products, "product_id", "left")
        .groupBy("sale_month", "brand")
        .agg(F.sum("units").alias("purchases"), sum_amount("spent").alias("revenue"))
    )
    monthly_totals = brand_sales.groupBy("sale_month").agg(
        F.sum("revenue").alias("total")
    )
    rank_window = Window.partitionBy("sale_month").orderBy(F.desc("revenue"), "brand")
    top_brands = (
        filter_present(brand_sales, "brand")
        .withColumn("brand_rank", F.row_number().over(rank_window))
        .filter(F.col("brand_rank") <= top_n)
    )
    share = ratio("revenue", "total").alias("revenue_share")
    return top_brands.join(monthly_totals, "sale_month").select(
        "sale_month", "brand", "brand_rank", "purchases", "revenue", share
    )


def event_mix_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count views, cart actions and purchases per category.

    Events are pre-aggregated so that the join processes one row per product.
    """
    counts = {
        name: F.count_if(has_event_type(kind)) for name, kind in _COUNTED_TYPES.items()
    }
    counts["other_events"] = F.count("*") - sum(counts.values())
    category_counts = (
        events.groupBy("product_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(products, "product_id", "left")
        .groupBy("category_id")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    return category_counts.withColumn(
        "purchases_per_view", safe_ratio("purchases", "views")
    )
