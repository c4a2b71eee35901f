"""Purchase price distributions and per-product price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.buyers import buyer_stats, aggregate_by_buyer, priced_purchases
from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import last_price
from tillhouse.functions.numbers import as_double
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.cleaning import filter_present
from tillhouse.operators.distributions import box_outliers, box_stats
from tillhouse.settings import REPORTING_PERIOD, Period
from tillhouse.sources.scratch import materialize


def price_distribution(
    events: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute exact summary and box plot statistics for item prices and per-buyer mean prices."""

    def select_series(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.select(F.lit(name).alias("series"), as_double(column).alias("amount"))

    prices = materialize(priced_purchases(events, period).select("user_id", "price"))
    item_prices = select_series(prices, "item_price", "price")
    buyer_averages = select_series(
        aggregate_by_buyer(prices), "user_average_price", "avg_price"
    )
    return box_stats(item_prices.unionByName(buyer_averages), "amount", by=["series"])


def price_outliers(events: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return purchases whose price falls outside the box plot whiskers."""
    return box_outliers(priced_purchases(events, period), "price")


def buyer_price_outliers(
    events: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return buyers whose mean item price is an outlier, counting each buyer once."""
    buyers = buyer_stats(events, period).withColumnRenamed("frequency", "purchases")
    return box_outliers(buyers.drop("total_spent"), "avg_price")


def price_box_by_category(
    events: DataFrame, products: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute exact price box plot statistics per category (null for uncategorised products)."""
    prices = enrich_events(
        priced_purchases(events, period).select("product_id", "price"), products
    )
    return box_stats(prices, "price", by=["category_id"]).select(
        "category_id", "n", "q1", "q2", "q3", "whisker_low", "whisker_high", "outliers"
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's daily closing price.

    The closing price is the day's last positive price, with ties resolved to the highest. Days
    without events do not end a validity period. The windows process one row per product and day,
    so popular products do not cause skew. Duplicate events do not affect the result.
    """
    closing_prices = (
        filter_present(events, "product_id", "event_time")
        .filter(F.col("price") > 0)
        .groupBy("product_id", day_of("event_time").alias("valid_from"))
        .agg(last_price(F.col("event_time")).alias("price"))
    )
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("valid_from")
    changes = closing_prices.withColumns(
        {
            "unchanged": F.col("price").eqNullSafe(F.lag("price").over(date_window)),
            "position": F.row_number().over(date_window),
            "days": F.count("*").over(product_window),
        }
    ).filter(~F.col("unchanged"))
    next_position = F.coalesce(F.lead("position").over(date_window), F.col("days") + 1)
    return changes.select(
        "product_id",
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
        "price",
        (next_position - F.col("position")).alias("observed_days"),
    )
