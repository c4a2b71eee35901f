"""Buyer metrics for a reporting period, excluding purchases with a null price or user id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amount
from tillhouse.functions.numbers import integer_quotient, ratio
from tillhouse.operators.cleaning import filter_present, purchases
from tillhouse.operators.distributions import histograms
from tillhouse.operators.ranking import top_n_rows, rank_values
from tillhouse.settings import (
    FREQUENCY_BIN_EDGES,
    REPORTING_PERIOD,
    SPEND_BIN_EDGES,
    Period,
)

DECILES = 10


def aggregate_by_buyer(purchase_events: DataFrame) -> DataFrame:
    """Aggregate priced purchases into a count, total spend and mean item price per user."""
    totals = (
        filter_present(purchase_events, "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("frequency"), F.sum("price").alias("total_spent"))
    )
    return totals.withColumn("avg_price", ratio("total_spent", "frequency"))


def priced_purchases(events: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return purchases in ``period`` with a non-null price, including zero and negative prices."""
    return filter_present(purchases(events, period), "price")


def buyer_stats(events: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return each buyer's purchase count (units, not orders), total spend and mean item price."""
    return aggregate_by_buyer(priced_purchases(events, period))


def buyer_histograms(
    events: DataFrame,
    period: Period = REPORTING_PERIOD,
    frequency_edges: Sequence[int] = FREQUENCY_BIN_EDGES,
    spend_edges: Sequence[int] = SPEND_BIN_EDGES,
) -> DataFrame:
    """Count the buyers in each purchase frequency bin and each total spend bin."""
    buyers = buyer_stats(events, period).withColumnRenamed("total_spent", "spend")
    bins = histograms(buyers, {"frequency": frequency_edges, "spend": spend_edges})
    return bins.withColumnRenamed("row_count", "customers")


def top_spenders(
    events: DataFrame, period: Period = REPORTING_PERIOD, limit: int = 1000
) -> DataFrame:
    """Return the top ``limit`` buyers by spend, ranked from 1; ties go to the lower user id."""
    top_buyers = top_n_rows(
        buyer_stats(events, period),
        limit,
        [F.desc("total_spent"), "user_id"],
        "spend_rank",
    )
    return top_buyers.select(
        "user_id", "spend_rank", F.col("frequency").alias("purchases"), "total_spent"
    )


def revenue_concentration(
    events: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute revenue per buyer decile, with the highest spenders in decile 1.

    Buyers with equal spend are interchangeable, so only distinct amounts are ranked. Tied buyers
    that span a decile boundary are split across those deciles.
    """
    n, decile = F.col("n"), F.col("decile")
    end = n - F.col("below")
    start = end - F.col("copies")

    def get_decile(position: Column) -> Column:
        return (integer_quotient(position * DECILES, n) + 1).cast("int")

    def get_decile_end(decile_number: Column) -> Column:
        return integer_quotient(decile_number * n + DECILES - 1, DECILES)

    buyer_count = F.least(end, get_decile_end(decile)) - F.greatest(
        start, get_decile_end(decile - 1)
    )
    deciles = (
        rank_values(buyer_stats(events, period), "total_spent")
        .withColumn(
            "decile", F.explode(F.sequence(get_decile(start), get_decile(end - 1)))
        )
        .filter(buyer_count > 0)
        .groupBy("decile")
        .agg(
            F.sum(buyer_count).alias("buyers"),
            sum_amount(F.col("value") * buyer_count).alias("revenue"),
            F.min("value").alias("min_spend"),
        )
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_revenue = F.sum("revenue").over(full_window)
    return deciles.withColumns(
        {
            "revenue_share": ratio("revenue", total_revenue),
            "cumulative_share": ratio(
                F.sum("revenue").over(running_window), total_revenue
            ),
        }
    )


def basket_stats(events: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return basket count and value per buyer, treating a session's purchases as one basket."""
    baskets = (
        filter_present(priced_purchases(events, period), "user_id", "user_session")
        .groupBy("user_id", "user_session")
        .agg(F.count("*").alias("units"), F.sum("price").alias("value"))
    )
    return baskets.groupBy("user_id").agg(
        F.count("*").alias("baskets"),
        F.sum("units").alias("units"),
        sum_amount("value").alias("total_spent"),
        ratio(F.sum("value"), F.count("*")).alias("avg_basket_value"),
        F.max("value").alias("max_basket_value"),
    )
