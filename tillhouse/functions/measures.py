"""Event type predicates and aggregate expressions shared by all reports."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.schemas import MONEY_TYPE, PRICE_TYPE

# Event types logged by the shop. Other spellings are treated as distinct types.
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"


def has_event_type(event_type: str) -> Column:
    """Check for an exact, null-safe event type match; a null type evaluates to false."""
    return F.col("event_type").eqNullSafe(event_type)


def is_purchase() -> Column:
    """Check whether an event is a purchase."""
    return has_event_type(PURCHASE)


def sum_amount(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def purchase_count() -> Column:
    """Count purchase events, including those with a null price."""
    return F.count_if(is_purchase())


def purchase_revenue() -> Column:
    """Sum purchase prices, returning 0 if no purchase has a price."""
    return sum_amount(F.when(is_purchase(), F.col("price")))


def customer_spend() -> Column:
    """Like ``purchase_revenue``, but null if every event is a purchase with a null price."""
    return F.sum(F.when(is_purchase(), F.col("price")).otherwise(0))


def last_price(time: Column) -> Column:
    """Return the price at the latest non-null ``time``, breaking ties by highest price, nulls last.

    The timestamp and price are packed into one decimal because ``max`` over a struct would force
    Spark to sort all rows before the shuffle.
    """
    radix, price_offset = (F.lit(Decimal(10**digits)) for digits in (17, 16))
    epoch_micros = (time - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(19,6)"
    ) * 1_000_000
    time_component = (epoch_micros.cast("decimal(19,0)") * radix).cast("decimal(36,0)")
    max_packed = F.max(
        time_component + F.coalesce(F.col("price") + price_offset, F.lit(0))
    )
    return (F.nullif(F.pmod(max_packed, radix), F.lit(0)) - price_offset).cast(
        PRICE_TYPE
    )
