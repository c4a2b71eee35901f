"""Build a uniquely keyed product dimension from the raw catalogue and enrich events with it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import IntegrityError
from tillhouse.operators.cleaning import dedup_events, filter_present
from tillhouse.operators.joins import lookup_join, measured, aggregate_and_join
from tillhouse.schemas import ATTRIBUTE_COLUMNS


def dedup_products(catalog: DataFrame) -> DataFrame:
    """Deduplicate by product id, keeping the row whose attributes sort first, with nulls last.

    Attributes are never merged across rows, and rows without an id are dropped.
    """
    nulls_last = [
        key for name in ATTRIBUTE_COLUMNS for key in (F.isnull(name), F.col(name))
    ]
    first_row = F.min_by(F.struct(*ATTRIBUTE_COLUMNS), F.struct(*nulls_last))
    deduped = (
        filter_present(catalog, "product_id")
        .groupBy("product_id")
        .agg(first_row.alias("row"))
    )
    return deduped.select("product_id", "row.*")


def key_violations(df: DataFrame, key: str = "product_id") -> DataFrame:
    """The key values that are null or repeated, and whether their rows contradict each other."""
    conflict_checks = [
        ~F.min(name).eqNullSafe(F.max(name)) for name in df.columns if name != key
    ]
    key_stats = (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            reduce(lambda a, b: a | b, conflict_checks, F.lit(False)).alias(
                "conflicting"
            ),
        )
    )
    return key_stats.filter(F.isnull(key) | (F.col("row_count") > 1))


def require_key(df: DataFrame, key: str = "product_id") -> None:
    """Raise ``IntegrityError`` unless the key is unique and non-null."""
    counts = df.groupBy(key).count()
    violations = counts.filter(F.isnull(key) | (F.col("count") > 1)).take(5)
    if violations:
        raise IntegrityError(
            f"{key} is null or repeated, as in {[row[key] for row in violations]}"
        )


def enrich_events(
    events: DataFrame,
    products: DataFrame,
    skew_like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Left join product attributes onto events without adding or dropping rows.

    A match overwrites existing attributes, even with null. Unmatched rows keep their existing
    values, or get nulls. ``products`` must have one row per id, as ``dedup_products`` ensures.
    Events are shuffled only if the measured size of ``products`` is too large to broadcast. For
    ``skew_like``, see ``lookup_join``.

    With ``distinct``, ``dedup_events`` removes duplicates first, and the join reuses its shuffle.
    Skew is then detected from the events themselves.
    """
    lookup = measured(products).select(
        "product_id",
        F.lit(True).alias("_matched"),
        *(F.col(name).alias(f"_{name}") for name in ATTRIBUTE_COLUMNS),
    )
    columns = {name: F.col(name) for name in events.columns}
    for name in ATTRIBUTE_COLUMNS:
        new_value = F.col(f"_{name}")
        columns[name] = (
            F.when(F.col("_matched"), new_value).otherwise(F.col(name))
            if name in columns
            else new_value
        )
    if distinct:
        joined = aggregate_and_join(events, dedup_events, lookup, ["product_id"])
    else:
        joined = lookup_join(events, lookup, ["product_id"], skew_like=skew_like)
    return joined.select([value.alias(name) for name, value in columns.items()])


def classify_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming product with its ``outcome``: inserted, updated or unchanged."""
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    outcome = (
        F.when(F.isnull("_stored"), "inserted")
        .when(F.col("_stored") == attributes, "unchanged")
        .otherwise("updated")
    )
    existing_attributes = existing.select("product_id", attributes.alias("_stored"))
    joined = incoming.join(existing_attributes, "product_id", "left")
    return joined.select(*incoming.columns, outcome.alias("outcome"))
