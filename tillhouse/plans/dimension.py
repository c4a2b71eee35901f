"""Maintain the product dimension: one row per product ID, validated before publishing."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.catalog import classify_changes, dedup_products, require_key
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


def replace_dimension(warehouse: Warehouse, catalog: DataFrame) -> Table:
    """Build the product dimension from a raw catalog, overwriting any existing version."""
    null_id_count = catalog.filter(F.isnull("product_id")).count()
    if null_id_count:
        log.warning("Left out %d catalogue rows without a product_id.", null_id_count)
    products = warehouse.products()
    products.replace(dedup_products(catalog), check=require_key)
    return products


def upsert_dimension(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert a newer catalog export into the dimension; products are never deleted.

    Returns the stored dimension with each product's ``outcome``: inserted, updated, unchanged, or
    kept if it is absent from the export. A failed upsert leaves the existing dimension intact.
    """
    products = warehouse.products()
    incoming = materialize(classify_changes(products.read(), dedup_products(updates)))
    changed = incoming.filter(F.col("outcome") != "unchanged").drop("outcome")
    products.rewrite(
        lambda existing: existing.join(changed, "product_id", "left_anti").unionByName(
            changed
        ),
        check=require_key,
    )
    outcomes = incoming.select("product_id", "outcome")
    return (
        products.read().join(outcomes, "product_id", "left").fillna({"outcome": "kept"})
    )
