"""Approximate queries. Tests check error bounds because there is no exact SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import sketches
from tillhouse.plans.features import store_user_sketches
from tillhouse.queries.inputs import ShopDataset, new_warehouse


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall purchase price quartiles from the raw event log.

    Skips deduplication and shuffles only quantile summaries. Estimates are within 0.1% of the true
    rank.
    """
    return sketches.approx_price_quartiles(ShopDataset(spark, data_dir).log())


def approx_user_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of per-buyer purchase count, spend and mean price.

    Avoids ranking all buyers. Estimates are within 0.1% of the true rank; counts, minimums and
    maximums are exact.
    """
    return sketches.approx_buyer_quartiles(ShopDataset(spark, data_dir).events())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, monthly and overall users and buyers.

    Distinct counts are not additive, but sketches are mergeable, so longer periods can be computed
    without rescanning the log.
    """
    sketch_table = store_user_sketches(
        new_warehouse(spark), ShopDataset(spark, data_dir).log()
    )
    return sketches.approx_active_users(sketch_table.read())


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products and users in the raw log, such as best sellers and crawlers.

    Keys in at least 0.1% of rows are always returned; keys in fewer than 0.05% never are.
    """
    return sketches.frequent_keys(ShopDataset(spark, data_dir).log())
