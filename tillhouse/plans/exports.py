"""CSV exports for tools outside Spark. Each returns the rows as read back from its files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.operators.cleaning import purchases
from tillhouse.operators.ranking import add_row_number
from tillhouse.session import use_small_splits
from tillhouse.settings import REPORTING_PERIOD, Period
from tillhouse.sources.csv_files import export_csv, read_csv

UNDATED = "undated"


def export_purchases(
    events: DataFrame, output_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Export a period's purchases, numbered chronologically. The files sort in the same order."""
    # The hash breaks ties so purchases with the same time, user and price can span partitions.
    purchases_df = purchases(events, period).select(
        "event_time",
        "user_id",
        "price",
        F.xxhash64("product_id", "user_session").alias("spread"),
    )
    ordered = add_row_number(
        purchases_df, list(map(F.asc_nulls_last, purchases_df.columns)), "row_position"
    )
    output_df = ordered.select("row_position", "user_id", "event_time", "price")
    export_csv(output_df, output_dir)
    return read_csv(events.sparkSession, output_dir, output_df.schema, multiLine=False)


def export_by_month(events: DataFrame, output_dir: str) -> DataFrame:
    """Export all columns into folders like ``month=2022-10``, and ``month=undated``."""
    month = F.coalesce(month_label("event_time"), F.lit(UNDATED))
    with use_small_splits(events.sparkSession):
        export_csv(
            events.withColumn("month", month), output_dir, partition_by=["month"]
        )
    return read_csv(events.sparkSession, output_dir, events.schema)
