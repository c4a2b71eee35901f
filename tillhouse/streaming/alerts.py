"""Streaming alerts for purchase price outliers."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from tillhouse.analytics.buyers import priced_purchases
from tillhouse.errors import TillhouseError
from tillhouse.operators.cleaning import purchases
from tillhouse.operators.distributions import Fences
from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.settings import REPORTING_PERIOD, Period
from tillhouse.sources import files
from tillhouse.sources.tables import scan_table
from tillhouse.streaming.job import StreamJob

_ALERT_SCHEMA = StructType([*EVENT_SCHEMA]).add("side", StringType())


class PriceAlerts(StreamJob):
    """Appends an alert for each incoming purchase priced outside the historical outlier fences."""

    name = "price_alerts"

    def prepare(self, history_df: DataFrame, period: Period = REPORTING_PERIOD) -> None:
        """Fit outlier fences once on cleaned history and save them for reuse across restarts."""
        if not files.exists(self.spark, self._fences_file):
            fences = Fences.fit(priced_purchases(history_df, period), "price")
            files.write_text(self.spark, self._fences_file, json.dumps(asdict(fences)))

    @property
    def _fences_file(self) -> str:
        return f"{self.path('model')}/fences.json"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fences_json = files.read_text(self.spark, self._fences_file)
        if fences_json is None:
            raise TillhouseError(
                "prepare the price alerts from a history before starting them"
            )
        alerts_df = Fences(**json.loads(fences_json)).outliers(
            purchases(stream_df), "price"
        )
        return alerts_df.writeStream.format("parquet").option("path", self.path())

    def read(self) -> DataFrame:
        """Return one row per alert, with ``side`` indicating which fence the price crossed."""
        return scan_table(self.spark, self.path(), _ALERT_SCHEMA)
