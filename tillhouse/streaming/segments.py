"""Streaming customer segmentation, initialized from historical events."""

import math
from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime, time

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.analytics.customers import recency_days, rfm_as_of, rfm_totals
from tillhouse.analytics.segments import Z_COLUMNS, Centres, rank_by_loyalty
from tillhouse.errors import TillhouseError
from tillhouse.functions.dates import day_of, timestamp_literal
from tillhouse.functions.measures import is_purchase
from tillhouse.learning.lloyd import Clustering, cluster_sums
from tillhouse.learning.model import ClusterModel
from tillhouse.learning.points import weighted_points
from tillhouse.learning.scaling import Scaler
from tillhouse.operators.cleaning import filter_present, purchases
from tillhouse.plans.increments import ProcessedEvents
from tillhouse.schemas import RFM_FEATURES
from tillhouse.settings import AS_OF, NEXT_AS_OF, NUM_SEGMENTS, FIXED_CENTROIDS
from tillhouse.sources.batches import BATCH_COLUMN, BatchTable, KeyedTable
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.job import StreamJob

_RFM_TOTALS_SCHEMA = (
    "user_id bigint, last_visit timestamp_ntz, frequency bigint, monetary decimal(28,2)"
)
# Historical data is stored as step 0, so micro-batch n is stored as step n + 1.
_HISTORY_BATCH_ID = 0


class _CustomerStream(StreamJob):
    """Maintains RFM totals per customer. Only purchases need to be tracked for deduplication."""

    def __init__(self, warehouse: Warehouse, schema: str = _RFM_TOTALS_SCHEMA):
        super().__init__(warehouse)
        self._customers = KeyedTable(
            self.spark, self.path("customers"), schema, ["user_id"]
        )
        self._purchases = ProcessedEvents(self.spark, self.path("purchases"))

    def _updated_totals(self, events_df: DataFrame, step: int) -> DataFrame:
        """Return the cumulative RFM totals after this step for each user in ``events_df``."""
        events_df = filter_present(events_df, "user_id")
        new_purchases_df = self._purchases.admit(purchases(events_df), step)
        non_purchases_df = events_df.filter(~is_purchase()).select(
            new_purchases_df.columns
        )
        batch_totals_df = rfm_totals(new_purchases_df.unionByName(non_purchases_df))
        existing_df = self._customers.read(
            step, matching=events_df.select("user_id").distinct()
        )
        return (
            batch_totals_df.unionByName(existing_df.select(batch_totals_df.columns))
            .groupBy("user_id")
            .agg(
                F.max("last_visit").alias("last_visit"),
                F.sum("frequency").alias("frequency"),
                F.sum("monetary").alias("monetary"),
            )
        )

    def _history_features(self, history_df: DataFrame, as_of: datetime) -> DataFrame:
        self._customers.upsert(
            self._updated_totals(history_df, _HISTORY_BATCH_ID), _HISTORY_BATCH_ID
        )
        return rfm_as_of(self._customers.read(), as_of)

    def _model(self) -> ClusterModel:
        return ClusterModel.load(self.spark, self.path("model"))

    def _is_prepared(self) -> bool:
        return ClusterModel.is_saved(self.spark, self.path("model"))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if not self._is_prepared():
            raise TillhouseError(
                f"prepare {self.name} from a history before starting it"
            )
        return stream_df.writeStream.foreachBatch(self._store)

    @abstractmethod
    def _store(self, events_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""


class SegmentScoring(_CustomerStream):
    """Reassigns customers to the nearest fixed centroid as their events arrive."""

    name = "segment_scores"

    def __init__(self, warehouse: Warehouse, as_of: datetime = NEXT_AS_OF):
        super().__init__(
            warehouse, f"{_RFM_TOTALS_SCHEMA}, recency_days bigint, cluster int"
        )
        self._as_of = as_of

    def prepare(
        self,
        history_df: DataFrame,
        as_of: datetime = AS_OF,
        centroids: Centres = FIXED_CENTROIDS,
    ) -> None:
        """Initialize totals and fit the scaler on historical events, unless already prepared."""
        if not self._is_prepared():
            scaler = Scaler.fit(self._history_features(history_df, as_of), RFM_FEATURES)
            ClusterModel(scaler, centroids).save(self.spark, self.path("model"))

    def _store(self, events_df: DataFrame, batch_id: int) -> None:
        totals_df = self._updated_totals(events_df, batch_id + 1).select(
            "*", recency_days(self._as_of)
        )
        self._customers.upsert(self._model().label(totals_df), batch_id + 1)

    def read(self) -> DataFrame:
        """Return the RFM features and cluster of each customer scored by the stream."""
        scored_df = filter_present(self._customers.read(), *RFM_FEATURES, "cluster")
        return scored_df.select("user_id", *RFM_FEATURES, "cluster")


class AdaptiveSegments(_CustomerStream):
    """Updates segment centroids with one k-means iteration whenever the event date advances.

    Each iteration warm-starts from the previous centroids, so cluster IDs stay stable. It reads the
    totals of all customers, because recency also changes for inactive ones. Later batches on the
    same day only adjust the iteration's sums for the customers in that batch.

    Recency is measured to the end of the latest event date. Timestamps after ``max_event_time``
    (default: now) are treated as invalid and do not advance that date. A batch spanning several
    days triggers a single iteration.
    """

    name = "adaptive_segments"
    _MEANS = tuple(f"mean_{name}" for name in RFM_FEATURES)
    # Cluster statistics for the initial centroid (``start``), stored for later incremental updates.
    _MEASURED = (
        "measured struct<start: array<double>, sums: array<double>, cost: double>"
    )

    def __init__(self, warehouse: Warehouse, max_event_time: datetime | None = None):
        super().__init__(warehouse)
        centroid_fields = ", ".join(
            f"{name} double" for name in (*Z_COLUMNS, *self._MEANS)
        )
        schema = (
            f"as_of timestamp_ntz, cluster int, customers bigint, {centroid_fields}, cost double, "
            f"moved double, {self._MEASURED}"
        )
        self._centres = BatchTable(self.spark, self.path(), schema)
        self._horizon = max_event_time

    def prepare(
        self, history_df: DataFrame, as_of: datetime = AS_OF, k: int = NUM_SEGMENTS
    ) -> None:
        """Fit the scaler and initial centroids on historical events, unless already prepared."""
        if not self._is_prepared():
            features_df = self._history_features(history_df, as_of)
            model = ClusterModel.fit(features_df, RFM_FEATURES, k)
            self._full_step(model.scaler, model.centres, as_of, _HISTORY_BATCH_ID)
            model.save(self.spark, self.path("model"))

    def _store(self, events_df: DataFrame, batch_id: int) -> None:
        self._customers.upsert(
            self._updated_totals(events_df, batch_id + 1), batch_id + 1
        )
        previous_centroids = sorted(
            self._centres.read_batches([batch_id]).collect(), key=lambda c: c.cluster
        )
        as_of = previous_centroids[0].as_of if previous_centroids else datetime.min
        max_event_time = (
            timestamp_literal(self._horizon) if self._horizon else F.localtimestamp()
        )
        in_range_df = events_df.filter(
            F.col("event_time").between(timestamp_literal(as_of), max_event_time)
        )
        latest_date = (
            in_range_df.agg(F.max(day_of("event_time"))).first()[0] or as_of.date()
        )
        scaler = self._model().scaler
        if latest_date > as_of.date() or not previous_centroids:
            centroids = [
                [centroid[name] for name in Z_COLUMNS]
                for centroid in previous_centroids
            ]
            self._full_step(
                scaler, centroids, datetime.combine(latest_date, time.max), batch_id + 1
            )
        else:
            self._correct_step(
                scaler,
                previous_centroids,
                events_df.select("user_id").distinct(),
                batch_id + 1,
            )

    def _full_step(
        self, scaler: Scaler, centroids: Centres, as_of: datetime, step: int
    ) -> None:
        points = weighted_points(
            rfm_as_of(self._customers.read(step + 1), as_of), scaler
        )
        initial_state = Clustering.starting_at(centroids)
        cluster_stats = (
            cluster_sums(points, {0: initial_state}).collect() if centroids else []
        )
        self._record(scaler, initial_state, cluster_stats, as_of, step)

    def _correct_step(
        self,
        scaler: Scaler,
        previous_centroids: Sequence[Row],
        affected_users_df: DataFrame,
        step: int,
    ) -> None:
        """Subtract affected customers' old features from the cluster sums and add the new ones."""
        as_of = previous_centroids[0].as_of
        old_df, new_df = (
            rfm_as_of(
                self._customers.read(before_step, affected_users_df), as_of
            ).withColumn("sign", F.lit(sign))
            for before_step, sign in ((step, -1), (step + 1, 1))
        )
        points = weighted_points(old_df.union(new_df), scaler, [F.col("sign")])
        initial_state = Clustering.starting_at(
            [centroid.measured.start for centroid in previous_centroids]
        )
        previous_stats = [
            Row(cluster=c.cluster, size=c.customers, **c.measured.asDict())
            for c in previous_centroids
        ]
        self._record(
            scaler,
            initial_state,
            previous_stats + cluster_sums(points, {0: initial_state}).collect(),
            as_of,
            step,
        )

    def _record(
        self,
        scaler: Scaler,
        initial_state: Clustering,
        partial_stats: Sequence[Row],
        as_of: datetime,
        step: int,
    ) -> None:
        """Merge each cluster's partial sums and write the resulting centroids."""

        def merge_stats(cluster: int) -> Row:
            cluster_rows = [row for row in partial_stats if row.cluster == cluster]
            sums = sum(
                (np.array(row.sums) for row in cluster_rows), np.zeros(len(Z_COLUMNS))
            ).tolist()
            size, cost = (
                sum(row[name] for row in cluster_rows) for name in ("size", "cost")
            )
            return Row(cluster=cluster, size=size, sums=sums, cost=cost)

        cluster_stats = [
            merge_stats(cluster) for cluster in range(len(initial_state.centres))
        ]
        updated_state = initial_state.moved_to(
            stats for stats in cluster_stats if stats.size
        )
        rows = [
            (
                as_of.isoformat(sep=" "),
                stats.cluster,
                stats.size,
                *centroid,
                *scaler.unscale(centroid),
                updated_state.costs[stats.cluster],
                math.dist(centroid, initial_centroid),
                F.struct(F.lit(initial_centroid), F.lit(stats.sums), F.lit(stats.cost)),
            )
            for stats, initial_centroid, centroid in zip(
                cluster_stats,
                initial_state.centres.tolist(),
                updated_state.centres.tolist(),
                strict=True,
            )
        ]
        self._centres.write(
            create_literal_df(self.spark, rows, self._centres.schema), step
        )

    def read(self) -> DataFrame:
        """Return each batch's centroids with segment name, customer count, cost and shift."""
        centroids_df = self._centres.read_batches(
            self._centres.batches()
        ).withColumnRenamed(BATCH_COLUMN, "step")
        segments_df = rank_by_loyalty(centroids_df, within=["step"])
        return segments_df.select("step", *self._centres.schema.names, "segment").drop(
            "measured"
        )
