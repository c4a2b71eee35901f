"""Segmentation jobs that persist their output: summary report, model training and scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.customers import rfm_features
from tillhouse.analytics.segment_reports import segment_profiles
from tillhouse.analytics.segments import Z_COLUMNS, learn_segments, rank_segments
from tillhouse.learning.model import ClusterModel
from tillhouse.schemas import RFM_FEATURES
from tillhouse.settings import AS_OF, SEED, NUM_SEGMENTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, Warehouse

SEGMENTS_TABLE = "customer_segments"


def publish_segments(
    warehouse: Warehouse,
    events: DataFrame,
    as_of: datetime = AS_OF,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit the segments, write the assignments to ``customer_segments`` and summarise that table."""
    model, _, assignments = learn_segments(rfm_features(events, as_of), k, seed)
    table = warehouse.table(SEGMENTS_TABLE)
    table.replace(assignments)
    stored_assignments = table.read()

    cost = F.count("*") * sum(map(F.var_pop, model.scaler.z_scores()))
    profiles = segment_profiles(stored_assignments).drop("customers")
    clusters = rank_segments(stored_assignments, also=[cost.alias("cost")]).join(
        profiles, "cluster"
    )
    return clusters.select(
        "segment",
        "customers",
        F.sum("customers").over(Window.partitionBy()).alias("total_customers"),
        "cost",
        "loyalty_score",
        *(f"median_{name}" for name in RFM_FEATURES),
        "weight",
    )


def train_segment_model(
    events: DataFrame,
    model_dir: str,
    as_of: datetime = AS_OF,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> ClusterModel:
    """Fit the scaler and centroids on all customers and save the model to ``model_dir``."""
    features = materialize(rfm_features(events, as_of).select(*RFM_FEATURES))
    model = ClusterModel.fit(features, RFM_FEATURES, k, seed)
    model.save(events.sparkSession, model_dir)
    return model


def score_customers(
    events: DataFrame, model_dir: str, as_of: datetime, target: Table
) -> None:
    """Write each customer's nearest centroid to ``target``, using a saved model without refitting."""
    model = ClusterModel.load(events.sparkSession, model_dir)
    centroids = F.lit([list(centroid) for centroid in model.centres]).cast(
        "array<array<double>>"
    )
    centroid_columns = [
        F.get(centroids, "cluster")[axis].alias(f"centre_{name}")
        for axis, name in enumerate(Z_COLUMNS)
    ]
    scored_df = model.assign(rfm_features(events, as_of))
    target.replace(
        scored_df.select(
            "user_id", *RFM_FEATURES, "cluster", *centroid_columns, "distance"
        )
    )
