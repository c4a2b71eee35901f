"""Customer segmentation by recency, frequency and monetary value (RFM), and segment naming.

``features`` is the output of ``rfm_features``; ``clustered`` also has a ``cluster`` column.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.customers import rfm_features
from tillhouse.functions.numbers import ratio
from tillhouse.learning.lloyd import MAX_ITERATIONS, Clustering, run_lloyd
from tillhouse.learning.model import ClusterModel
from tillhouse.learning.points import cached_points
from tillhouse.learning.scaling import Scaler
from tillhouse.schemas import RFM_FEATURES
from tillhouse.settings import (
    AS_OF,
    SEED,
    SEGMENT_NAMES,
    NUM_SEGMENTS,
    FIXED_CENTROIDS,
    FIXED_SEGMENT_NAMES,
)
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

Z_COLUMNS = ("recency_z", "frequency_z", "monetary_z")

Centres = Sequence[Sequence[float]]


def standardize_rfm(features: DataFrame) -> DataFrame:
    """Convert each customer's RFM features to z-scores."""
    features = materialize(features)
    z_scores = Scaler.fit(features, RFM_FEATURES).z_scores()
    return features.select("user_id", *z_scores).toDF("user_id", *Z_COLUMNS)


def assign_to_centres(
    features: DataFrame, centroids: Centres = FIXED_CENTROIDS
) -> tuple[ClusterModel, DataFrame]:
    """Scale the features and return the model and each customer's nearest-centroid assignment."""
    features = materialize(features)
    model = ClusterModel(Scaler.fit(features, RFM_FEATURES), centroids)
    return model, model.assign(features)


def rank_segments(
    clustered: DataFrame,
    names: Sequence[str] = SEGMENT_NAMES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each cluster's size, feature means, loyalty score, rank and name.

    ``also`` lists additional aggregate expressions to include.
    """
    means = [
        ratio(F.sum(name), F.count("*")).alias(f"mean_{name}") for name in RFM_FEATURES
    ]
    cluster_stats = clustered.groupBy("cluster").agg(
        F.count("*").alias("customers"), *means, *also
    )
    return rank_by_loyalty(cluster_stats, names)


def rank_by_loyalty(
    cluster_stats: DataFrame,
    names: Sequence[str] = SEGMENT_NAMES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Score, rank and name clusters, given one row of feature means per cluster.

    The loyalty score increases with spend and frequency and decreases with days since the last
    visit. Names are assigned by rank only; clusters ranked beyond ``names`` get a numbered default.
    """
    score = ratio(
        F.col("mean_monetary") * F.col("mean_frequency"), F.col("mean_recency_days") + 1
    )
    rank_window = Window.partitionBy(*within).orderBy(
        F.desc_nulls_last("loyalty_score"), "cluster"
    )
    name = F.try_element_at(F.lit(list(names)).cast("array<string>"), "loyalty_rank")
    return (
        cluster_stats.withColumn("loyalty_score", score)
        .withColumn("loyalty_rank", F.row_number().over(rank_window))
        .withColumn("segment", F.coalesce(name, _default_name()))
    )


def _default_name() -> Column:
    return F.concat(F.lit("Cluster "), F.col("cluster") + 1)


def name_segments(
    clustered: DataFrame, names: Mapping[int, str] = FIXED_SEGMENT_NAMES
) -> DataFrame:
    """Add a ``segment`` name column. Default names are 1-based: cluster 1 is ``Cluster 2``."""
    name_cases = [
        F.when(F.col("cluster") == cluster, name) for cluster, name in names.items()
    ]
    return clustered.withColumn("segment", F.coalesce(*name_cases, _default_name()))


class Segmentation(NamedTuple):
    """A fitted model, its cluster names, and the customers labelled with cluster and segment."""

    model: ClusterModel
    names: Mapping[int, str]
    customers: DataFrame


def learn_segments(
    features: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED
) -> Segmentation:
    """Fit ``k`` clusters and name them by loyalty rank."""
    features = materialize(features)
    model = ClusterModel.fit(features, RFM_FEATURES, k, seed)
    clustered = model.assign(features)
    names = dict(rank_segments(clustered).select("cluster", "segment").collect())
    return Segmentation(model, names, name_segments(clustered, names))


def segment_customers(
    events: DataFrame, as_of: datetime = AS_OF, k: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each customer's RFM features, fitted cluster and segment name."""
    return learn_segments(rfm_features(events, as_of), k, seed).customers.drop(
        "distance"
    )


def refine_centres(
    features: DataFrame,
    centroids: Centres = FIXED_CENTROIDS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run k-means from the given centroids until assignments converge, preserving cluster IDs."""
    features = materialize(features.select(*RFM_FEATURES))
    with cached_points(features, Scaler.fit(features, RFM_FEATURES)) as points:
        (run,) = run_lloyd(
            points, [Clustering.starting_at(centroids)], max_iterations=max_iterations
        )
    rows = [
        (cluster, *centroid, run.sizes[cluster], run.costs[cluster])
        for cluster, centroid in enumerate(run.centres.tolist())
    ]
    centroid_fields = ", ".join(f"{name} double" for name in Z_COLUMNS)
    schema = f"cluster int, {centroid_fields}, customers bigint, cost double"
    return create_literal_df(features.sparkSession, rows, schema)
