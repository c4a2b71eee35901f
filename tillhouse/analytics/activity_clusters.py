"""K-means clustering of users by event count, purchase count and spend.

``features`` is the output of ``activity_features``, or of ``sample_users`` for quick exploration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_ratio
from tillhouse.learning.kmeans import find_best_clusterings
from tillhouse.learning.model import ClusterModel
from tillhouse.learning.pca import principal_components
from tillhouse.learning.points import cached_points
from tillhouse.learning.scaling import Scaler
from tillhouse.operators.distributions import scatter_grid
from tillhouse.schemas import ACTIVITY_FEATURES
from tillhouse.settings import NUM_ACTIVITY_CLUSTERS, SEED
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

_COMPONENTS_SCHEMA = (
    "component int, visit_loading double, purchase_loading double, spend_loading double, "
    "explained_share double"
)


def elbow_curve(
    features: DataFrame, k_values: Sequence[int] = range(2, 11), seed: int = SEED
) -> DataFrame:
    """Compute the k-means cost for each cluster count, for use with the elbow method."""
    features = materialize(features.select(*ACTIVITY_FEATURES))
    scaler = Scaler.fit(features, ACTIVITY_FEATURES)
    with cached_points(features, scaler) as points:
        best_runs = find_best_clusterings(points, [(k, 0) for k in k_values], seed)
    rows = [
        (k, scaler.rows, run.cost)
        for k, run in zip(k_values, best_runs, strict=True)
        if scaler.rows
    ]
    return create_literal_df(
        features.sparkSession, rows, "k int, users bigint, cost double"
    )


def mark_elbow(curve: DataFrame) -> DataFrame:
    """Add a ``bend`` score to each point of an elbow curve and flag the highest as ``suggested``.

    With both axes min-max scaled to [0, 1], ``bend`` is the distance below the descending
    diagonal (Kneedle; Satopaa et al., 2011). Ties go to the smaller ``k``. The ``k = 1`` point
    only anchors the curve and is not returned.
    """

    def min_max_scale(col_name: str) -> Column:
        low, high = (
            agg_fn(col_name).over(Window.partitionBy()) for agg_fn in (F.min, F.max)
        )
        return safe_ratio(F.col(col_name) - low, high - low)

    is_elbow = F.row_number().over(Window.orderBy(F.desc("bend"), "k")) == 1
    scored_curve = curve.withColumn(
        "bend", 1 - min_max_scale("k") - min_max_scale("cost")
    )
    return scored_curve.filter(F.col("k") > 1).withColumn("suggested", is_elbow)


def suggest_cluster_count(
    features: DataFrame, max_k: int = 10, seed: int = SEED
) -> DataFrame:
    """Return the elbow curve for 2 to ``max_k`` clusters, with the suggested count flagged.

    An elbow cannot be detected at the first point, so the curve is anchored at ``k = 1``.
    """
    return mark_elbow(elbow_curve(features, range(1, max_k + 1), seed))


def cluster_activity(
    features: DataFrame, k: int = NUM_ACTIVITY_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each user's activity features, cluster and first two principal component scores."""
    features = materialize(features)
    model = ClusterModel.fit(features, ACTIVITY_FEATURES, k, seed)
    pc1, pc2 = principal_components(features, model.scaler)
    return model.assign(features).select(
        *features.columns,
        "cluster",
        pc1.project(model.scaler).alias("pc1"),
        pc2.project(model.scaler).alias("pc2"),
    )


def cluster_scatter(clustered: DataFrame, grid_size: int = 100) -> DataFrame:
    """Bin ``cluster_activity`` output for two scatter plots, with a ``users`` count per point."""

    def build_plot_data(name: str, x: str, y: str) -> DataFrame:
        points = scatter_grid(clustered, x, y, ["cluster"], grid_size)
        return points.select(F.lit(name).alias("plot"), "*").withColumnRenamed(
            "row_count", "users"
        )

    pca_points = build_plot_data("components", "pc1", "pc2")
    return pca_points.unionByName(
        build_plot_data("spend_by_visits", "visit_count", "total_spent")
    )


def activity_components(features: DataFrame, n_components: int = 2) -> DataFrame:
    """Run PCA on the standardised activity features, returning no rows if all are constant."""
    features = materialize(features.select(*ACTIVITY_FEATURES))
    scaler = Scaler.fit(features, ACTIVITY_FEATURES)
    components = (
        principal_components(features, scaler, n_components)
        if any(scaler.deviations)
        else []
    )
    rows = [
        (i, *pc.loadings, pc.explained_share)
        for i, pc in enumerate(components, start=1)
    ]
    return create_literal_df(features.sparkSession, rows, _COMPONENTS_SCHEMA)
