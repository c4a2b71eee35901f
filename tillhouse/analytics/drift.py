"""Customer feature drift metrics, used to decide when segments need refitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_double
from tillhouse.learning.scaling import Scaler
from tillhouse.operators.ranking import add_prefix_sums
from tillhouse.schemas import MONEY_TYPE, RFM_FEATURES
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

_DRIFT_SCHEMA = (
    "feature string, users_before bigint, users_after bigint, mean_before double, "
    "mean_after double, std_before double, std_after double, ks_distance double"
)


def feature_drift(
    before: DataFrame, after: DataFrame, features: Sequence[str] = RFM_FEATURES
) -> DataFrame:
    """Compare two populations per feature by count, mean, standard deviation and KS distance.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance: the maximum absolute difference
    between the two empirical CDFs. Features must be counts or monetary amounts. The result is
    empty if either population is empty.
    """
    before, after = (materialize(df.select(*features)) for df in (before, after))
    old = Scaler.fit(before, features)
    new = Scaler.fit(after, features)
    rows = []
    if old.rows and new.rows:
        ks_distances = _compute_ks_distances(before, after, old.rows, new.rows)
        moments = zip(
            features, old.means, new.means, old.deviations, new.deviations, strict=True
        )
        rows = [
            (name, old.rows, new.rows, *stats, ks_distances[name])
            for name, *stats in moments
        ]
    return create_literal_df(before.sparkSession, rows, _DRIFT_SCHEMA)


def _compute_ks_distances(
    before: DataFrame, after: DataFrame, users_before: int, users_after: int
) -> dict[str, float]:
    """Compute the KS distance of each feature from a cumulative sum of signed weights.

    Each user is weighted by the other population's size, with opposite signs for the two
    populations. A feature's weights sum to exactly zero, so one prefix sum covers all features.
    """

    def unpivot_with_weight(df: DataFrame, weight: int) -> DataFrame:
        values = [F.col(name).cast(MONEY_TYPE).alias(name) for name in df.columns]
        unpivoted = df.unpivot([], values, "feature", "value")
        return unpivoted.withColumn("step", F.lit(weight).cast("decimal(20,0)"))

    per_value = (
        unpivot_with_weight(before, users_after)
        .union(unpivot_with_weight(after, -users_before))
        .groupBy("feature", "value")
        .agg(F.sum("step").alias("step"))
    )
    cumulative = add_prefix_sums(
        per_value, ["feature", "value"], {"gap": F.col("step")}
    )
    ks_distance = as_double(F.max(F.abs("gap"))) / float(users_before * users_after)
    return dict(cumulative.groupBy("feature").agg(ks_distance).collect())
