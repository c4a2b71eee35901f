"""Convert feature rows to weighted points and compute point-to-centroid distances.

Most visitors share the same feature values, so identical rows are deduplicated into one point
weighted by their row count. This is lossless and makes every later pass much smaller.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.scaling import Scaler
from tillhouse.session import session_settings
from tillhouse.sources.scratch import materialize

POINTS_PER_TASK = 250_000
_MIN_POINTS_PER_TASK = 1000
_TASKS_PER_SUM = 64
# P(X <= i) for a Poisson variable with mean 1; the truncated tail has probability 1e-8.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(i) for i in range(11)))


def weighted_points(
    features: DataFrame, scaler: Scaler, weightings: Sequence[Column] = ()
) -> DataFrame:
    """Return the distinct feature rows as z-scores ``z0, z1, ...``, with ``weights`` and a ``tag``.

    ``weights`` has one entry per expression in ``weightings``; by default it holds the row count.
    ``tag`` is a hash of the unscaled features, used as a stable key for random sampling.
    """
    weights = [F.sum(weight) for weight in weightings] or [F.count("*")]
    grouped_df = features.groupBy(*scaler.columns).agg(
        F.array(*weights).alias("weights")
    )
    z_scores = [z.alias(f"z{axis}") for axis, z in enumerate(scaler.z_scores())]
    return grouped_df.select(
        *z_scores, "weights", F.xxhash64(*scaler.columns).alias("tag")
    )


@contextmanager
def cached_points(
    features: DataFrame, scaler: Scaler, weightings: Sequence[Column] = ()
) -> Iterator[DataFrame]:
    """Yield ``weighted_points`` cached for repeated passes, backed by a reliable checkpoint.

    Points are small but expensive to process, so partitions are sized by row count, not bytes.
    """
    checkpointed_df = materialize(weighted_points(features, scaler, weightings))
    num_points = checkpointed_df.count()
    num_cores = features.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(num_cores, 1 + num_points // _MIN_POINTS_PER_TASK)
    num_partitions = max(math.ceil(num_points / POINTS_PER_TASK), min_partitions)
    points = checkpointed_df.repartition(num_partitions, "tag").persist()
    # Disable AQE: a pass shuffles only a few sums per task, so replanning costs more than running.
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(math.ceil(num_partitions / _TASKS_PER_SUM)),
    }
    try:
        with session_settings(features.sparkSession, conf_overrides):
            yield points
    finally:
        points.unpersist()


def coordinate_columns(points: DataFrame) -> list[Column]:
    """Return the z-score columns of a ``weighted_points`` DataFrame."""
    return [F.col(name) for name in points.columns if name.startswith("z")]


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in (0, 1] that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + 1) / float(2**53)


def bootstrap_weight(*keys: Column) -> Column:
    """Return the number of times a row is sampled in a Poisson bootstrap."""
    uniform = hash_uniform(*keys)
    return sum((uniform > threshold).cast("int") for threshold in _POISSON_CDF)


def squared_distance(
    point: Sequence[Column], centroid: Sequence[Column | float]
) -> Column:
    """Return the squared Euclidean distance between a point and a centroid."""
    diffs = (a - b for a, b in zip(point, centroid, strict=True))
    first, *rest = (diff * diff for diff in diffs)
    return sum(rest, first)


def with_nearest_cluster(
    df: DataFrame, squared_distances: Sequence[Column]
) -> DataFrame:
    """Add the nearest ``cluster`` and its ``squared_distance``, breaking ties by lowest cluster ID.

    Null distances are ignored; if there are no non-null distances, both columns are null.
    """
    distance_cols = [f"_distance{cluster}" for cluster in range(len(squared_distances))]
    min_distance_sql = (
        f"least({', '.join(['double(NULL)', 'double(NULL)', *distance_cols])})"
    )
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster}" for cluster, name in enumerate(distance_cols)
    )
    cluster_sql = (
        f"CASE squared_distance {when_clauses} END" if distance_cols else "int(NULL)"
    )
    distances_df = df.withColumns(
        dict(zip(distance_cols, squared_distances, strict=True))
    )
    output_exprs = (
        f"{min_distance_sql} AS squared_distance",
        f"{cluster_sql} AS cluster",
    )
    return (
        distances_df.drop("squared_distance", "cluster")
        .selectExpr("*", *output_exprs)
        .drop(*distance_cols)
    )
