"""Quality metrics for customer segments: cluster separation and bootstrap stability."""

from collections import Counter
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.segments import learn_segments
from tillhouse.functions.numbers import ratio
from tillhouse.learning.kmeans import find_best_clusterings
from tillhouse.learning.lloyd import Clustering, assign_to_runs
from tillhouse.learning.model import ClusterModel
from tillhouse.learning.points import (
    bootstrap_weight,
    cached_points,
    coordinate_columns,
    squared_distance,
    with_nearest_cluster,
)
from tillhouse.learning.scaling import Scaler
from tillhouse.settings import SEED, NUM_SEGMENTS
from tillhouse.sources.literals import create_literal_df

ALL_CUSTOMERS = "All customers"
_STABILITY_SCHEMA = (
    "cluster int, segment string, customers bigint, refits int, mean_kept_share double, "
    "min_kept_share double, mean_jaccard double"
)

# Contingency table of customer counts, keyed by (original cluster, refitted cluster).
Overlaps = Mapping[tuple[int, int], int]


def silhouettes(clustered: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each cluster's exact mean silhouette and cost using squared Euclidean distance.

    The mean squared distance from a point to a cluster's members equals its squared distance to
    the centroid plus the cluster's variance, so two passes replace a full pairwise comparison.
    """
    point = scaler.z_scores()
    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, point)).alias("mean"),
            sum(map(F.var_pop, point)).alias("variance"),
        )
        .collect()
    )
    null = F.lit(None).cast("double")
    intra_distances = [null]
    inter_distances = [null, null]
    costs = [null]
    for cluster, size, centroid, variance in cluster_stats:
        is_member = F.col("cluster") == cluster
        mean_distance = squared_distance(point, centroid) + variance
        inter_distances.append(F.when(~is_member, mean_distance))
        costs.append(F.when(is_member, size * variance))
        if size > 1:
            intra_distances.append(
                F.when(is_member, mean_distance * (size / (size - 1)))
            )
    distances = clustered.select(
        "cluster",
        F.coalesce(*intra_distances).alias("a"),
        F.least(*inter_distances).alias("b"),
    )
    silhouette = F.coalesce(
        ratio(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)
    )
    return distances.groupBy("cluster").agg(
        F.count("*").alias("customers"),
        F.avg(silhouette).alias("mean_silhouette"),
        F.coalesce(*costs).alias("cost"),
    )


def segment_stability(
    features: DataFrame, refits: int = 10, k: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Measure each segment's stability across bootstrap refits with different seeds.

    Each refit is a full fit on a bootstrap sample, after which all customers are assigned to its
    centroids. Refitted clusters are matched to the originals by overlap. ``kept_share`` is the
    fraction of a segment retained in its matched cluster; ``jaccard`` also accounts for customers
    gained from other segments. The last row covers all customers. Samples are represented as
    weights, so the refits share their passes over the data.
    """
    if refits < 1:
        raise ValueError("stability needs at least one refit")
    model, names, segmented = learn_segments(features, k, seed)
    samples = range(1, refits + 1)
    weights = [
        bootstrap_weight(F.lit(seed), F.lit(sample), F.col("user_id"))
        for sample in samples
    ]
    with cached_points(segmented, model.scaler, [F.lit(1), *weights]) as points:
        refitted = find_best_clusterings(
            points, [(k, sample) for sample in samples], seed
        )
        overlaps = _count_overlaps(points, model, refitted)
    return create_literal_df(
        features.sparkSession, _stability_rows(names, overlaps), _STABILITY_SCHEMA
    )


def _count_overlaps(
    points: DataFrame, model: ClusterModel, refitted: Sequence[Clustering]
) -> list[Overlaps]:
    distances = [
        squared_distance(coordinate_columns(points), centroid)
        for centroid in model.centres
    ]
    original = with_nearest_cluster(points, distances).withColumnRenamed(
        "cluster", "original"
    )
    counts = (
        assign_to_runs(original, dict(enumerate(refitted)))
        .groupBy("run", "original", "cluster")
        .agg(F.sum(F.get("weights", 0)))
        .collect()
    )
    overlaps = [{} for _ in refitted]
    for run, before, after, customer_count in counts:
        overlaps[run][before, after] = customer_count
    return overlaps


def _match_clusters(overlaps: Overlaps) -> dict[int, tuple[int, int]]:
    """Match clusters one-to-one, largest overlap first; return intersection and union sizes."""
    sizes_before, sizes_after = Counter(), Counter()
    for (before, after), customer_count in overlaps.items():
        sizes_before[before] += customer_count
        sizes_after[after] += customer_count
    matches, matched_after = {}, set()
    candidate_pairs = sorted(pair for pair in overlaps if pair[1] is not None)
    for before, after in sorted(candidate_pairs, key=overlaps.get, reverse=True):
        if before not in matches and after not in matched_after:
            intersection = overlaps[before, after]
            matches[before] = (
                intersection,
                sizes_before[before] + sizes_after[after] - intersection,
            )
            matched_after.add(after)
    return {
        cluster: matches.get(cluster, (0, size))
        for cluster, size in sizes_before.items()
    }


def _stability_rows(
    names: Mapping[int, str], overlaps: Sequence[Overlaps]
) -> list[tuple]:
    matches = [_match_clusters(refit) for refit in overlaps]

    def compute_metrics(clusters: Sequence[int]) -> tuple:
        size = sum(
            count for (before, _), count in overlaps[0].items() if before in clusters
        )
        intersections = [
            sum(refit[cluster][0] for cluster in clusters) for refit in matches
        ]
        unions = [sum(refit[cluster][1] for cluster in clusters) for refit in matches]
        jaccard = fmean(a / b for a, b in zip(intersections, unions, strict=True))
        return (
            size,
            len(matches),
            fmean(intersections) / size,
            min(intersections) / size,
            jaccard,
        )

    rows = [
        (cluster, name, *compute_metrics([cluster]))
        for cluster, name in sorted(names.items())
    ]
    return [*rows, (None, ALL_CUSTOMERS, *compute_metrics(list(names)))] if rows else []
