"""Reference NumPy implementation of k-means, used to validate the distributed version."""

import numpy as np


def z_scores(features: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    """Return population z-scores, using the statistics of ``reference`` if given. Constant columns map to 0."""
    fit_data = features if reference is None else reference
    return (features - fit_data.mean(0)) / np.where(
        np.ptp(fit_data, axis=0) > 0, fit_data.std(0), np.inf
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    dimensions = zip(points.T, centroids.T, strict=True)
    return sum(
        (point_coords - centroid_coords[:, None]) ** 2
        for point_coords, centroid_coords in dimensions
    ).T


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until convergence (at most 300 iterations) and return the centroids and labels."""
    centroids, labels = np.array(centroids, dtype=float), None
    for _ in range(300):
        previous_labels, labels = labels, squared_distances(points, centroids).argmin(
            axis=1
        )
        sizes, *sums = (
            np.bincount(labels, weights, len(centroids))
            for weights in (None, *points.T)
        )
        np.divide(
            np.transpose(sums), sizes[:, None], out=centroids, where=sizes[:, None] > 0
        )
        if np.array_equal(previous_labels, labels):
            break
    return centroids, labels


def best_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over ten runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while (
            len(centroids) < k
            and (
                min_sq_distances := squared_distances(points, centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        centroids, labels = run_lloyd(points, centroids)
        costs.append(((points - centroids[labels]) ** 2).sum())
    return min(costs)
