"""Full-batch k-means that keeps the lowest-cost result across multiple initialisations.

Seeding and iteration run as Spark aggregations regardless of data size. Only centres and sums are
collected to the driver.
"""

from collections.abc import Sequence
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.learning.lloyd import (
    FIXED_POINT_TOLERANCE,
    MAX_ITERATIONS,
    Clustering,
    run_lloyd,
)
from tillhouse.learning.seeding import sample_initial_centres
from tillhouse.settings import SEED

NUM_STARTS = 10
# Total squared centre shift at which runs have converged enough to be compared.
CONVERGENCE_TOLERANCE = 1e-4
# Enough iterations to identify and prune poor initialisations.
_TRIAL_ITERATIONS = 6


def find_best_clusterings(
    points: DataFrame,
    configs: Sequence[tuple[int, int]],
    seed: int = SEED,
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Return the lowest-cost clustering for each ``(k, weighting)`` pair in ``configs``.

    Several candidate initialisations are sampled per start. After a short trial, only the best
    distinct candidates are run to completion.
    """
    if num_starts < 1 or any(k < 1 for k, _ in configs):
        raise ValueError("k-means needs at least one start and one cluster")
    max_k_by_weighting = {weighting: k for k, weighting in sorted(configs)}
    initial_centres = sample_initial_centres(
        points, max_k_by_weighting, num_starts, seed
    )
    candidates = [
        [Clustering(centres[:k], w) for centres in initial_centres[w]]
        for k, w in configs
    ]
    for iterations in (min(_TRIAL_ITERATIONS, max_iterations), max_iterations):
        results = iter(
            run_lloyd(
                points, list(chain(*candidates)), CONVERGENCE_TOLERANCE, iterations
            )
        )
        candidates = [
            _select_best_distinct_runs(list(islice(results, len(runs))), num_starts)
            for runs in candidates
        ]
    return [runs[0] for runs in candidates]


def _select_best_distinct_runs(
    runs: Sequence[Clustering], limit: int
) -> list[Clustering]:
    """Return the lowest-cost runs, deduplicated by centres since duplicates converge identically."""
    distinct_runs = {
        np.unique(run.centres.round(9), axis=0).tobytes(): run for run in runs
    }
    return sorted(distinct_runs.values(), key=lambda run: run.cost)[:limit]


def fit_kmeans(
    points: DataFrame,
    k: int,
    seed: int = SEED,
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Fit k-means, refining the lowest-cost run until each centre is the mean of its cluster."""
    best_runs = find_best_clusterings(
        points, [(k, 0)], seed, num_starts, max_iterations
    )
    return run_lloyd(points, best_runs, FIXED_POINT_TOLERANCE, max_iterations)[0]
