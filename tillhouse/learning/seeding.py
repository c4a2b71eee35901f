"""Distributed k-means++ centroid initialisation over all points.

Each new centroid is a point sampled with probability proportional to its weight times its squared
distance to the nearest existing centroid. Giving every point an exponential waiting time at that
rate and taking the minimum reduces sampling to one aggregation. All initialisations share the same
passes over the data.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.lloyd import Clustering, assign_to_runs
from tillhouse.learning.points import coordinate_columns, hash_uniform

# Candidates evaluated per new centroid; each start runs one initialisation per value. Greedy
# initialisations are better on average but tend to reach the same local optima.
_TRIALS_PER_CENTRE = (1, 2, 4)


@dataclass
class _SeedingState:
    """An initialisation in progress. Its candidate ``options`` differ only in the last centroid."""

    weighting: int
    trials: int
    options: list[np.ndarray]
    finished: bool = False


def sample_initial_centres(
    points: DataFrame, k_by_weighting: Mapping[int, int], num_starts: int, seed: int
) -> dict[int, list[np.ndarray]]:
    """Sample independent sets of initial centroids for each weighting.

    Each set has ``k_by_weighting[weighting]`` centroids, capped at the number of distinct points.
    Its first ``k`` centroids are themselves a valid initialisation for ``k`` clusters. Each pass
    both evaluates the candidates for one centroid and samples candidates for the next.
    """
    empty_centroids = np.empty((0, len(coordinate_columns(points))))
    states = [
        _SeedingState(w, num_trials, [empty_centroids])
        for w in k_by_weighting
        for num_trials in num_starts * _TRIALS_PER_CENTRE
    ]
    run_ids = count()
    while active_states := [state for state in states if not state.finished]:
        state_options = [
            (state, {next(run_ids): option for option in state.options})
            for state in active_states
        ]
        runs = {
            run_id: Clustering(c, state.weighting)
            for state, options in state_options
            for run_id, c in options.items()
        }
        results_df = _costs_and_proposals(
            assign_to_runs(points, runs, max(k_by_weighting.values())), seed
        )
        results = {
            run_id: (cost, proposals)
            for run_id, cost, proposals in results_df.collect()
            if cost
        }
        for state, options in state_options:
            # Compare costs in single precision so summation order cannot affect tie-breaking.
            best_run_id = min(
                options,
                key=lambda run_id: np.float32(
                    results[run_id][0] if run_id in results else 0
                ),
            )
            centroids = options[best_run_id]
            state.finished = (
                best_run_id not in results
                or len(centroids) == k_by_weighting[state.weighting]
            )
            num_trials = state.trials if len(centroids) else 1
            proposals = (
                [empty_centroids]
                if state.finished
                else results[best_run_id][1][:num_trials]
            )
            state.options = [np.vstack([centroids, point]) for point in proposals]
    return {
        w: [state.options[0] for state in states if state.weighting == w]
        for w in k_by_weighting
    }


def _costs_and_proposals(assigned_df: DataFrame, seed: int) -> DataFrame:
    """Return each run's cost and, for every trial, the point with the minimum waiting time."""
    sampling_weight = F.get("weights", "weighting") * F.coalesce(
        "squared_distance", F.lit(1.0)
    )
    wait_times = {}
    for trial in range(max(_TRIALS_PER_CENTRE)):
        uniform = hash_uniform(F.lit(seed), F.col("run"), F.col("tag"), F.lit(trial))
        wait_times[f"wait{trial}"] = F.when(
            sampling_weight > 0, -F.log(uniform) / sampling_weight
        )
    coordinates = coordinate_columns(assigned_df)
    proposals = F.array(
        *(
            F.array(*(F.min_by(z, wait_col) for z in coordinates))
            for wait_col in wait_times
        )
    )
    return (
        assigned_df.withColumns(wait_times)
        .groupBy("run")
        .agg(F.sum(sampling_weight), proposals)
    )
