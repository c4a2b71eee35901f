"""Lloyd's algorithm, batched across multiple k-means runs.

Each iteration is a single aggregation: every point is compared with the centres of all active
runs, and sums per run and cluster are partially aggregated before the shuffle. Fitting an entire
elbow curve therefore takes about as many scans of the points as a single fit.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.learning.points import coordinate_columns, with_nearest_cluster

MAX_ITERATIONS = 300
# A total squared centre shift this small is floating-point noise: no point changed cluster.
FIXED_POINT_TOLERANCE = 1e-22

_RUNS_TYPE = "array<struct<run: int, weighting: int, centres: array<double>>>"


@dataclass(frozen=True, eq=False)
class Clustering:
    """State of a k-means run: centres, plus cluster sizes and costs from the latest iteration."""

    centres: np.ndarray
    weighting: int = 0
    sizes: Sequence[int] = ()
    costs: Sequence[float] = ()
    iterations: int = 0
    movement: float = math.inf

    @classmethod
    def starting_at(cls, centres: Sequence[Sequence[float]]) -> "Clustering":
        """Create an unfitted clustering from initial centres."""
        return cls(np.array(centres, dtype=float))

    @property
    def cost(self) -> float:
        """The within-cluster sum of squared distances (inertia)."""
        return math.fsum(self.costs)

    def moved_to(self, cluster_stats: Iterable[Row]) -> "Clustering":
        """Return a copy with centres set to the cluster means; empty clusters keep their centre."""
        centres = self.centres.copy()
        sizes = [0] * len(centres)
        costs = [0.0] * len(centres)
        for row in cluster_stats:
            mean = np.array(row.sums) / row.size
            # The cost is relative to the old centre; correct it using the parallel axis theorem.
            cost_correction = row.size * float(
                np.sum((mean - centres[row.cluster]) ** 2)
            )
            centres[row.cluster] = mean
            sizes[row.cluster] = row.size
            costs[row.cluster] = max(row.cost - cost_correction, 0.0)
        return replace(
            self,
            centres=centres,
            sizes=sizes,
            costs=costs,
            iterations=self.iterations + 1,
            movement=float(np.sum((centres - self.centres) ** 2)),
        )


def assign_to_runs(
    points: DataFrame, runs: Mapping[int, Clustering], padded_k: int = 0
) -> DataFrame:
    """Return one row per point and ``run``, with the run's ``weighting`` and the nearest cluster.

    Centres are passed as a single array literal, so new values leave the generated code unchanged
    and it is compiled once for all iterations. ``padded_k`` pads the distance expressions to that
    many centres, which allows the same reuse for runs that are still adding centres.
    """
    run_specs = [
        {
            "run": run_id,
            "weighting": run.weighting,
            "centres": run.centres.ravel().tolist(),
        }
        for run_id, run in runs.items()
    ]
    point_run_pairs = points.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(run_specs)), _RUNS_TYPE))
    )
    num_dims = len(coordinate_columns(points))
    distances = []
    for cluster in range(max(padded_k, *(len(run.centres) for run in runs.values()))):
        diffs = [
            f"(z{axis} - get(centres, {cluster * num_dims + axis}))"
            for axis in range(num_dims)
        ]
        distances.append(F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))
    return with_nearest_cluster(point_run_pairs, distances)


def cluster_sums(points: DataFrame, runs: Mapping[int, Clustering]) -> DataFrame:
    """Aggregate the weighted ``size``, coordinate ``sums`` and ``cost`` per run and cluster."""
    weight_expr = "get(weights, weighting)"
    sums_expr = ", ".join(
        f"sum({weight_expr} * z{axis})"
        for axis in range(len(coordinate_columns(points)))
    )
    by_cluster = assign_to_runs(points, runs).groupBy("run", "cluster")
    return by_cluster.agg(
        F.expr(f"sum({weight_expr}) AS size"),
        F.expr(f"array({sums_expr}) AS sums"),
        F.expr(f"sum({weight_expr} * squared_distance) AS cost"),
    )


def run_lloyd(
    points: DataFrame,
    initial_runs: Sequence[Clustering],
    tolerance: float = FIXED_POINT_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Apply Lloyd's algorithm to each run until it converges or reaches ``max_iterations``."""

    def is_active(run: Clustering) -> bool:
        return (
            run.centres.size > 0
            and run.movement > tolerance
            and run.iterations < max_iterations
        )

    runs = list(initial_runs)
    while active_runs := {
        run_id: run for run_id, run in enumerate(runs) if is_active(run)
    }:
        stats_by_run = {run_id: [] for run_id in active_runs}
        for row in cluster_sums(points, active_runs).collect():
            if row.size:
                stats_by_run[row.run].append(row)
        for run_id, run in active_runs.items():
            runs[run_id] = run.moved_to(stats_by_run[run_id])
    return runs
