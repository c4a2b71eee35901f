"""Exact quartiles, box-plot statistics, histograms and scatter grids.

Spark's exact ``percentile`` holds all distinct values of a group in one task. These functions
compute quartiles from a distributed ranking instead, so they scale to groups of any size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_double, integer_quotient, ratio
from tillhouse.operators.ranking import rank_values, value_up_to
from tillhouse.sources.scratch import materialize

# Tukey fences lie this many IQRs beyond Q1 and Q3; values within the tolerance are not outliers.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def _quartiles(group_max: Callable[[Column], Column] = F.max) -> list[Column]:
    """Interpolate quartiles at 1/4, 2/4 and 3/4 of ``n - 1``, keeping decimals exact until the end.

    ``group_max`` must return the maximum of a column over an entire ``rank_values`` group.
    """
    columns = []
    for k in (1, 2, 3):
        position = integer_quotient((F.col("n") - 1) * k, 4)
        lower, upper = (group_max(value_up_to(position + offset)) for offset in (0, 1))
        fraction = ((group_max(F.col("n")) - 1) * k % 4).cast("decimal(1,0)") * Decimal(
            "0.25"
        )
        columns.append(as_double(lower + (upper - lower) * fraction).alias(f"q{k}"))
    return columns


def _group_columns(by: Sequence[str]) -> list[Column]:
    return [F.col("group")[name].alias(name) for name in by]


def _fence_columns(iqr_factor: float) -> tuple[Column, Column]:
    margin = (F.col("q3") - F.col("q1")) * iqr_factor
    return (
        F.col("q1") - margin - FENCE_TOLERANCE,
        F.col("q3") + margin + FENCE_TOLERANCE,
    )


def quartiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return count ``n`` and exact, linearly interpolated quartiles for each group with values."""
    grouped = rank_values(df, column, by).groupBy("group")
    stats = grouped.agg(F.max("n").alias("n"), *_quartiles())
    return stats.select(*_group_columns(by), "n", "q1", "q2", "q3")


def box_stats(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    iqr_factor: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Return count, mean, sample stddev, min, max, quartiles, whiskers and outlier count per group.

    A whisker ends at the furthest value inside the fences, but never inside the box.
    """
    ranked = rank_values(df, column, by)
    value = as_double("value")
    frequency = F.col("copies")
    # Replicate a group's statistics to each of its partitions so large groups don't skew the join.
    group_window = Window.partitionBy("group")
    group_stats = ranked.groupBy("group", "part").agg(
        *_quartiles(lambda column: F.max(F.max(column)).over(group_window)),
        ratio(F.sum(F.sum(value * frequency)).over(group_window), F.max("n")).alias(
            "mean_value"
        ),
    )
    is_inlier = value.between(*_fence_columns(iqr_factor))
    deviation = value - F.col("mean_value")
    stats = (
        ranked.select("group", "part", "value", "copies")
        .join(group_stats, ["group", "part"])
        .groupBy("group")
        .agg(
            *(F.max(name).alias(name) for name in ("q1", "q2", "q3", "mean_value")),
            F.sum(frequency).alias("n"),
            F.sum(deviation * deviation * frequency).alias("squares"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(F.when(is_inlier, value)).alias("least_inside"),
            F.max(F.when(is_inlier, value)).alias("greatest_inside"),
            F.sum(F.when(is_inlier, 0).otherwise(frequency)).alias("outliers"),
        )
    )
    return stats.select(
        *_group_columns(by),
        "n",
        "mean_value",
        F.sqrt(ratio("squares", F.col("n") - 1)).alias("std_value"),
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
        F.least("least_inside", "q1").alias("whisker_low"),
        F.greatest("greatest_inside", "q3").alias("whisker_high"),
        "outliers",
    )


@dataclass(frozen=True)
class Fences:
    """Lower and upper outlier thresholds. Fences fitted on empty data flag no outliers."""

    low: float | None = None
    high: float | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, iqr_factor: float = WHISKER_IQR_MULTIPLIER
    ) -> "Fences":
        """Compute the Tukey fences of a column."""
        bounds = quartiles(df, column).select(*_fence_columns(iqr_factor)).collect()
        return cls(*bounds[0]) if bounds else cls()

    def outliers(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows outside the fences, with ``side`` set to ``low`` or ``high``."""
        value = as_double(column)
        side = F.when(value < F.lit(self.low), "low").when(
            value > F.lit(self.high), "high"
        )
        return df.withColumn("side", side).filter(F.col("side").isNotNull())


def box_outliers(
    df: DataFrame, column: str, iqr_factor: float = WHISKER_IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows that a box plot of ``column`` would show as outliers."""
    materialized = materialize(df)
    return Fences.fit(materialized, column, iqr_factor).outliers(materialized, column)


def histograms(df: DataFrame, bin_edges: Mapping[str, Sequence[int]]) -> DataFrame:
    """Count rows per bin for several columns in one pass; empty bins have a count of 0.

    Bins are ``[low, high)``, except the last, which is closed. Out-of-range values are ignored.
    """
    bins = []
    for name, edges in bin_edges.items():
        if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
            raise ValueError(f"{name} needs two or more increasing edges, not {edges}")
        for low, high in pairwise(edges):
            within_upper_edge = (
                F.col(name) <= high if high == edges[-1] else F.col(name) < high
            )
            bins.append(
                F.struct(
                    F.lit(name).alias("measure"),
                    F.lit(low).alias("bin_low"),
                    F.lit(high).alias("bin_high"),
                    F.count_if((F.col(name) >= low) & within_upper_edge).alias(
                        "row_count"
                    ),
                )
            )
    return df.agg(F.array(*bins).alias("bins")).select(F.inline("bins"))


def scatter_grid(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), cells: int = 100
) -> DataFrame:
    """Downsample rows for a scatter plot by binning them on a 2D grid. Reads ``df`` twice.

    Each axis is split into ``cells`` equal-width bins. Rows in the same group and cell are
    aggregated to their mean ``x`` and ``y``, so an isolated outlier keeps its exact position.
    """
    points = df.select(*by, as_double(x).alias("x"), as_double(y).alias("y"))
    points = points.dropna(subset=["x", "y"])
    ranges = points.agg(*(F.array(F.min(axis), F.max(axis)) for axis in "xy")).first()
    bin_indices = [
        F.least(F.width_bucket(axis, F.lit(low), F.lit(high), cells), F.lit(cells))
        for axis, (low, high) in zip("xy", ranges, strict=True)
    ]
    centroids = points.groupBy(*by, *bin_indices).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("row_count")
    )
    return centroids.select(*by, "x", "y", "row_count")
