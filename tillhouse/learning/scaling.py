"""Z-score standardisation using the population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_double


@dataclass(frozen=True)
class Scaler:
    """Per-column means and standard deviations, and the number of rows they were fitted on."""

    columns: Sequence[str]
    rows: int
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the row count and each column's mean and standard deviation in one pass."""
        values = [as_double(name) for name in columns]
        # Rounding error can give a constant column a tiny stddev, so detect it by min and max.
        stddevs = [
            F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0) for x in values
        ]
        means = [F.coalesce(F.avg(x), F.lit(0.0)) for x in values]
        stats = df.agg(F.count("*"), F.array(*means), F.array(*stddevs)).first()
        return cls(list(columns), *stats)

    def z_scores(self) -> list[Column]:
        """Return the standardised columns in order; zero-variance columns map to 0."""
        return [
            (as_double(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        ]

    def unscale(self, point: Sequence[float]) -> list[float]:
        """Convert a point from z-scores back to the original units."""
        scores_with_stats = zip(point, self.means, self.deviations, strict=True)
        return [mean + z * stddev for z, mean, stddev in scores_with_stats]
