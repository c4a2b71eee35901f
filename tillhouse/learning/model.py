"""A clustering model (scaler and centroids) that can be applied, saved and loaded."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import TillhouseError
from tillhouse.learning.kmeans import NUM_STARTS, fit_kmeans
from tillhouse.learning.lloyd import MAX_ITERATIONS
from tillhouse.learning.points import (
    cached_points,
    squared_distance,
    with_nearest_cluster,
)
from tillhouse.learning.scaling import Scaler
from tillhouse.settings import SEED
from tillhouse.sources import files

log = logging.getLogger(__name__)

_MODEL_FILE = "model.json"
# Round fitted centroids to this many decimals so floating-point noise cannot reorder them.
_CENTRE_DECIMALS = 12


@dataclass(frozen=True)
class ClusterModel:
    """Centroids in the z-score space of ``scaler``. A centroid's list index is its cluster ID."""

    scaler: Scaler
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        columns: Sequence[str],
        k: int,
        seed: int = SEED,
        num_starts: int = NUM_STARTS,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "ClusterModel":
        """Fit ``k`` centroids, numbered in ascending coordinate order. Scans ``features`` twice."""
        scaler = Scaler.fit(features, columns)
        if not scaler.rows:
            log.warning("There are no customers to cluster.")
            return cls(scaler, [])
        with cached_points(features, scaler) as points:
            best_run = fit_kmeans(points, k, seed, num_starts, max_iterations)
        log.info(
            "Clustered %d customers at a cost of %.3f.", scaler.rows, best_run.cost
        )
        return cls(scaler, sorted(best_run.centres.round(_CENTRE_DECIMALS).tolist()))

    @property
    def is_empty(self) -> bool:
        """Whether the model was fitted on zero rows and therefore cannot compute distances."""
        return not self.scaler.rows

    def label(self, features: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and the ``distance`` to it; null if the model is empty."""
        z_scores = self.scaler.z_scores()
        centroids = [] if self.is_empty else self.centres
        labelled_df = with_nearest_cluster(
            features, [squared_distance(z_scores, c) for c in centroids]
        )
        distance = F.sqrt("squared_distance").alias("distance")
        return labelled_df.select(*features.columns, "cluster", distance)

    def assign(self, features: DataFrame) -> DataFrame:
        """Assign clusters like ``label``, but return no rows if the model is empty."""
        return self.label(features.limit(0) if self.is_empty else features)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a folder, in place of an earlier one."""
        files.write_text(
            spark, f"{model_dir}/{_MODEL_FILE}", json.dumps(asdict(self), indent=2)
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a saved model."""
        return files.exists(spark, f"{model_dir}/{_MODEL_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClusterModel":
        """Load a model written by ``save``."""
        content = files.read_text(spark, f"{model_dir}/{_MODEL_FILE}")
        if content is None:
            raise TillhouseError(f"there is no saved model in {model_dir}")
        model_data = json.loads(content)
        return cls(Scaler(**model_data["scaler"]), model_data["centres"])
