"""Principal component analysis (PCA) of standardised features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.scaling import Scaler


@dataclass(frozen=True)
class PrincipalComponent:
    """A unit vector in z-score space and its explained variance ratio."""

    loadings: list[float]
    explained_share: float

    def project(self, scaler: Scaler) -> Column:
        """Project each row onto this component."""
        return sum(
            z * weight
            for z, weight in zip(scaler.z_scores(), self.loadings, strict=True)
        )


def principal_components(
    features: DataFrame, scaler: Scaler, num_components: int = 2
) -> list[PrincipalComponent]:
    """Return the top components by variance, each signed so its largest loading is positive.

    A single aggregation computes the covariance matrix, with only one row and column per feature.
    """
    z_scores = scaler.z_scores()
    covariance_exprs = [
        F.coalesce(F.avg(a * b), F.lit(0.0)) for a in z_scores for b in z_scores
    ]
    covariance = np.reshape(
        features.agg(F.array(*covariance_exprs)).first()[0], (len(z_scores), -1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    total_variance = float(np.trace(covariance))
    components = []
    for index in np.argsort(-eigenvalues, kind="stable")[:num_components]:
        loadings = eigenvectors[:, index] * np.sign(
            eigenvectors[np.abs(eigenvectors[:, index]).argmax(), index]
        )
        variance_ratio = (
            max(float(eigenvalues[index]), 0.0) / total_variance
            if total_variance
            else 0.0
        )
        components.append(PrincipalComponent(loadings.tolist(), variance_ratio))
    return components
