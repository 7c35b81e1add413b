"""Principal component analysis (PCA) for visualising high-dimensional points in 2D."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.points import cross_products, dot


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal components as unit row vectors, by descending variance, with their explained variance ratios."""

    loadings: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(
        cls, points_df: DataFrame, num_features: int, num_components: int = 2
    ) -> "PrincipalAxes":
        """Compute the principal components in a single pass. The points must be mean-centred.

        The sign of a component is arbitrary, so it is chosen to make the largest-magnitude loading positive.
        """
        variances, eigenvectors = np.linalg.eigh(
            cross_products(points_df, num_features)
        )
        variances = np.maximum(variances[::-1], 0)
        components = eigenvectors.T[::-1][:num_components]
        top_loadings = components[
            np.arange(num_components), np.abs(components).argmax(axis=1)
        ]
        return cls(
            components * np.sign(top_loadings)[:, None],
            variances[:num_components] / (variances.sum() or 1.0),
        )

    def project(self, points_df: DataFrame) -> DataFrame:
        """Project each point onto the components, adding columns ``pc1``, ``pc2`` and so on."""
        point = F.col("point")
        return points_df.withColumns(
            {
                f"pc{index}": dot(point, axis)
                for index, axis in enumerate(self.loadings, 1)
            }
        )
