"""PCA for a small number of features, fitted in one aggregation and applied with column arithmetic."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, covar_pop


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: feature means and one unit vector per row of ``axes``, in descending order of variance."""

    features: Sequence[str]
    means: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def project(self, df: DataFrame) -> DataFrame:
        """Add component columns ``pc1``, ``pc2``, ..., which are null for rows with a missing feature."""
        centred = [
            col(name) - float(mean) for name, mean in zip(self.features, self.means)
        ]
        return df.withColumns(
            {
                f"pc{i}": sum(
                    value * float(weight) for value, weight in zip(centred, component)
                )
                for i, component in enumerate(self.axes, 1)
            }
        )


def fit_pca(
    df: DataFrame, features: Sequence[str], n_components: int | None = None
) -> PrincipalComponents:
    """Fit PCA on rows with no missing features. Features are centred but not scaled.

    Each component's sign is chosen so its largest absolute loading is positive, making results comparable across runs.
    """
    upper_idx = np.triu_indices(len(features))
    moments = (
        df.dropna(subset=list(features))
        .agg(
            *[avg(name) for name in features],
            *[covar_pop(features[i], features[j]) for i, j in zip(*upper_idx)],
        )
        .first()
    )
    means, covariances = np.split(
        np.array([value or 0.0 for value in moments]), [len(features)]
    )
    cov_matrix = np.zeros((len(features), len(features)))
    cov_matrix[upper_idx] = covariances
    variances, eigenvectors = np.linalg.eigh(cov_matrix, UPLO="U")
    axes = eigenvectors.T[::-1][:n_components]
    top_loadings = axes[np.arange(len(axes)), np.abs(axes).round(12).argmax(axis=1)]
    return PrincipalComponents(
        features,
        means,
        axes * np.sign(top_loadings)[:, None],
        variances[::-1][:n_components],
    )
