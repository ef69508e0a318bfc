"""Single-pass means and covariances of a few columns, for small linear models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The row count, mean vector and sample covariance matrix of a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(rows: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null columns. A constant column has a covariance of exactly 0."""
    column_count = len(columns)
    upper_indices = np.triu_indices(column_count)
    count, mean, covariances, has_variance = rows.agg(
        F.count("*"),
        F.array(*(F.avg(F.col(name).cast("double")) for name in columns)),
        F.array(
            *(
                F.covar_samp(columns[i], columns[j])
                for i, j in zip(*upper_indices, strict=True)
            )
        ),
        F.array(*(F.min(name) < F.max(name) for name in columns)),
    ).first()
    covariance = np.zeros((column_count, column_count))
    if count > 1:
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        covariance *= np.outer(has_variance, has_variance)
    return Moments(count, np.array(mean, dtype=float), covariance)


def whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return W such that W'W is the inverse of `covariance`, or None if `covariance` is singular."""
    stddevs = np.sqrt(np.diag(covariance))
    if not stddevs.all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _RANK_TOLERANCE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
