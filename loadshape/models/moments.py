"""Counts, means and covariances: the sufficient statistics for a linear model with squared loss."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative tolerance below which a standard deviation or an eigenvalue is treated as rounding error.
NOISE_TOLERANCE = 1e-12

# Both expressions are exact for a constant column.
_MEAN_SQL = "if(min({x}) = max({x}), min({x}), sum({x}) / count(*))"
_COVARIANCE_FROM_SUMS_SQL = "if(min({x}) = max({x}) OR min({y}) = max({y}), 0, (sum({x} * {y}) - sum({x}) * sum({y}) / count(*)) / count(*))"


@dataclass(frozen=True)
class Moments:
    """Moments of the features and the label, with the label last. Any leading axes index a batch of groups."""

    count: int | np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def unpack(
        cls, count: int | np.ndarray, means: Sequence, covariances: Sequence
    ) -> "Moments":
        """Build an instance from the output columns of :func:`aggregate_moments`."""
        mean = np.asarray(means, dtype=float)
        n_columns = mean.shape[-1]
        row_idx, col_idx = np.triu_indices(n_columns)
        covariance = np.empty((*mean.shape, n_columns))
        covariance[..., row_idx, col_idx] = covariance[..., col_idx, row_idx] = (
            covariances
        )
        return cls(count, mean, covariance)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two groups (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            count,
            self.mean + weight * delta,
            within_cov + weight * (1 - weight) * np.outer(delta, delta),
        )

    @property
    def label_variance(self) -> np.ndarray:
        return self.covariance[..., -1, -1]

    @property
    def scale(self) -> np.ndarray:
        """The inverse standard deviation of each feature, or 0 for a constant feature."""
        std = np.sqrt(
            np.abs(np.diagonal(self.covariance, axis1=-2, axis2=-1)[..., :-1])
        )
        has_variance = std > NOISE_TOLERANCE * (1 + np.abs(self.mean[..., :-1]))
        return np.divide(1, std, out=np.zeros_like(std), where=has_variance)

    def standardised(self) -> "Moments":
        """Return the moments after standardising the features. The label is unchanged."""
        return self.rescaled(self.mean[..., :-1], self.scale)

    def rescaled(self, centre: np.ndarray, scale: np.ndarray) -> "Moments":
        """Return the moments after transforming the features ``x`` to ``(x - centre) * scale``."""
        shift = np.zeros_like(self.mean)
        factor = np.ones_like(self.mean)
        shift[..., :-1], factor[..., :-1] = centre, scale
        covariance = self.covariance * factor[..., :, None] * factor[..., None, :]
        return Moments(self.count, (self.mean - shift) * factor, covariance)

    def with_intercept(self, weights: np.ndarray) -> np.ndarray:
        """Return ``weights`` with the optimal intercept prepended."""
        intercept = self.mean[..., -1] - np.sum(self.mean[..., :-1] * weights, axis=-1)
        return np.concatenate([intercept[..., None], weights], axis=-1)

    def least_squares(self) -> np.ndarray:
        """Return the least-squares coefficients. Constant features get 0, and collinear features share their weight."""
        scaled_cov = self.standardised().covariance
        inverse = np.linalg.pinv(
            scaled_cov[..., :-1, :-1], rcond=NOISE_TOLERANCE, hermitian=True
        )
        return self.with_intercept(
            np.einsum("...ij,...j->...i", inverse, scaled_cov[..., :-1, -1])
            * self.scale
            + 0.0
        )

    def mse(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the mean squared error of ``coefficients`` on the rows these moments summarise."""
        residual_weights = np.concatenate(
            [-coefficients[..., 1:], np.ones_like(coefficients[..., :1])], axis=-1
        )
        mean_residual = (
            np.sum(residual_weights * self.mean, axis=-1) - coefficients[..., 0]
        )
        return (
            np.maximum(
                np.einsum(
                    "...i,...ij,...j->...",
                    residual_weights,
                    self.covariance,
                    residual_weights,
                ),
                0,
            )
            + mean_residual**2
        )


def aggregate_moments(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[Column | str] = (),
    narrow_groups: bool = False,
) -> DataFrame:
    """Compute ``n_rows``, ``means`` and population ``covariances`` (upper triangle) over each group's complete rows.

    Sums of products are five times faster than Spark's ``covar_pop``, but lose precision when a column's standard
    deviation is tiny relative to its mean. Set ``narrow_groups`` in that case, e.g. for series with a few days of data.
    """
    cast_exprs = [f"double(`{name}`)" for name in columns]
    covariance_sql = (
        "covar_pop({x}, {y})" if narrow_groups else _COVARIANCE_FROM_SUMS_SQL
    )
    means = [F.expr(_MEAN_SQL.format(x=x)) for x in cast_exprs]
    covariances = [
        F.expr(covariance_sql.format(x=x, y=y))
        for x, y in combinations_with_replacement(cast_exprs, 2)
    ]
    return (
        df.dropna(subset=list(columns))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_rows"),
            F.array(means).alias("means"),
            F.array(covariances).alias("covariances"),
        )
    )


def collect_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments over all rows and collect them to the driver."""
    stats = aggregate_moments(df, columns).first()
    if not stats["n_rows"]:
        raise ValueError("there are no rows to learn from")
    return Moments.unpack(*stats)


def collect_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: Column | str
) -> dict[object, Moments]:
    """Collect the moments per ``key`` to the driver, sorted by key. Use a low-cardinality key such as fold or date."""
    groups = sorted(aggregate_moments(df, columns, [key]).collect())
    return {key_value: Moments.unpack(*stats) for key_value, *stats in groups}


def pooled(groups: Sequence[Moments]) -> Moments:
    """Merge the moments of several groups."""
    if not groups:
        raise ValueError("there are no rows to learn from")
    return sum(groups[1:], groups[0])
