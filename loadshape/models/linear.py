"""Least-squares regression. A single pass fits a global model, or one model per fold, series or cutoff date."""

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.columns import FEATURES, LABEL, SERIES_KEYS
from loadshape.functions.numbers import snap_to_zero
from loadshape.models.base import ArrayModel, FoldEstimator
from loadshape.models.moments import (
    NOISE_TOLERANCE,
    Moments,
    aggregate_moments,
    collect_moments_by_key,
    collect_moments,
    pooled,
)
from loadshape.operators.joins import skew_join
from loadshape.runtime import checkpoint, create_small_df


def linear_prediction(
    coefficients: Sequence[float] | Column, features: Sequence[str] = FEATURES
) -> Column:
    """Return the intercept plus the weighted features. ``coefficients`` may be literals or an array column."""
    return sum(
        (F.col(name) * coefficients[index] for index, name in enumerate(features, 1)),
        F.lit(coefficients[0]),
    )


class LinearModel(ArrayModel):
    """Linear model with ``coefficients`` ordered as intercept, then feature weights. Other arrays describe the fit."""

    @property
    def coefficients(self) -> np.ndarray:
        return self.arrays["coefficients"]

    def prediction(self) -> Column:
        return linear_prediction(self.coefficients.tolist(), self.features)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``coef`` and all other recorded fit statistics."""
        terms = ["intercept", *self.features]
        columns = {
            "coef" if name == "coefficients" else name: value
            for name, value in self.arrays.items()
        }
        fields = [
            f"{name} {'bigint' if value.dtype.kind == 'i' else 'double'}"
            for name, value in columns.items()
        ]
        values = [
            np.broadcast_to(value, len(terms)).tolist() for value in columns.values()
        ]
        return create_small_df(
            spark, zip(terms, *values), ", ".join(["term string", *fields])
        )


class LeastSquares(FoldEstimator):
    """Ordinary least squares with an intercept. The model records ``n_rows`` and its training ``r2``."""

    def __init__(self, features: Sequence[str] = FEATURES) -> None:
        super().__init__()
        self.features = features

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return self._solve(collect_moments(dataset, [*self.features, LABEL]))

    def fit_without(self, train: DataFrame, folds: Sequence[int]) -> list[LinearModel]:
        moments_by_fold = collect_moments_by_key(train, [*self.features, LABEL], "fold")
        return [
            self._solve(
                pooled(
                    [
                        moments
                        for fold, moments in moments_by_fold.items()
                        if fold != held_out
                    ]
                )
            )
            for held_out in folds
        ]

    def _solve(self, moments: Moments) -> LinearModel:
        coefficients = moments.least_squares()
        label_varies = moments.label_variance > NOISE_TOLERANCE**2
        r2 = (
            1 - moments.mse(coefficients) / moments.label_variance
            if label_varies
            else 1.0
        )
        return LinearModel(
            self.features, coefficients=coefficients, n_rows=moments.count, r2=r2
        )


def fit_per_series(
    df: DataFrame, shared_model: LinearModel, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each series' least-squares ``coefs`` and ``mse``, and the MSE of ``shared_model`` on the same rows.

    Each series is aggregated to its moments before the shuffle, so long series do not cause task skew. The errors
    need a second pass over the rows, because moments lose precision when a short history makes the features nearly
    collinear.
    """
    keys = list(keys)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("means", "covariances")
            )
            coefficients = Moments.unpack(
                batch["n_rows"].to_numpy(), *arrays
            ).least_squares()
            yield batch.select(keys).append_column(
                "coefs", pa.array(list(coefficients))
            )

    def mse(prediction: Column) -> Column:
        return snap_to_zero(F.avg((F.col(LABEL) - prediction) ** 2), NOISE_TOLERANCE)

    df = df.select(*keys, *shared_model.features, LABEL).dropna()
    moments_df = aggregate_moments(
        df, [*shared_model.features, LABEL], keys, narrow_groups=True
    )
    coefs_df = checkpoint(
        moments_df.mapInArrow(
            solve, moments_df.select(keys).schema.toDDL() + ", coefs array<double>"
        )
    )
    series_mse = mse(linear_prediction(F.col("coefs"), shared_model.features))
    shared_mse = mse(shared_model.prediction())
    error_cols = [
        series_mse.alias("mse"),
        F.when(F.abs(shared_mse - series_mse) <= NOISE_TOLERANCE, series_mse)
        .otherwise(shared_mse)
        .alias("shared_mse"),
    ]
    scored_df = (
        skew_join(df, coefs_df, keys)
        .groupBy(*keys, "coefs")
        .agg(F.count("*").alias("n_rows"), *error_cols)
    )
    return scored_df.select(*keys, "n_rows", "coefs", "mse", "shared_mse")


def fit_expanding_window(
    df: DataFrame, dates: Sequence[dt.date], min_days: int
) -> dict[dt.date, list[float]]:
    """Fit least-squares coefficients on all days before each date, skipping dates with fewer than ``min_days``."""
    daily_moments = list(
        collect_moments_by_key(df, [*FEATURES, LABEL], "sett_date").items()
    )
    coefs_by_date = {}
    window_moments = None
    n_days = 0
    for date in sorted(dates):
        while n_days < len(daily_moments) and daily_moments[n_days][0] < date:
            window_moments = (
                window_moments + daily_moments[n_days][1]
                if window_moments
                else daily_moments[n_days][1]
            )
            n_days += 1
        if window_moments and n_days >= min_days:
            coefs_by_date[date] = window_moments.least_squares().tolist()
    return coefs_by_date
