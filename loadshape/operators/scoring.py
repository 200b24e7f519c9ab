"""Join forecasts to actuals and score them. Joined rows hold the actual value in ``y`` and the prediction in ``p``."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.columns import SERIES_HALF_HOUR_KEYS
from loadshape.functions import metrics
from loadshape.functions.periods import PERIODS_PER_DAY
from loadshape.operators.joins import skew_join
from loadshape.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class ErrorQuantile:
    """A metric that is an exact quantile of the absolute error."""

    quantile: float


Metric = Callable[[Column, Column], Column] | ErrorQuantile

METRICS: dict[str, Metric] = {
    "bias": metrics.bias,
    "mape": metrics.mape,
    "mape_skipped": metrics.mape_skipped,
    "r2": metrics.r2,
    "mae": metrics.mae,
    "mse": metrics.mse,
    "msle": metrics.msle,
    "medae": ErrorQuantile(0.5),
    "explained_var": metrics.explained_var,
    "combo": metrics.combo_score,
}


def approx_error_quantile(quantile: float, rank_error: float = 0.001) -> Metric:
    """Return a metric that approximates a quantile of the absolute error in the same pass as the other aggregates."""
    return lambda y, p: F.percentile_approx(
        F.abs(y - p), quantile, round(1 / rank_error)
    )


def score(
    predictions: DataFrame,
    by: Sequence[str],
    requested_metrics: Sequence[str] | Mapping[str, Metric],
    y: str = "y",
    p: str = "p",
) -> DataFrame:
    """Compute ``n_rows`` and the requested metrics per group, given as names in ``METRICS`` or as a custom mapping.

    Rows with a null actual or prediction are ignored. An :class:`ErrorQuantile` needs extra scans, so pass a stored or
    checkpointed table when using one.
    """
    metrics_by_name = (
        requested_metrics
        if isinstance(requested_metrics, Mapping)
        else {name: METRICS[name] for name in requested_metrics}
    )
    quantiles = {
        name: metric.quantile
        for name, metric in metrics_by_name.items()
        if isinstance(metric, ErrorQuantile)
    }
    actual, predicted = F.col(y), F.col(p)
    predictions = predictions.filter(actual.isNotNull() & predicted.isNotNull())
    aggregates = [
        metric(actual, predicted).alias(name)
        for name, metric in metrics_by_name.items()
        if name not in quantiles
    ]
    scores = predictions.groupBy(*by).agg(F.count("*").alias("n_rows"), *aggregates)
    if not quantiles:
        return scores
    quantile_scores = exact_quantiles(
        predictions, by, F.abs(actual - predicted), quantiles
    ).select(*by, *quantiles)
    # Unlike a join, a union and re-aggregation also handles null grouping keys and an empty ``by``.
    combined = scores.unionByName(quantile_scores, allowMissingColumns=True)
    return combined.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in ["n_rows", *metrics_by_name])
    )


def with_errors(df: DataFrame, y: str, p: str) -> DataFrame:
    """Add each row's error ``err`` and relative error ``ape``."""
    return df.withColumns(
        {"err": F.col(y) - F.col(p), "ape": metrics.relative_error(F.col(y), F.col(p))}
    )


def with_lead_days(df: DataFrame, issue_date_col: str = "fetched_on") -> DataFrame:
    """Add ``lead_days``, the number of days from a forecast's issue date to its settlement date."""
    return df.withColumn("lead_days", F.date_diff("sett_date", issue_date_col))


def filter_metered_days(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Keep forecast rows whose series has demand records for that day, since only those can be scored.

    Apply this to daily peaks before expanding them, to avoid generating and shuffling half-hours for the other days.
    """
    day_keys = ["series_id", "sett_date"]
    return skew_join(
        forecast, demand.select(day_keys).distinct(), day_keys, "left_semi"
    ).select(forecast.columns)


def join_actual_demand(
    forecast: DataFrame, latest_demand: DataFrame, prediction_col: str
) -> DataFrame:
    """Join half-hourly forecasts to the latest actual demand, dropping rows where either value is null."""
    actuals = latest_demand.filter(F.col("dmd").isNotNull()).select(
        *SERIES_HALF_HOUR_KEYS, F.col("dmd").alias("y")
    )
    predictions = forecast.withColumn("p", F.col(prediction_col)).filter(
        F.col("p").isNotNull()
    )
    return skew_join(predictions, actuals, SERIES_HALF_HOUR_KEYS)


def join_actual_peaks(
    peaks: DataFrame, latest_demand: DataFrame, run_date: dt.date
) -> DataFrame:
    """Join published peaks to actual daily peaks, excluding the run date because it is incomplete."""
    day_keys = ["series_id", "sett_date"]
    actuals = (
        latest_demand.filter(F.col("sett_date") != run_date)
        .groupBy(*day_keys)
        .agg(F.max("dmd").alias("y"))
    )
    return skew_join(peaks.withColumn("p", F.col("dmd_pk")), actuals, day_keys).dropna(
        subset=["y", "p"]
    )


def join_actual_temperatures(
    forecast: DataFrame, half_hour_temps: DataFrame
) -> DataFrame:
    """Join daily temperature forecasts to observed daily means, for days with no missing half-hours."""
    day_keys = ["zone_code", "sett_date"]
    daily_means = half_hour_temps.groupBy(*day_keys).agg(
        F.count("*").alias("n_periods"), F.avg("tmpc").alias("y")
    )
    actuals = daily_means.filter(F.col("n_periods") == PERIODS_PER_DAY).drop(
        "n_periods"
    )
    return (
        forecast.withColumn("p", F.col("tmpc"))
        .filter(F.col("p").isNotNull())
        .join(actuals, day_keys)
    )
