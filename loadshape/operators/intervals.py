"""Prediction intervals for any shape model, based on its residuals on held-out days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.columns import LABEL, PREDICTION
from loadshape.operators.quantiles import exact_quantiles
from loadshape.runtime import checkpoint


def compute_error_bands(holdout_df: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Compute per-period quantiles ``low`` and ``high`` that bound the central ``coverage`` of the holdout residuals.

    Bands are computed per period because model error differs between overnight and peak hours.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage lies between 0 and 1: {coverage}")
    residuals = checkpoint(
        holdout_df.select(
            "sett_period", (F.col(LABEL) - F.col(PREDICTION)).alias("error")
        )
    )
    quantiles = {"low": (1 - coverage) / 2, "high": (1 + coverage) / 2}
    return exact_quantiles(residuals, ["sett_period"], "error", quantiles).select(
        "sett_period", *quantiles
    )


def with_prediction_intervals(forecast: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``low_dmd`` and ``high_dmd``, which are null if the prediction or the period's band is missing.

    ``bands`` comes from :func:`compute_error_bands`, so it has at most 50 rows. A negative peak swaps the bounds.
    """
    bounds = [
        (F.col(PREDICTION) + F.col(name)) * F.col("dmd_pk") for name in ("low", "high")
    ]
    joined_df = forecast.join(F.broadcast(bands), "sett_period", "left")
    return joined_df.select(
        *forecast.columns,
        F.least(*bounds).alias("low_dmd"),
        F.greatest(*bounds).alias("high_dmd"),
    )
