"""Forecast half-hourly demand from published forecasts and a shape model.

Models are trained on half-hourly temperatures and actual peaks, but predict from a daily temperature and a published
peak, because no finer-grained forecast is published. Predicted shapes are not clipped, so they may exceed 1.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.columns import (
    CALENDAR_COLUMNS,
    FEATURES,
    HALF_HOUR_KEYS,
    PREDICTION,
    SERIES_KEYS,
)
from loadshape.functions import periods
from loadshape.functions.holidays import ENGLAND_AND_WALES, Rules
from loadshape.operators.calendar import with_calendar_features
from loadshape.operators.joins import skew_join

# Values of type_fct: whether a row comes from the published day-ahead forecast or from a published daily peak.
FROM_DAY_AHEAD = "fct_NG"
FROM_PEAK = "fct_predicted"
HORIZON_DAYS = 14
# Zone code for system-wide totals.
WHOLE_SYSTEM = "ALL"


def with_expected_temperature(df: DataFrame, weather_forecast: DataFrame) -> DataFrame:
    """Add the forecast ``tmpc`` for each row's zone, fetch date and settlement date, or null if there is none."""
    join_keys = ["zone_code", "fetched_on", "sett_date"]
    return skew_join(df, weather_forecast.select(*join_keys, "tmpc"), join_keys, "left")


def expand_to_periods(
    daily_df: DataFrame, period_column: str | None = None
) -> DataFrame:
    """Explode each row into periods 1 to 48, or only the period in ``period_column`` where that is not null.

    Spark sizes tasks by their input, so a skewed zone could land in a single task and then grow 48-fold. The rows are
    repartitioned round-robin first to avoid this.
    """
    fixed_period = F.col(period_column) if period_column else F.lit(None)
    first, last = (
        F.coalesce(fixed_period, F.lit(period))
        for period in (1, periods.PERIODS_PER_DAY)
    )
    repartitioned_df = daily_df.repartition(
        int(daily_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned_df.withColumn(
        "sett_period", F.explode(F.sequence(first, last))
    )


def build_forecast_features(
    peaks: DataFrame,
    day_ahead: DataFrame,
    weather_forecast: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    rules: Rules = ENGLAND_AND_WALES,
) -> DataFrame:
    """Build model features for every fetch date: one row per day-ahead row, and 48 per published peak.

    ``day_ahead`` must include its shape, and ``weather_forecast`` comes from
    :func:`loadshape.operators.weather.forecast_means`. Rows are not deduplicated. Weather and calendar are joined
    before peaks are exploded, to keep the joins small.
    """
    day_ahead_df = day_ahead.withColumns(
        {"type_fct": F.lit(FROM_DAY_AHEAD), "own_period": F.col("sett_period")}
    )
    peaks_df = peaks.withColumn("type_fct", F.lit(FROM_PEAK))
    published_df = day_ahead_df.unionByName(peaks_df, allowMissingColumns=True)
    enriched_df = with_calendar_features(
        with_expected_temperature(published_df, weather_forecast), rules=rules
    )
    columns = [
        "fetched_on",
        *keys,
        "type_fct",
        *HALF_HOUR_KEYS,
        "tmpc",
        "dmd_pk",
        "da_dmd_coeff",
        "da_dmd",
        *CALENDAR_COLUMNS,
    ]
    return expand_to_periods(enriched_df, "own_period").select(columns)


def fetched_on(features: DataFrame, run_date: dt.date) -> DataFrame:
    """Return the feature rows fetched on ``run_date``. The filter is pushed down to the feed scans."""
    return features.filter(F.col("fetched_on") == run_date).drop("fetched_on")


def with_predicted_demand(predictions: DataFrame) -> DataFrame:
    """Add ``pred_dmd``: the predicted shape scaled by the daily peak."""
    return predictions.withColumn("pred_dmd", F.col(PREDICTION) * F.col("dmd_pk"))


def predict_demand(features: DataFrame, model: Transformer) -> DataFrame:
    """Add ``pred_coeff`` and ``pred_dmd``. Rows with a missing feature are kept, with null predictions."""
    has_all_features = F.coalesce(
        *(F.when(F.col(name).isNull(), False) for name in FEATURES), F.lit(True)
    )
    prediction = F.when(has_all_features, F.col(PREDICTION)).alias(PREDICTION)
    return with_predicted_demand(
        model.transform(features).select(*features.columns, prediction)
    )


def aggregate_forecast_totals(
    forecast: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sum one model's series forecasts per half-hour at zone and system level, and add the daily peak.

    Each series counts once per half-hour, using the mean of its day-ahead rows or, failing that, of its other rows.
    """
    aggs = [
        F.max("zone_code").alias("zone_code"),
        *(F.avg(name).alias(name) for name in ("da_dmd", "pred_dmd")),
    ]
    means_by_type = (
        forecast.dropna(subset=["pred_dmd"])
        .groupBy("model", *keys, *HALF_HOUR_KEYS, "type_fct")
        .agg(*aggs)
    )
    preferred = F.max_by(
        F.struct("zone_code", "da_dmd", "pred_dmd"), F.col("type_fct") == FROM_DAY_AHEAD
    )
    deduplicated_df = means_by_type.groupBy("model", *keys, *HALF_HOUR_KEYS).agg(
        preferred.alias("own")
    )
    levels = F.stack(
        F.lit(2),
        F.lit("zone"),
        F.col("own.zone_code"),
        F.lit("system"),
        F.lit(WHOLE_SYSTEM),
    )
    totals = (
        deduplicated_df.select("*", levels.alias("level", "zone_code"))
        .groupBy("level", "zone_code", *HALF_HOUR_KEYS, "model")
        .agg(
            F.count("*").alias("n_series"),
            *(F.sum(f"own.{name}").alias(name) for name in ("da_dmd", "pred_dmd")),
        )
    )
    peak = (
        F.max("pred_dmd")
        .over(Window.partitionBy("level", "zone_code", "sett_date", "model"))
        .alias("pred_pk")
    )
    return totals.select(
        "level",
        "zone_code",
        *HALF_HOUR_KEYS,
        "n_series",
        "da_dmd",
        "model",
        "pred_dmd",
        peak,
    )


def with_slot_numbers(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``slot_no``, the 1-based dense rank of each half-hour within its series.

    Each day is first aggregated to a bitmask of its periods, so the running count is over days rather than rows.
    """
    day_keys = [*keys, "sett_date"]
    period = F.col("sett_period")
    day_mask = F.col("present")
    daily_df = df.groupBy(*day_keys).agg(
        F.bit_or(periods.bit_mask(period)).alias("present")
    )
    running_count = F.sum(F.bit_count(day_mask)).over(
        Window.partitionBy(*keys).orderBy("sett_date")
    )
    offsets = daily_df.withColumn("earlier", running_count - F.bit_count(day_mask))
    slot_no = F.col("earlier") + F.bit_count(
        day_mask.bitwiseAND(periods.bit_mask_up_to(period))
    )
    return skew_join(df, offsets, day_keys).select(
        *df.columns, slot_no.cast("int").alias("slot_no")
    )


def horizon_dates(run_date: dt.date, days: int = HORIZON_DAYS) -> list[dt.date]:
    """Return the dates in the forecast horizon, starting the day after ``run_date``."""
    return [run_date + dt.timedelta(days=lead) for lead in range(1, days + 1)]


def find_duplicate_periods(
    df: DataFrame, dates: Sequence[dt.date], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the half-hours in ``dates`` where a series has multiple rows, e.g. after peaks are republished."""
    counts = (
        df.filter(F.col("sett_date").isin(*dates))
        .groupBy(*keys, *HALF_HOUR_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.col("n_rows") > 1)


def pivot_by_date(
    forecast: DataFrame, dates: Sequence[dt.date], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Pivot ``pred_dmd`` to one row per series and period, with one column per date.

    Duplicates raise an error instead of being averaged or dropped. Exclude any series reported by
    :func:`find_duplicate_periods` first.
    """
    date = F.col("sett_date")
    date_cols = [
        F.max(F.when(date == day, F.col("pred_dmd"))).alias(f"d{day:%Y%m%d}")
        for day in dates
    ]
    error_message = F.concat(
        F.lit("several forecasts for one day of "),
        F.to_json(F.struct(*keys, "sett_period")),
    )
    unique_check = F.assert_true(
        F.count("*") == F.size(F.collect_set(date)), error_message
    )
    pivoted_df = (
        forecast.filter(date.isin(*dates))
        .groupBy(*keys, "sett_period")
        .agg(*date_cols, unique_check.alias("fault"))
    )
    return pivoted_df.filter(F.col("fault").isNull()).drop("fault")
