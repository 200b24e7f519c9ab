"""Load shapes: demand normalized by its daily peak, so that series of different sizes can share one model."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.columns import HALF_HOUR_KEYS, LABEL, SERIES_KEYS
from loadshape.functions import periods
from loadshape.functions.holidays import ENGLAND_AND_WALES, Rules
from loadshape.operators.calendar import with_calendar_features
from loadshape.operators.joins import skew_join
from loadshape.operators.quantiles import exact_quantiles
from loadshape.runtime import checkpoint


def with_load_shape(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    value_col: str = "dmd",
    share_col: str = LABEL,
) -> DataFrame:
    """Add ``dmd_pk``, the maximum ``value_col`` per series and day, and ``share_col``, the row's share of that peak.

    The share is null for a zero peak. Duplicates make the row count per day unbounded, so the peak is aggregated and
    joined back: adaptive query execution can split a skewed join but not a skewed window. ``keys`` identify a series
    and must not be null; pass an empty sequence for a single series.
    """
    day_keys = [*keys, "sett_date"]
    peaks = df.groupBy(*day_keys).agg(F.max(value_col).alias("dmd_pk"))
    joined = skew_join(df, peaks, day_keys, "left")
    return joined.select(
        *df.columns, "dmd_pk", F.try_divide(value_col, "dmd_pk").alias(share_col)
    )


def with_current_shape(
    latest_demand: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the daily peak and load shape like :func:`with_load_shape`, but in a single pass.

    Expects one row per series and half-hour, which limits each window partition to 50 rows.
    """
    peak = F.max("dmd").over(Window.partitionBy(*keys, "sett_date"))
    return with_peak_share(latest_demand.withColumn("dmd_pk", peak))


def with_peak_share(df: DataFrame) -> DataFrame:
    """Compute the load shape from the existing ``dmd`` and ``dmd_pk`` columns."""
    return df.withColumn(LABEL, F.try_divide("dmd", "dmd_pk"))


def day_ahead_shape(
    day_ahead: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the daily peak and load shape (``da_dmd_coeff``) for each fetch of the day-ahead forecast."""
    return with_load_shape(day_ahead, [*keys, "fetched_on"], "da_dmd", "da_dmd_coeff")


def combined_shape(latest_demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum demand across series, optionally grouped by the ``by`` columns, and return the load shape of the total.

    Uses the peak of the total, which is below the sum of the individual peaks unless all series peak together.
    """
    totals = (
        latest_demand.dropna(subset=[*by, "dmd"])
        .groupBy(*by, *HALF_HOUR_KEYS)
        .agg(F.count("*").alias("n_series"), F.sum("dmd").alias("dmd"))
    )
    return with_current_shape(totals, by)


def summarize_days(demand: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the peak (``top``) and a bitmask of periods with non-null demand (``seen``) per series and day."""
    has_demand = F.col("dmd").isNotNull()
    period = F.col("sett_period")
    return demand.groupBy(*keys, "sett_date").agg(
        F.max(F.when(has_demand, F.struct("dmd", (-period).alias("earliness")))).alias(
            "top"
        ),
        F.bit_or(F.when(has_demand, periods.bit_mask(period)).otherwise(0)).alias(
            "seen"
        ),
    )


def merge_day_summaries(
    summaries: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Merge :func:`summarize_days` output from multiple batches into one row per series and day."""
    return summaries.groupBy(*keys, "sett_date").agg(
        F.max("top").alias("top"), F.bit_or("seen").alias("seen")
    )


def running_peaks(summaries: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return each day's running peak, earliest peak period and completeness flag from :func:`summarize_days` output."""
    expected_mask = periods.bit_mask_up_to(periods.periods_in_day(F.col("sett_date")))
    return summaries.select(
        *keys,
        "sett_date",
        F.col("top.dmd").alias("dmd_pk"),
        (-F.col("top.earliness")).alias("peak_period"),
        F.bit_count("seen").alias("n_periods"),
        (F.col("seen").bitwiseAND(expected_mask) == expected_mask).alias("day_closed"),
    )


def typical_day_profiles(
    load_shapes: DataFrame, run_date: dt.date, rules: Rules = ENGLAND_AND_WALES
) -> DataFrame:
    """Return the mean and median load shape by zone, month, day type and period, as a baseline for models."""
    valid_shapes = load_shapes.dropna(subset=["zone_code", LABEL]).filter(
        (F.col("sett_period") <= periods.PERIODS_PER_DAY)
        & (F.col("sett_date") != run_date)
    )
    day_type = (
        F.when(F.col("id_hol") != 0, "holiday")
        .when(F.col("dow") >= 5, "weekend")
        .otherwise("workday")
    )
    by = ["zone_code", "moy", "day_type", "sett_period"]
    classified = checkpoint(
        with_calendar_features(valid_shapes, rules=rules)
        .withColumn("day_type", day_type)
        .select(*by, LABEL)
    )
    return exact_quantiles(
        classified, by, LABEL, {"median_coeff": 0.5}
    ).withColumnRenamed("mean", "mean_coeff")
