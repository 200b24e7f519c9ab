"""Training tables: one complete row of features and label per observed half-hour.

Daily peaks are always computed before rows are filtered out, and the run date is excluded because it is incomplete.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.columns import (
    FEATURES,
    HALF_HOUR_KEYS,
    LABEL,
    SERIES_KEYS,
    ZONE_HALF_HOUR_KEYS,
)
from loadshape.functions import periods
from loadshape.functions.holidays import ENGLAND_AND_WALES, Rules
from loadshape.functions.numbers import TOLERANCE
from loadshape.operators import weather
from loadshape.operators.calendar import with_calendar_features
from loadshape.operators.joins import skew_join
from loadshape.operators.shape import (
    combined_shape,
    with_current_shape,
    with_load_shape,
    with_peak_share,
)


def _filter_labeled_closed_days(load_shapes: DataFrame, run_date: dt.date) -> DataFrame:
    return load_shapes.filter(
        F.col(LABEL).isNotNull() & (F.col("sett_date") != run_date)
    )


def _with_features(
    load_shapes: DataFrame,
    temperatures: DataFrame,
    join_keys: Sequence[str],
    rules: Rules,
) -> DataFrame:
    return with_calendar_features(
        skew_join(load_shapes, temperatures.select(*join_keys, "tmpc"), join_keys),
        rules=rules,
    )


def _training_columns(keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*keys, "zone_code", "sett_date", *FEATURES, LABEL]))


def training_rows(
    demand: DataFrame,
    zone_means: DataFrame,
    run_date: dt.date,
    keys: Sequence[str] = SERIES_KEYS,
    rules: Rules = ENGLAND_AND_WALES,
) -> DataFrame:
    """Join each demand row, including duplicates, to every reading time in its zone that rounds to its half-hour.

    ``zone_means`` comes from :func:`loadshape.operators.weather.reading_means`. Its UTC half-hours are joined to local
    periods without time zone conversion, so the weather is off by an hour during daylight saving time (DST).
    :func:`build_local_time_rows` corrects this.
    """
    load_shapes = _filter_labeled_closed_days(with_load_shape(demand, keys), run_date)
    # Peak shares don't compress, so recompute them after the join instead of shuffling them.
    return with_peak_share(
        _with_features(load_shapes, zone_means, ZONE_HALF_HOUR_KEYS, rules)
    ).select(_training_columns(keys))


def build_deduplicated_rows(
    latest_demand: DataFrame,
    half_hour_temps: DataFrame,
    run_date: dt.date,
    keys: Sequence[str] = SERIES_KEYS,
    rules: Rules = ENGLAND_AND_WALES,
) -> DataFrame:
    """Build one row per series and half-hour from the latest demand and temperatures, so duplicates add no weight."""
    load_shapes = _filter_labeled_closed_days(
        with_current_shape(latest_demand, keys), run_date
    )
    return _with_features(
        load_shapes, half_hour_temps, ZONE_HALF_HOUR_KEYS, rules
    ).select(_training_columns(keys))


def build_local_time_rows(
    latest_demand: DataFrame,
    half_hour_temps: DataFrame,
    run_date: dt.date,
    keys: Sequence[str] = SERIES_KEYS,
    rules: Rules = ENGLAND_AND_WALES,
    time_zone: str = periods.LOCAL_ZONE,
) -> DataFrame:
    """Build rows like :func:`build_deduplicated_rows`, but join weather on ``start_utc``, each local period's UTC start.

    Each day keeps its actual number of periods: 46 or 50 on DST transition days.
    """
    day = F.col("sett_date")
    period = F.col("sett_period")
    next_midnight = periods.period_start(F.date_add(day, 1), F.lit(1), time_zone)
    load_shapes = (
        _filter_labeled_closed_days(with_current_shape(latest_demand, keys), run_date)
        .withColumn("start_utc", periods.period_start(day, period, time_zone))
        .filter(F.col("start_utc") < next_midnight)
    )
    temperatures = half_hour_temps.withColumn(
        "start_utc", periods.period_start(day, period)
    )
    return _with_features(
        load_shapes, temperatures, ["zone_code", "start_utc"], rules
    ).select(*_training_columns(keys), "start_utc")


def build_system_rows(
    latest_demand: DataFrame,
    readings: DataFrame,
    stations: DataFrame,
    run_date: dt.date,
    rules: Rules = ENGLAND_AND_WALES,
) -> DataFrame:
    """Build system-wide training rows from total demand and the mean temperature across all listed stations."""
    system_stations = stations.withColumn("zone_code", F.lit("system"))
    half_hour_temps = weather.half_hour_means(
        weather.reading_means(weather.zone_sums(readings, system_stations))
    )
    training_df = _with_features(
        _filter_labeled_closed_days(combined_shape(latest_demand), run_date),
        half_hour_temps,
        HALF_HOUR_KEYS,
        rules,
    )
    return training_df.select(
        list(dict.fromkeys([*HALF_HOUR_KEYS, "n_series", "dmd", *FEATURES, LABEL]))
    )


def diff_temperatures(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compare two versions of a deduplicated training table, returning both temperatures and the ``change`` type per row."""
    join_keys = [*keys, *HALF_HOUR_KEYS]
    old, new = F.col("old"), F.col("new")
    payload = F.struct("zone_code", LABEL, "tmpc")
    joined = before.select(*join_keys, payload.alias("old")).join(
        after.select(*join_keys, payload.alias("new")), join_keys, "full"
    )
    change_type = F.when(old.isNull(), "added").when(new.isNull(), "removed")
    return joined.select(
        *join_keys,
        *(
            F.coalesce(new[name], old[name]).alias(name)
            for name in ("zone_code", LABEL)
        ),
        old["tmpc"].alias("tmpc_before"),
        new["tmpc"].alias("tmpc_after"),
        change_type.when(F.abs(new["tmpc"] - old["tmpc"]) > TOLERANCE, "changed")
        .otherwise("same")
        .alias("change"),
    )
