"""Zone temperatures from station readings and city forecasts.

Readings are pre-aggregated per station before the join to zones, so raw rows never fan out when a station has duplicate
readings or belongs to many zones.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.columns import HALF_HOUR_KEYS, ZONE_HALF_HOUR_KEYS
from loadshape.functions import periods
from loadshape.functions.numbers import snap_to_zero, reproducible_sum
from loadshape.operators.joins import skew_join

NEAREST_READING_TOLERANCE = dt.timedelta(hours=3)


def _population_weights(locations: DataFrame, location_col: str) -> DataFrame:
    """Return one weight per location and zone: its maximum population, or 0 if none is positive."""
    return locations.groupBy(location_col, "zone_code").agg(
        F.greatest(F.max("population"), F.lit(0)).alias("weight")
    )


def _weighted_mean(total: Column, weight: Column | str) -> Column:
    return snap_to_zero(F.try_divide(reproducible_sum(total), F.sum(weight)))


def station_sums(readings: DataFrame) -> DataFrame:
    """Count and sum readings by station and reading time, and add the nearest half-hour."""
    return merge_station_sums(
        readings.withColumns({"n_readings": F.lit(1), "total": F.col("tmpc")})
    )


def merge_station_sums(sums: DataFrame) -> DataFrame:
    """Merge :func:`station_sums` output from multiple batches."""
    # The date is derived from the timestamp. Grouping by it avoids a shuffle if the input is already partitioned by day.
    date_cols = ["sett_date"] if "sett_date" in sums.columns else []
    merged = sums.groupBy("station", "valid_at", *date_cols).agg(
        F.sum("n_readings").alias("n_readings"),
        reproducible_sum(F.col("total")).alias("total"),
    )
    return merged.drop(*date_cols).withColumns(
        periods.nearest_half_hour(F.col("valid_at"))
    )


def join_station_zones(sums: DataFrame, stations: DataFrame) -> DataFrame:
    """Join :func:`station_sums` output to every zone that the station belongs to."""
    joined = skew_join(
        sums, stations.select("station", "zone_code").distinct(), ["station"]
    )
    return joined.select(
        "zone_code", "valid_at", *HALF_HOUR_KEYS, "n_readings", "total"
    )


def zone_sums(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return partial counts and sums of readings by zone and reading time."""
    return join_station_zones(station_sums(readings), stations)


def reading_means(sums: DataFrame, partitioned_by_half_hour: bool = False) -> DataFrame:
    """Return the mean temperature per zone and reading time, with its nearest half-hour, from :func:`zone_sums` output.

    The half-hour is derived from the timestamp, so it is recomputed instead of shuffled. Set
    ``partitioned_by_half_hour`` if the input is already partitioned that way, to avoid the shuffle entirely.
    """
    means = sums.groupBy(
        "zone_code", "valid_at", *HALF_HOUR_KEYS if partitioned_by_half_hour else ()
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        _weighted_mean(F.col("total"), "n_readings").alias("tmpc"),
    )
    if not partitioned_by_half_hour:
        means = means.withColumns(periods.nearest_half_hour(F.col("valid_at")))
    return means.select("zone_code", "valid_at", *HALF_HOUR_KEYS, "n_readings", "tmpc")


def half_hour_means(zone_means: DataFrame) -> DataFrame:
    """Average :func:`reading_means` output per zone and half-hour, weighting all reading times equally."""
    return zone_means.groupBy(*ZONE_HALF_HOUR_KEYS).agg(
        F.count("*").alias("n_times"),
        F.sum("n_readings").alias("n_readings"),
        _weighted_mean(F.col("tmpc"), F.lit(1)).alias("tmpc"),
    )


def population_weighted_temperature(
    readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the mean temperature per zone and half-hour, weighting each station by the population it represents."""
    by_station = (
        readings.withColumns(periods.nearest_half_hour(F.col("valid_at")))
        .groupBy("station", *HALF_HOUR_KEYS)
        .agg(F.avg("tmpc").alias("tmpc"))
    )
    return (
        skew_join(by_station, _population_weights(stations, "station"), ["station"])
        .groupBy(*ZONE_HALF_HOUR_KEYS)
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("weight").alias("population"),
            _weighted_mean(F.col("tmpc") * F.col("weight"), "weight").alias("tmpc"),
        )
    )


def forecast_means(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Average forecasts per zone, fetch date and day, unweighted (``tmpc``) and population-weighted (``tmpc_weighted``)."""
    by_city = forecasts.groupBy(
        "city", "fetched_on", F.col("fct_date").alias("sett_date")
    ).agg(
        F.count("mean_temp").alias("n_values"),
        reproducible_sum(F.col("mean_temp")).alias("total"),
    )
    weight = F.col("weight")
    return (
        skew_join(by_city, _population_weights(cities, "city"), ["city"])
        .groupBy("zone_code", "fetched_on", "sett_date")
        .agg(
            F.sum("n_values").alias("n_values"),
            _weighted_mean(F.col("total"), "n_values").alias("tmpc"),
            _weighted_mean(F.col("total") * weight, F.col("n_values") * weight).alias(
                "tmpc_weighted"
            ),
        )
    )


def _format_utc(timestamp: dt.datetime) -> str:
    return (
        timestamp.astimezone(dt.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    ).isoformat(" ")


def between(readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Return readings from ``start`` to ``end``, inclusive. Naive datetimes are treated as UTC."""
    lower, upper = (
        F.lit(_format_utc(timestamp)).cast("timestamp_ntz")
        for timestamp in (start, end)
    )
    return readings.filter(F.col("valid_at").between(lower, upper))


def prefilter_lines_by_time(
    raw: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Keep raw lines that could match :func:`between`, using a predicate that is pushed down to the scan.

    Timestamp strings sort chronologically unless they have a leading space, so those lines are always kept.
    """
    raw_timestamp = F.col("valid_at")
    prefix_length = len("yyyy-MM-dd HH:mm")
    lower, upper = (
        _format_utc(timestamp)[:prefix_length] for timestamp in (start, end)
    )
    return raw.filter(
        raw_timestamp.between(lower, f"{upper}:60") | raw_timestamp.startswith(" ")
    )


def find_gaps(half_hour_temps: DataFrame) -> DataFrame:
    """Find each zone's ranges of consecutive missing half-hours in :func:`half_hour_means` output.

    Adjacent rows are first compared within each month. Only the first and last row of each month enter the zone-wide
    window, so no task sorts a zone's full history.
    """
    point = F.struct(
        periods.slot_index(F.col("sett_date"), F.col("sett_period")).alias("slot"),
        "tmpc",
    )
    points = half_hour_temps.select(
        "zone_code", F.trunc("sett_date", "month").alias("month"), point.alias("after")
    )
    month_window = Window.partitionBy("zone_code", "month").orderBy("after.slot")
    lagged = points.withColumns(
        {
            "before": F.lag("after").over(month_window),
            "ends_month": F.lead("after.slot").over(month_window).isNull(),
        }
    )
    is_first_in_month = F.col("before").isNull()
    cross_month_pairs = (
        lagged.filter(is_first_in_month | F.col("ends_month"))
        .withColumn(
            "earlier",
            F.lag("after").over(Window.partitionBy("zone_code").orderBy("after.slot")),
        )
        .filter(is_first_in_month)
        .select("zone_code", F.col("earlier").alias("before"), "after")
    )
    first_slot = F.col("before.slot") + 1
    last_slot = F.col("after.slot") - 1
    return (
        lagged.select("zone_code", "before", "after")
        .unionByName(cross_month_pairs)
        .filter(first_slot <= last_slot)
        .select(
            "zone_code",
            periods.slot_start(first_slot).alias("gap_start"),
            periods.slot_start(last_slot).alias("gap_end"),
            (last_slot - first_slot + 1).alias("n_slots"),
            F.col("before.tmpc").alias("tmpc_before"),
            F.col("after.tmpc").alias("tmpc_after"),
        )
    )


def nearest_readings(
    zone_means: DataFrame, tolerance: dt.timedelta = NEAREST_READING_TOLERANCE
) -> DataFrame:
    """Return each zone's :func:`reading_means` row nearest to the start of each half-hour, within ``tolerance``.

    A reading is the nearest match between the midpoints to its previous and next readings; ties go to the earlier one.
    Exploding it to just those half-hours turns the search into an equi-join. The window is partitioned by zone and day,
    and readings within ``tolerance`` of midnight are included in both days.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    reading_time = F.col("at")
    midnight = F.col("day") * periods.DAY_SECONDS
    candidate_days = F.sequence(
        *(
            F.floor((reading_time + offset) / periods.DAY_SECONDS)
            for offset in (-tolerance_seconds, tolerance_seconds)
        )
    )
    by_day = (
        zone_means.select(
            "zone_code",
            "valid_at",
            "tmpc",
            periods.epoch_second(F.col("valid_at")).alias("at"),
        )
        .withColumn("day", F.explode(candidate_days))
        .withColumn("at", reading_time - midnight)
    )
    day_window = Window.partitionBy("zone_code", "day").orderBy("at")

    def get_midpoint_slot(adjacent_time: Column) -> Column:
        return F.floor(
            (reading_time + adjacent_time.over(day_window))
            / (2 * periods.PERIOD_SECONDS)
        )

    first_slot = F.greatest(
        F.lit(0),
        F.ceil((reading_time - tolerance_seconds) / periods.PERIOD_SECONDS),
        get_midpoint_slot(F.lag(reading_time)) + 1,
    )
    last_slot = F.least(
        F.lit(periods.PERIODS_PER_DAY - 1),
        F.floor((reading_time + tolerance_seconds) / periods.PERIOD_SECONDS),
        get_midpoint_slot(F.lead(reading_time)),
    )
    return (
        by_day.withColumns({"first": first_slot, "last": last_slot})
        .filter(F.col("first") <= F.col("last"))
        .withColumn("slot", F.explode(F.sequence("first", "last")))
        .select(
            "zone_code",
            F.date_from_unix_date(F.col("day").cast("int")).alias("sett_date"),
            (F.col("slot") + 1).cast("int").alias("sett_period"),
            "valid_at",
            (reading_time - F.col("slot") * periods.PERIOD_SECONDS)
            .cast("int")
            .alias("offset_seconds"),
            "tmpc",
        )
    )


def with_nearest_temperature(
    demand: DataFrame,
    zone_means: DataFrame,
    tolerance: dt.timedelta = NEAREST_READING_TOLERANCE,
) -> DataFrame:
    """Left-join demand rows for periods 1 to 48 to their zone's nearest reading within ``tolerance``."""
    standard_periods = demand.filter(F.col("sett_period") <= periods.PERIODS_PER_DAY)
    joined = skew_join(
        standard_periods,
        nearest_readings(zone_means, tolerance),
        ZONE_HALF_HOUR_KEYS,
        "left",
    )
    return joined.select(*demand.columns, "valid_at", "offset_seconds", "tmpc")
