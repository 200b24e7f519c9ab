"""Queries for zone temperatures and gaps in weather data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadshape.operators import audits, cleaning, weather
from loadshape.queries.inputs import RUN_DATE, FeedTables
from loadshape.sources import feeds


def mean_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean temperature per zone and reading time, assigned to the nearest half-hour."""
    return FeedTables(spark, tables).reading_means()


def half_hour_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Resample the irregular readings to one temperature per zone and half-hour."""
    return FeedTables(spark, tables).half_hour_means()


def weighted_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Return each zone's half-hourly temperature, weighted by population to better reflect what consumers feel."""
    feed_tables = FeedTables(spark, tables)
    return weather.population_weighted_temperature(
        feed_tables.readings(), feed_tables.stations()
    )


def forecast_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unweighted and population-weighted daily temperature forecasts per zone and fetch date."""
    return FeedTables(spark, tables).forecast_means()


def missing_weather(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return the demand rows excluded from training for lack of a matching temperature, with the reason."""
    feed_tables = FeedTables(spark, tables)
    return audits.find_missing_weather(
        feed_tables.demand(),
        feed_tables.reading_means(),
        feed_tables.stations(),
        run_date,
    )


def weather_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of consecutive half-hours with no readings in each zone."""
    return weather.find_gaps(FeedTables(spark, tables).half_hour_means())


def readings_between(
    spark: SparkSession,
    tables: str,
    start: dt.datetime = dt.datetime(2017, 2, 13, 17, 30),
    end: dt.datetime = dt.datetime(2017, 2, 13, 22, 0),
) -> DataFrame:
    """Return all stations' readings in a UTC time range, for investigating a gap."""
    feed_tables = FeedTables(spark, tables)
    raw_df = weather.prefilter_lines_by_time(feed_tables.raw(feeds.WEATHER), start, end)
    return weather.between(
        cleaning.clean_weather(raw_df, feed_tables.stations()), start, end
    )


def nearest_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Join each current demand half-hour to its zone's nearest reading within three hours, filling short gaps."""
    feed_tables = FeedTables(spark, tables)
    return weather.with_nearest_temperature(
        feed_tables.current_demand().drop("date_publ", "dmd"),
        feed_tables.reading_means(),
    )
