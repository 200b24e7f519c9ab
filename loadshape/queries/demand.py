"""Load shape queries and data quality checks for historical demand."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.columns import ZONE_HALF_HOUR_KEYS
from loadshape.functions.periods import format_period_start
from loadshape.operators import audits, metering, shape
from loadshape.queries.inputs import HISTORY_START, RUN_DATE, FeedTables
from loadshape.runtime import checkpoint
from loadshape.sources import feeds


def load_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return half-hourly demand as a share of each series' daily peak."""
    start_time = format_period_start(F.col("sett_period")).alias("start_time")
    return shape.with_load_shape(
        FeedTables(spark, tables_dir)
        .demand()
        .select("series_id", *ZONE_HALF_HOUR_KEYS, start_time, "dmd")
    )


def zone_load_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return total demand per zone, with its daily peak and load shape."""
    return shape.combined_shape(
        FeedTables(spark, tables_dir).current_demand(), ["zone_code"]
    )


def typical_day_profile(
    spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return the mean and median load shape by zone, month, day type and period."""
    return shape.typical_day_profiles(
        shape.with_load_shape(FeedTables(spark, tables_dir).demand()), run_date
    )


def demand_footer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each demand file's line count against its footer to detect truncated files."""
    return audits.check_footer_counts(FeedTables(spark, tables_dir).raw(feeds.DEMAND))


def month_backfill_plan(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = HISTORY_START,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """List each series' monthly request windows, and flag those that need a backfill because days are missing."""
    feed_tables = FeedTables(spark, tables_dir)
    return audits.build_backfill_plan(
        feed_tables.raw(feeds.DEMAND), feed_tables.demand(), start, run_date
    )


def period_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report missing, extra and conflicting periods per series and day, accounting for DST transitions."""
    return audits.check_day_completeness(FeedTables(spark, tables_dir).demand())


def clock_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the extra autumn DST periods dropped from training, and flag those that set the daily peak."""
    return audits.find_extra_periods(
        shape.with_load_shape(FeedTables(spark, tables_dir).demand())
    )


def demand_gap_fill(
    spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return every half-hour of each closed day, imputing missing values from adjacent periods or the previous week."""
    return metering.fill_gaps(FeedTables(spark, tables_dir).current_demand(), run_date)


def demand_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect isolated outliers in the latest demand, and report how much they inflate the daily peak."""
    return metering.detect_spikes(FeedTables(spark, tables_dir).current_demand())


def coincident_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each series' demand in the half-hour of its zone's monthly peak, and its share of that peak."""
    return metering.coincident_peaks(
        checkpoint(FeedTables(spark, tables_dir).current_demand())
    )
