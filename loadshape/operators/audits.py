"""Data quality reports on the demand history."""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.columns import SERIES_HALF_HOUR_KEYS, ZONE_HALF_HOUR_KEYS
from loadshape.functions import periods
from loadshape.operators.calendar import month_windows
from loadshape.operators.cleaning import FOOTER, HEADER, is_in_null_safe
from loadshape.operators.joins import skew_join


def _count_where(condition: Column) -> Column:
    return F.count_if(condition).cast("int")


def count_outcomes(outcomes: Mapping[str, DataFrame], by: str = "outcome") -> DataFrame:
    """Count rows per feed and ``by`` column. ``outcomes`` maps each feed name to its cleaning results."""
    tagged_dfs = [
        df.select(F.lit(feed).alias("feed"), by) for feed, df in outcomes.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("feed", by)
        .agg(F.count("*").alias("n_rows"))
    )


def check_footer_counts(raw_demand: DataFrame) -> DataFrame:
    """Reconcile each raw file's data row count with its footer, which stores the expected count in the date field."""
    is_footer = is_in_null_safe("record_type", FOOTER)
    footer_count = F.when(
        is_footer & F.col("sett_date").rlike(r"\A *+[0-9]{1,18} *+\z"),
        F.trim("sett_date"),
    )
    file_counts = raw_demand.groupBy("file_id", "series_id").agg(
        F.count_if(~is_in_null_safe("record_type", HEADER, FOOTER)).alias("n_data"),
        F.count_if(is_footer).alias("n_footers"),
        F.max(footer_count.try_cast("bigint")).alias("n_stated"),
    )
    status = (
        F.when(F.col("n_footers") == 0, "no_footer")
        .when(F.col("n_footers") > 1, "many_footers")
        .when(F.col("n_stated").isNull(), "unreadable")
        .when(F.col("n_stated") != F.col("n_data"), "mismatch")
        .otherwise("ok")
    )
    return file_counts.withColumn("status", status)


def build_backfill_plan(
    series: DataFrame, demand: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return one row per ``series_id`` and month from ``start`` to ``end``, flagged if any day has no demand data."""
    sett_date = F.col("sett_date")
    monthly_coverage = (
        demand.filter(F.col("dmd").isNotNull() & sett_date.between(start, end))
        .groupBy("series_id", F.trunc(sett_date, "month").alias("from_date"))
        .agg(
            F.bit_count(F.bit_or(periods.bit_mask(F.dayofmonth(sett_date)))).alias(
                "days_present"
            )
        )
    )
    expected_months = (
        series.select("series_id")
        .distinct()
        .select("series_id", F.inline(month_windows(start, end)))
    )
    plan = expected_months.join(
        monthly_coverage, ["series_id", "from_date"], "left"
    ).fillna({"days_present": 0})
    return plan.withColumn("refetch", F.col("days_present") < F.col("days_due"))


def check_day_completeness(demand: DataFrame) -> DataFrame:
    """Count missing, surplus and conflicting periods per series and day, accounting for DST transitions."""
    period_stats = demand.groupBy(*SERIES_HALF_HOUR_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.min("dmd").alias("lowest"),
        F.max("dmd").alias("highest"),
    )
    n_expected = F.col("n_expected")
    is_expected = F.col("sett_period") <= n_expected
    daily_stats = (
        period_stats.withColumn(
            "n_expected", periods.periods_in_day(F.col("sett_date"))
        )
        .groupBy("series_id", "sett_date", "n_expected")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").cast("int").alias("n_periods"),
            (
                n_expected - _count_where(is_expected & F.col("highest").isNotNull())
            ).alias("n_missing"),
            _count_where(~is_expected).alias("n_surplus"),
            _count_where(F.col("lowest") != F.col("highest")).alias("n_conflicts"),
        )
    )
    return daily_stats.withColumn(
        "complete", (F.col("n_missing") == 0) & (F.col("n_surplus") == 0)
    )


def find_extra_periods(demand_shapes: DataFrame) -> DataFrame:
    """Return rows in periods 49 and 50, which have no clock time and so are not trained on, but can set the peak."""
    return demand_shapes.filter(F.col("sett_period") > periods.PERIODS_PER_DAY).select(
        *SERIES_HALF_HOUR_KEYS,
        "dmd",
        "dmd_pk",
        (F.col("dmd").isNotNull() & (F.col("dmd") == F.col("dmd_pk"))).alias(
            "sets_peak"
        ),
        (periods.periods_in_day(F.col("sett_date")) > periods.PERIODS_PER_DAY).alias(
            "on_long_day"
        ),
    )


def find_missing_weather(
    demand: DataFrame, temperatures: DataFrame, stations: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return demand rows from completed days that lack a temperature for their zone and period, with a ``reason``."""
    station_zones = stations.select(
        "zone_code", F.lit(True).alias("has_station")
    ).distinct()
    reason = (
        F.when(F.col("sett_period") > periods.PERIODS_PER_DAY, "no_clock_time")
        .when(F.col("has_station").isNull(), "no_station")
        .otherwise("no_reading")
    )
    history_df = demand.filter(F.col("sett_date") != run_date)
    # A period bitmask reduces each zone-day to one small row, so a shuffle hash join can avoid sorting the demand.
    join_keys = ["zone_code", "sett_date"]
    period_mask = periods.bit_mask(F.col("sett_period"))
    coverage_df = temperatures.groupBy(join_keys).agg(
        F.bit_or(period_mask).alias("covered")
    )
    joined_df = skew_join(
        history_df, coverage_df.hint("shuffle_hash"), join_keys, "left"
    )
    unmatched_df = joined_df.filter(
        F.coalesce(F.col("covered").bitwiseAND(period_mask), F.lit(0)) == 0
    )
    flagged_df = skew_join(unmatched_df, station_zones, ["zone_code"], "left")
    return flagged_df.select(
        "series_id", *ZONE_HALF_HOUR_KEYS, "dmd", reason.alias("reason")
    )
