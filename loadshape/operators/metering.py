"""Validate and estimate metered demand, and attribute a zone's peak to its series.

All operators take current demand, with one row per series and half-hour. A series therefore has at most 50 rows per
day, so windows partitioned by series and day are safe regardless of skew in the raw feed.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.columns import HALF_HOUR_KEYS, SERIES_KEYS, ZONE_HALF_HOUR_KEYS
from loadshape.functions import periods
from loadshape.operators.joins import skew_join
from loadshape.runtime import checkpoint

# Values of origin: the source of a half-hour's demand value.
METERED = "metered"
INTERPOLATED = "interpolated"
WEEK_BEFORE = "week_before"
UNKNOWN = "unknown"


def fill_gaps(
    demand: DataFrame,
    run_date: dt.date,
    max_gap: int = 4,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return every period of each series' days before ``run_date``, with gap-filled ``dmd`` and its ``origin``.

    Gaps of up to ``max_gap`` periods within a day are linearly interpolated. Other gaps use the previous week's metered
    values, unless either day has a DST transition. Any remaining gaps stay null. Days with no rows are not generated,
    and periods beyond the end of a day are dropped.
    """
    day_keys = [*keys, "sett_date"]
    period = F.col("sett_period")
    n_periods = periods.periods_in_day(F.col("sett_date"))
    entry = F.when(F.col("dmd").isNotNull(), F.struct("sett_period", "dmd"))
    history_df = demand.filter(F.col("sett_date") < run_date)
    daily_df = checkpoint(
        history_df.groupBy(day_keys).agg(
            F.map_from_entries(F.collect_list(entry)).alias("figures")
        )
    )
    is_regular_day = n_periods == periods.PERIODS_PER_DAY
    prev_week_df = (
        daily_df.filter(is_regular_day)
        .select(*keys, F.date_add("sett_date", 7), "figures")
        .toDF(*day_keys, "earlier")
    )
    slots = daily_df.join(prev_week_df, day_keys, "left").withColumn(
        "sett_period", F.explode(F.sequence(F.lit(1), n_periods))
    )
    demand_at = partial(F.try_element_at, "figures")

    def find_nearest(direction: int) -> Column:
        """Find the nearest metered period on one side of a gap, using map lookups to avoid a sort."""
        candidates = [
            period + direction * step
            for step in range(1, min(max(max_gap, 1), periods.MAX_PERIOD) + 1)
        ]
        return F.when(
            F.col("dmd").isNull(),
            F.coalesce(*(F.when(demand_at(p).isNotNull(), p) for p in candidates)),
        )

    slots = slots.withColumn("dmd", demand_at(period)).withColumns(
        {"before": find_nearest(-1), "after": find_nearest(1)}
    )
    before, after = F.col("before"), F.col("after")
    interpolated = demand_at(before) + (
        demand_at(after) - demand_at(before)
    ) * F.try_divide(period - before, after - before)
    sources = {
        METERED: F.col("dmd"),
        INTERPOLATED: F.when(after - before - 1 <= max_gap, interpolated),
        WEEK_BEFORE: F.when(is_regular_day, F.try_element_at("earlier", period)),
    }
    origin = F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in sources.items()),
        F.lit(UNKNOWN)
    )
    return slots.select(
        *day_keys,
        period,
        F.coalesce(*sources.values()).alias("dmd"),
        origin.alias("origin")
    )


def detect_spikes(
    demand: DataFrame,
    factor: float = 2.0,
    min_readings: int = 12,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return readings above ``factor`` times their baseline ``usual_dmd``, and the daily peak with and without them.

    A single spike flattens the whole day's shape. ``usual_dmd`` is the maximum of the previous reading, the next
    reading and the day's upper quartile, all on absolute values, so a sustained step change is not a spike. Days with
    fewer than ``min_readings`` readings are skipped, as are readings with a zero baseline.
    """
    day_window = Window.partitionBy(*keys, "sett_date")
    abs_dmd = F.abs("dmd")
    neighbours = [
        shift(abs_dmd).over(day_window.orderBy("sett_period"))
        for shift in (F.lag, F.lead)
    ]
    baseline = F.when(
        F.count("*").over(day_window) >= min_readings,
        F.greatest(*neighbours, F.percentile(abs_dmd, 0.75).over(day_window)),
    )
    baseline_df = demand.dropna(subset=["dmd"]).select(
        *keys, *HALF_HOUR_KEYS, "dmd", baseline.alias("usual_dmd")
    )
    is_spike = (
        (F.col("usual_dmd") > 0) & (F.col("dmd") > factor * F.col("usual_dmd"))
    ).eqNullSafe(True)
    peaks = {
        "dmd_pk": F.max("dmd").over(day_window),
        "clean_pk": F.max(F.when(~is_spike, F.col("dmd"))).over(day_window),
    }
    return baseline_df.withColumns(peaks).filter(is_spike)


def coincident_peaks(demand: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute each series' demand at its zone's monthly peak (``peak_dmd``) and its own monthly peak (``own_pk``).

    The zone's peak determines network capacity, so ``peak_share`` is the usual basis for cost allocation. Totals are
    rounded to six decimal places, and ties go to the earliest half-hour. A series with no reading at the peak gets
    nulls, and rows without a zone are dropped. ``demand`` is read twice, so pass a stored or checkpointed table.
    """
    zone_month_keys = ["zone_code", "month"]
    metered_df = demand.dropna(subset=["zone_code", "dmd"]).withColumn(
        "month", F.trunc("sett_date", "month")
    )
    zone_totals = metered_df.groupBy("month", *ZONE_HALF_HOUR_KEYS).agg(
        F.round(F.sum("dmd"), 6).alias("zone_pk")
    )
    peak_expr = F.min(
        F.struct((-F.col("zone_pk")).alias("rank"), *HALF_HOUR_KEYS, "zone_pk")
    )
    zone_peaks = zone_totals.groupBy(zone_month_keys).agg(peak_expr.alias("peak"))
    is_peak = (F.col("sett_date") == F.col("peak.sett_date")) & (
        F.col("sett_period") == F.col("peak.sett_period")
    )
    return (
        skew_join(metered_df, zone_peaks, zone_month_keys)
        .groupBy(*zone_month_keys, *keys, "peak")
        .agg(
            F.max(F.when(is_peak, F.col("dmd"))).alias("peak_dmd"),
            F.max("dmd").alias("own_pk"),
        )
        .select(
            *zone_month_keys,
            *keys,
            "peak.sett_date",
            "peak.sett_period",
            "peak.zone_pk",
            "peak_dmd",
            "own_pk"
        )
        .withColumn("peak_share", F.try_divide("peak_dmd", "zone_pk"))
    )
