"""Test relational operators on small synthetic datasets against hand-calculated or brute-force results."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadshape.functions.holidays import HolidayRule, fixed_day
from loadshape.models.linear import LinearModel
from loadshape.operators import (
    audits,
    forecast,
    profiling,
    revisions,
    shape,
    training,
    weather,
)
from loadshape.operators.joins import skew_join
from loadshape.runtime import create_small_df
from loadshape.sources import feeds
from tests.support import day, timestamp, values

DEMAND_SCHEMA = feeds.SETTLED_SCHEMA
READINGS_SCHEMA = "station string, valid_at timestamp_ntz, tmpc double"
STATIONS_SCHEMA = "station string, zone_code string, population bigint"
NEW_YEAR = day("2018-01-01")
LONG_DAY = day("2018-10-28")
RUN_DATE = day("2018-12-20")


def compute_reading_means(
    spark, readings, stations=(("A", "Z", 1), ("B", "Z", 3), ("B", "Z", None))
):
    sums = weather.zone_sums(
        create_small_df(spark, readings, READINGS_SCHEMA),
        create_small_df(spark, stations, STATIONS_SCHEMA),
    )
    return weather.reading_means(sums)


def test_load_shape_handles_positive_zero_negative_and_null_peaks(spark):
    by_series = {1: [20.0, 25.0, None], 2: [0.0, -3.0], 3: [-2.0, -4.0], 4: [None]}
    rows = [
        (s, LONG_DAY, 48 + n, "Z", None, dmd)
        for s in by_series
        for n, dmd in enumerate(by_series[s])
    ]
    demand = create_small_df(spark, rows, DEMAND_SCHEMA)
    expected = [
        *[(1, 48, 25.0, 0.8), (1, 49, 25.0, 1.0), (1, 50, 25.0, None)],
        *[
            (2, 48, 0.0, None),
            (2, 49, 0.0, None),
            (3, 48, -2.0, 1.0),
            (3, 49, -2.0, 2.0),
            (4, 48, None, None),
        ],
    ]
    for result in (shape.with_load_shape(demand), shape.with_current_shape(demand)):
        assert (
            values(result, "series_id", "sett_period", "dmd_pk", "dmd_coeff")
            == expected
        )
    assert set(values(shape.with_load_shape(demand, keys=()), "dmd_pk")) == {(25.0,)}


def test_current_demand_keeps_latest_revision_even_if_null(spark):
    early = timestamp("2018-01-01 01:00")
    late = timestamp("2018-02-01 01:00")
    versions = {
        1: [("Z", late, None), ("Z", early, 9.0)],
        2: [("Z", None, 9.0), ("Z", early, 1.0)],
        3: [("Z", early, 1.0), (None, early, 2.0), ("Z", early, None)],
        4: [("Z", early, 1.0), ("a", early, 1.0), (None, early, 1.0)],
    }
    demand = create_small_df(
        spark,
        [(1, NEW_YEAR, p, *row) for p in versions for row in versions[p]],
        DEMAND_SCHEMA,
    )
    assert values(
        revisions.current_demand(demand), "sett_period", "zone_code", "dmd"
    ) == [
        (1, "Z", None),
        (2, "Z", 1.0),
        (3, None, 2.0),
        (4, "a", 1.0),
    ]


def test_training_rows_repeat_per_reading_time_unless_deduplicated(spark):
    records = [
        (NEW_YEAR, 1, 24.0),
        (NEW_YEAR, 2, 27.0),
        (NEW_YEAR, 3, 30.0),
        (RUN_DATE, 1, 5.0),
    ]
    demand = create_small_df(
        spark, [(1, d, p, "Z", None, dmd) for d, p, dmd in records], DEMAND_SCHEMA
    )
    means = compute_reading_means(
        spark,
        [
            ("A", timestamp("2017-12-31 23:50"), 4.0),
            ("A", timestamp("2018-01-01 00:20"), 5.0),
            ("B", timestamp("2018-01-01 00:20"), 7.0),
            ("B", timestamp("2018-01-01 00:35"), 9.0),
            ("unlisted", timestamp("2018-01-01 01:00"), 9.0),
            ("A", timestamp("2018-12-20 00:00"), 1.0),
        ],
    )
    first = (1, "Z", NEW_YEAR, 1, 3, 0, 1, 1, 30.0, 4.0, 0.8)
    second = [
        (1, "Z", NEW_YEAR, 2, 3, 0, 1, 1, 30.0, tmpc, 0.9) for tmpc in (6.0, 9.0, 7.5)
    ]
    assert values(training.training_rows(demand, means, RUN_DATE)) == [
        first,
        *second[:2],
    ]
    assert values(
        training.build_deduplicated_rows(
            demand, weather.half_hour_means(means), RUN_DATE
        )
    ) == [first, second[2]]
    custom_rules = [HolidayRule("Year start", fixed_day(1, 1))]
    assert set(
        values(
            training.training_rows(demand, means, RUN_DATE, rules=custom_rules),
            "id_hol",
        )
    ) == {(1,)}


def test_local_time_period_counts_follow_dst_transitions(spark):
    days = [day("2018-03-25"), day("2018-07-01"), LONG_DAY]
    demand = create_small_df(
        spark,
        [(1, d, p, "Z", None, float(p)) for d in days for p in range(1, 51)],
        DEMAND_SCHEMA,
    )
    times = [
        timestamp(str(d)) + dt.timedelta(minutes=30 * n)
        for d in days
        for n in range(-4, 54)
    ]
    half_hours = weather.half_hour_means(
        compute_reading_means(spark, [("A", time, float(time.hour)) for time in times])
    )
    df = training.build_local_time_rows(demand, half_hours, RUN_DATE)
    summary = df.groupBy("sett_date").agg(
        F.count("*"),
        F.min("start_utc"),
        F.min_by("tmpc", "sett_period"),
        F.max("dmd_pk"),
    )
    assert sorted(map(tuple, summary.collect())) == [
        (days[0], 46, timestamp("2018-03-25 00:00"), 0.0, 50.0),
        (days[1], 48, timestamp("2018-06-30 23:00"), 23.0, 50.0),
        (days[2], 50, timestamp("2018-10-27 23:00"), 23.0, 50.0),
    ]


@pytest.mark.parametrize("reach", [dt.timedelta(hours=3), dt.timedelta(hours=30)])
def test_nearest_reading_matches_brute_force_search(spark, reach):
    rng = random.Random(1)
    start = timestamp("1969-12-27 00:00")
    times = {
        start
        + dt.timedelta(minutes=15 * rng.randrange(960), seconds=rng.choice([0, 0, 1]))
        for _ in range(60)
    }
    means = compute_reading_means(spark, [("A", time, 1.0) for time in times])
    slots = [
        (start.date() + dt.timedelta(d), p) for d in range(-3, 13) for p in range(1, 49)
    ]
    demand = create_small_df(
        spark, [(1, d, p, "Z", None, 1.0) for d, p in slots], DEMAND_SCHEMA
    )
    expected = []
    for date, period in slots:
        ts = timestamp(str(date)) + dt.timedelta(minutes=30 * (period - 1))
        distance, best = min((abs(time - ts), time) for time in times)
        expected.append(
            (
                date,
                period,
                *(
                    (best, (best - ts).total_seconds())
                    if distance <= reach
                    else (None, None)
                ),
            )
        )
    result = weather.with_nearest_temperature(demand, means, reach)
    assert (
        values(result, "sett_date", "sett_period", "valid_at", "offset_seconds")
        == expected
    )


def test_finds_gaps_across_day_and_month_boundaries(spark):
    times = [
        "2018-01-30 23:00",
        "2018-01-31 00:30",
        "2018-01-31 23:30",
        "2018-02-01 00:00",
        "2018-04-01 00:00",
    ]
    means = compute_reading_means(
        spark, [("A", timestamp(time), float(n)) for n, time in enumerate(times)]
    )
    assert values(weather.find_gaps(weather.half_hour_means(means))) == [
        (
            "Z",
            timestamp("2018-01-30 23:30"),
            timestamp("2018-01-31 00:00"),
            2,
            0.0,
            1.0,
        ),
        (
            "Z",
            timestamp("2018-01-31 01:00"),
            timestamp("2018-01-31 23:00"),
            45,
            1.0,
            2.0,
        ),
        (
            "Z",
            timestamp("2018-02-01 00:30"),
            timestamp("2018-03-31 23:30"),
            59 * 48 - 1,
            3.0,
            4.0,
        ),
    ]


def test_population_weights_ignore_duplicates_and_require_positive_total(spark):
    ts = timestamp("2018-01-01 00:00")
    readings = create_small_df(
        spark, [("A", ts, 2.0), ("A", ts, 2.0), ("B", ts, 6.0)], READINGS_SCHEMA
    )
    stations = [
        ("A", "Z", 1),
        ("B", "Z", 3),
        ("B", "Z", 2),
        ("A", "Y", None),
        ("B", "Y", -5),
    ]
    weighted = weather.population_weighted_temperature(
        readings, create_small_df(spark, stations, STATIONS_SCHEMA)
    )
    assert values(weighted, "zone_code", "n_stations", "population", "tmpc") == [
        ("Y", 2, 0, None),
        ("Z", 2, 4, 5.0),
    ]


def test_time_range_filter_is_inclusive_and_timezone_aware(spark):
    times = [
        timestamp(f"2018-01-01 {time}")
        for time in ("09:59:59", "10:00", "11:00", "11:00:01")
    ]
    readings = create_small_df(
        spark, [("A", time, 0.0) for time in times], READINGS_SCHEMA
    )
    result = weather.between(readings, times[1], timestamp("2018-01-01 13:00+02:00"))
    assert values(result, "valid_at") == [(times[1],), (times[2],)]


def test_prefilter_keeps_all_lines_in_time_range(spark):
    in_range = [
        "2018-01-01 10:00",
        "2018-01-01 11:00 ",
        "2018-01-01 11:00:59 ",
        "  2018-01-01 10:30",
    ]
    lines = create_small_df(
        spark,
        zip([*in_range, "2018-01-01 09:59:59", "2018-01-01 11:01", None]),
        "valid_at string",
    )
    result = weather.prefilter_lines_by_time(
        lines, timestamp("2018-01-01 10:00"), timestamp("2018-01-01 11:00:59")
    )
    assert values(result) == sorted(zip(in_range))


def test_mean_temperatures_are_identical_regardless_of_row_order(spark):
    rng = random.Random(2)
    start = timestamp("2018-01-01 00:00")
    times = [start + dt.timedelta(minutes=n % 99) for n in range(3000)]
    readings = [
        (rng.choice("AB"), time, rng.randrange(-900, 3000) / 100) for time in times
    ]
    original, shuffled = (
        weather.half_hour_means(compute_reading_means(spark, r))
        for r in (readings, rng.sample(readings, 3000))
    )
    assert values(original) == values(shuffled)


def test_skew_join_matches_int_and_long_keys(spark):
    int_df = create_small_df(spark, zip([1, None]), "key int")
    long_df = create_small_df(spark, zip([1, 2**40, None]), "key long")
    assert (
        values(skew_join(int_df, long_df, ["key"]))
        == values(skew_join(long_df, int_df, ["key"]))
        == [(1,)]
    )


def test_check_footer_counts_reports_each_status(spark):
    footers = {1: [" 02 "], 2: ["3"], 3: [], 4: ["2", "2"], 5: ["two"], 6: ["1" * 19]}
    lines = [
        (file_id, record_type, None)
        for file_id in footers
        for record_type in ("HDR", "INDO", None)
    ]
    lines += [
        (file_id, "FTR", count) for file_id in footers for count in footers[file_id]
    ]
    raw = create_small_df(
        spark, lines, "file_id long, record_type string, sett_date string"
    )
    assert values(
        audits.check_footer_counts(raw.withColumn("series_id", F.lit(1))),
        "file_id",
        "n_stated",
        "status",
    ) == [
        (1, 2, "ok"),
        (2, 3, "mismatch"),
        (3, None, "no_footer"),
        (4, 2, "many_footers"),
        (5, None, "unreadable"),
        (6, None, "unreadable"),
    ]


def test_constant_columns_have_null_correlation_and_one_bin(spark):
    df = create_small_df(
        spark,
        [(7, n, -n, float(n)) for n in range(11)],
        "flat int, up int, down int, y double",
    )
    ranked = values(
        profiling.ranked_correlations(df, df.columns, "y"),
        "place",
        "feature",
        "pearson",
    )
    assert ranked == [
        (1, "up", 1.0),
        (2, "y", 1.0),
        (3, "down", -1.0),
        (4, "flat", None),
    ]
    grids = profiling.pair_grids(df, ["flat", "up"], bins=5).filter("x_name != y_name")
    assert values(grids, "x_bin", "y_bin", "n_rows") == [
        (0, 0, 2),
        (0, 1, 2),
        (0, 2, 2),
        (0, 3, 2),
        (0, 4, 3),
    ]


def test_density_grid_matches_numpy_histogram2d(spark):
    points = np.random.default_rng(0).normal(size=(300, 2))
    grid = profiling.density_grid(
        create_small_df(spark, points.tolist(), "x double, y double"), "x", "y", bins=6
    )
    result = np.array(values(grid))
    counts, x_edges, y_edges = np.histogram2d(*points.T, bins=6)
    np.testing.assert_array_equal(result[:, 4], counts.ravel())
    np.testing.assert_allclose(
        [result[::6, 2], result[:6, 3]], [x_edges[:-1], y_edges[:-1]]
    )
    assert set(result[:, 5]) == {300}


def test_forecasts_single_series_without_key_columns(spark):
    fetch_date = day("2019-01-01")
    dates = forecast.horizon_dates(day("2019-01-01"), 3)
    base_schema = "zone_code string, fetched_on date, sett_date date"
    rows = [("Z", fetch_date, dates[0], 2, 40.0), ("Z", fetch_date, dates[0], 1, 30.0)]
    day_ahead = shape.day_ahead_shape(
        create_small_df(spark, rows, f"{base_schema}, sett_period int, da_dmd double"),
        (),
    )
    peaks = create_small_df(
        spark,
        [("Z", fetch_date, date, 45.0) for date in dates[1:]],
        f"{base_schema}, dmd_pk double",
    )
    temps = create_small_df(
        spark,
        [("Z", fetch_date, date, 2.0) for date in dates[:2]],
        f"{base_schema}, tmpc double",
    )
    model = LinearModel(coefficients=[0, 0.5, 0, 0, 0, 0, 0, 0.25])

    predicted = forecast.predict_demand(
        forecast.build_forecast_features(peaks, day_ahead, temps, keys=()), model
    )
    assert values(forecast.with_slot_numbers(predicted, keys=()), "slot_no") == list(
        zip(range(1, 99))
    )
    matrix = values(forecast.pivot_by_date(predicted, dates, keys=()))
    assert matrix[:3] == [
        (1, 40.0, 45.0, None),
        (2, 60.0, 67.5, None),
        (3, None, 90.0, None),
    ]

    with_duplicate = predicted.union(predicted.filter("da_dmd = 30"))
    assert values(forecast.find_duplicate_periods(with_duplicate, dates, keys=())) == [
        (dates[0], 1, 2)
    ]
    with pytest.raises(PySparkException, match="several forecasts for one day"):
        forecast.pivot_by_date(with_duplicate, dates, keys=()).collect()
