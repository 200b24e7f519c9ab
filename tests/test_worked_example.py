"""Test queries on a small synthetic archive against hand-calculated results.

Series 1 and 2 are in zone A. On Monday 2018-10-01, series 1 has a demand value that is later revised from 50 to 20.
Sunday 2018-10-28 has 50 periods, and 2018-12-20 is the run date, so its data is incomplete.
"""

import pytest
from pytest import approx

from loadshape.queries import demand, exploration, training, weather
from loadshape.runtime import create_small_df
from loadshape.sources import feeds
from tests.support import day, values

MONDAY = day("2018-10-01")
LONG_DAY = day("2018-10-28")
RUN_DATE = day("2018-12-20")
FRIDAY = day("2018-09-28")
SATURDAY = day("2018-09-29")

DEMAND_ROWS = [
    (1, "20181001", "1", "A", "20181001000000", "10"),
    (1, "20181001", "2", "A", "20181001000000", "50"),
    (1, "20181001", "2", "A", "20181005000000", "20"),
    (2, "20181001", "1", "A", None, "30"),
    (2, "20181001", "2", "A", None, "0"),
    (3, "20181001", "2", None, None, "60"),
    (3, "20181001", "49", None, None, "n/a"),
    (1, "20181028", "1", "A", None, "4"),
    (1, "20181028", "50", "A", None, "8"),
    (1, "20181220", "1", "A", None, "7"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    def make_forecast(city, *temperatures):
        return (
            city,
            SATURDAY,
            [{"fct_date": "2018-10-01", "mean_temp": value} for value in temperatures],
        )

    def make_peak(series, fetch_date, date, published_at, peak_demand):
        return series, fetch_date, "DSN", date, "35", "A", published_at, peak_demand

    all_day = [
        ("P", f"2018-10-01 {slot // 2:02}:{slot % 2 * 30:02}", "0", "0", "10")
        for slot in range(48)
    ]
    rows_by_feed = {
        feeds.DEMAND: [
            *((1, series, "INDO", *rest) for series, *rest in DEMAND_ROWS),
            (2, 4, "HDR", *[None] * 5),
        ],
        feeds.WEATHER: [
            *all_day,
            ("Q", "2018-10-01 00:00", "0", "0", "16"),
            ("X", "2018-10-01 00:00", "0", "0", "99"),
        ],
        feeds.WEATHER_FORECAST: [
            make_forecast("Big", 6.0, None),
            make_forecast("Small", 10.0),
            make_forecast("Empty", 20.0),
        ],
        feeds.DAY_AHEAD: [
            (series, "A", SATURDAY, "X", "2018-10-01", period, quantity)
            for series, period, quantity in [
                (1, "1", "12"),
                (1, "2", "15"),
                (1, "3", "1"),
                (2, "2", "3"),
            ]
        ],
        feeds.PEAKS: [
            make_peak(1, FRIDAY, "20181001", "20180929120000", "25"),
            make_peak(1, SATURDAY, "20181001", "20180929060000", "18"),
            make_peak(1, SATURDAY, "20181001", "20180929180000", "none"),
            make_peak(2, FRIDAY, "20181001", None, "45"),
            make_peak(2, SATURDAY, "20181001", None, "36"),
            make_peak(1, SATURDAY, "20181220", None, "9"),
        ],
    }
    settled = [
        (1, MONDAY, 1, "A", None, 12.0),
        (1, MONDAY, 2, "A", None, float("nan")),
        (1, MONDAY, 3, "B", None, 5.0),
    ]
    stations = [("P", "A", 1), ("P", "B", 1), ("Q", "B", 1)]
    cities = [("Big", "A", 1), ("Big", "A", 3), ("Small", "A", 1), ("Empty", "A", 0)]
    table_specs = {
        **{feed.name: (rows, feed.schema) for feed, rows in rows_by_feed.items()},
        "final_demand": (
            [*settled, (1, MONDAY, 0, "A", None, 1.0)],
            feeds.SETTLED_SCHEMA,
        ),
        "zone_stations": (
            stations,
            "station string, zone_code string, population long",
        ),
        "zone_cities": (cities, "city string, zone_code string, population long"),
    }
    archive_dir = tmp_path_factory.mktemp("worked-example")
    for name, (rows, schema) in table_specs.items():
        create_small_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{archive_dir}/{name}.parquet"
        )
    return str(archive_dir)


def test_period_completeness(spark, archive):
    assert values(demand.period_completeness(spark, archive)) == [
        (1, MONDAY, 48, 3, 2, 46, 0, 1, False),
        (1, LONG_DAY, 50, 2, 2, 48, 0, 0, False),
        (1, RUN_DATE, 48, 1, 1, 47, 0, 0, False),
        (2, MONDAY, 48, 2, 2, 46, 0, 0, False),
        (3, MONDAY, 48, 2, 2, 47, 1, 0, False),
    ]


def test_clock_change_rows(spark, archive):
    expected = [
        (1, LONG_DAY, 50, 8, 8, True, True),
        (3, MONDAY, 49, None, 60, False, False),
    ]
    assert values(demand.clock_change_rows(spark, archive)) == expected


def test_month_backfill_plan(spark, archive):
    plan = values(
        demand.month_backfill_plan(
            spark, archive, start=day("2018-09-30"), run_date=MONDAY
        )
    )
    september = (day("2018-09-01"), day("2018-09-30"), 1)
    october = (MONDAY, day("2018-10-31"), 1)
    assert plan[:2] == [(1, *september, 0, True), (1, *october, 1, False)]
    assert plan[6:] == [(4, *september, 0, True), (4, *october, 0, True)]


def test_missing_weather(spark, archive):
    assert values(
        weather.missing_weather(spark, archive), "series_id", "sett_period", "reason"
    ) == [
        (1, 1, "no_reading"),
        (1, 50, "no_clock_time"),
        (3, 2, "no_station"),
        (3, 49, "no_clock_time"),
    ]


def test_typical_day_profile(spark, archive):
    assert values(demand.typical_day_profile(spark, archive)) == [
        ("A", 10, "weekend", 1, 1, 0.5, 0.5),
        ("A", 10, "workday", 1, 2, approx(0.6), approx(0.6)),
        ("A", 10, "workday", 2, 3, approx(1.4 / 3), 0.4),
    ]


def test_zone_load_shape(spark, archive):
    assert values(demand.zone_load_shape(spark, archive)) == [
        ("A", MONDAY, 1, 2, 40, 40, 1),
        ("A", MONDAY, 2, 2, 20, 40, 0.5),
        ("A", LONG_DAY, 1, 1, 4, 8, 0.5),
        ("A", LONG_DAY, 50, 1, 8, 8, 1),
        ("A", RUN_DATE, 1, 1, 7, 7, 1),
    ]


def test_system_training_table(spark, archive):
    calendar = (0, 0, 274, 10)
    expected = [
        (MONDAY, 1, 2, 40, *calendar, 80, 13, 0.5),
        (MONDAY, 2, 3, 80, *calendar, 80, 10, 1),
    ]
    assert values(training.system_training_table(spark, archive)) == expected


def test_forecast_temperature(spark, archive):
    assert values(weather.forecast_temperature(spark, archive)) == [
        ("A", SATURDAY, MONDAY, 3, 12, 7)
    ]


def test_describe_training(spark, archive):
    summary = {
        name: stats
        for name, *stats in values(exploration.describe_training(spark, archive))
    }
    assert summary["dmd_coeff"] == approx([5, 0.52, 0.212**0.5, 0, 0.2, 0.4, 1, 1])
    assert summary["tmpc"] == [5, 10, 0, 10, 10, 10, 10, 10]
