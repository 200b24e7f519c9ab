"""Tests for parsing, period, holiday and metric column expressions. The malformed fields are synthetic."""

import datetime as dt

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from loadshape.functions import holidays, parsing, periods
from loadshape.operators import calendar
from loadshape.operators.scoring import METRICS, score
from loadshape.runtime import create_small_df
from tests.support import date_spine, day, timestamp, values

NUMBER_CASES = {
    "12": 12.0,
    " -1.5 ": -1.5,
    "+.5": 0.5,
    "5.": 5.0,
    "2.018E3": 2018.0,
    **dict.fromkeys([None, "", " ", ".", "M", "NaN", "Infinity", "1e999"]),
    **dict.fromkeys(["1,204", "1d", "0x10", "1e", "\t1", "1\n", "١٢"]),
}
PERIOD_CASES = {
    "1": 1,
    " 50 ": 50,
    "0000000000007": 7,
    **dict.fromkeys(
        [None, "", "0", "51", "-1", "+1", "7b", "1.0", "1 2", "99999999999", "7\n"]
    ),
}
COMPACT_DATE_CASES = {
    "20160229 ": day("2016-02-29"),
    "10180301": day("1018-03-01"),
    **dict.fromkeys(
        [
            None,
            "",
            "20170229",
            "20181301",
            "20180100",
            "00000101",
            "2018011",
            "2018-06-11",
            "201801011",
        ]
    ),
}
ISO_DATE_CASES = {
    " 2019-01-02": day("2019-01-02"),
    **dict.fromkeys(
        [
            None,
            "2019-1-2",
            "2019-01",
            "2019-02-30",
            "2019-01-02 00:00",
            "2019-01-02T",
            "20190102",
        ]
    ),
}
COMPACT_TIME_CASES = {
    "20180311023000": timestamp("2018-03-11 02:30"),
    " 20181231235959.0 ": timestamp("2018-12-31 23:59:59"),
    **dict.fromkeys(
        [
            None,
            "2.018E13",
            "20180101240000",
            "20180101000060",
            "20180101000000.00",
            "201801010000",
        ]
    ),
}
ISO_TIME_CASES = {
    "2018-03-11 02:30": timestamp("2018-03-11 02:30"),
    " 2018-01-01 00:15:01 ": timestamp("2018-01-01 00:15:01"),
    **dict.fromkeys(
        [
            None,
            "valid",
            "2018-01-01",
            "2018-01-01T00:20",
            "2018-01-01 24:00",
            "2018-01-01 00:20:00Z",
        ]
    ),
}


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (parsing.number, NUMBER_CASES),
        (parsing.parse_period, PERIOD_CASES),
        (parsing.parse_compact_date, COMPACT_DATE_CASES),
        (parsing.parse_iso_date, ISO_DATE_CASES),
        (parsing.parse_compact_timestamp, COMPACT_TIME_CASES),
        (parsing.parse_iso_timestamp, ISO_TIME_CASES),
    ],
)
def test_fields_are_parsed_strictly(spark, read, expected):
    df = create_small_df(spark, zip(expected), "text string")
    assert dict(df.select("text", read("text")).collect()) == expected


def test_timestamps_round_to_nearest_half_hour_with_ties_to_full_hour(spark):
    expected = {
        "2018-03-11 00:15:00": (day("2018-03-11"), 1),
        "2018-03-11 00:15:01": (day("2018-03-11"), 2),
        "2018-03-11 00:44:59": (day("2018-03-11"), 2),
        "2018-03-11 00:45:00": (day("2018-03-11"), 3),
        "2018-03-11 02:20:00": (day("2018-03-11"), 6),
        "2018-12-31 23:45:00": (day("2019-01-01"), 1),
        "1969-12-31 23:20:00": (day("1969-12-31"), 48),
    }
    df = create_small_df(spark, zip(expected), "text string")
    rounded_df = df.withColumns(
        periods.nearest_half_hour(parsing.parse_iso_timestamp("text"))
    )
    assert {
        text: (date, period) for text, date, period in rounded_df.collect()
    } == expected


def test_periods_in_day_accounts_for_dst(spark):
    date, first_period = F.col("sett_date"), F.lit(1)
    day_starts = [
        periods.period_start(d, first_period, periods.LOCAL_ZONE)
        for d in (date, F.date_add(date, 1))
    ]
    dates_df = date_spine(spark, day("2016-01-01"), day("2023-12-31"))
    day_lengths = dates_df.select(
        date, periods.periods_in_day(date), *day_starts
    ).collect()
    assert len(day_lengths) == 2922
    assert all(
        end - start == dt.timedelta(minutes=30 * count)
        for _, count, start, end in day_lengths
    )
    dst_transitions = {
        date: count
        for date, count, *_ in day_lengths
        if date.year == 2018 and count != 48
    }
    assert dst_transitions == {day("2018-03-25"): 46, day("2018-10-28"): 50}


def test_format_period_start(spark):
    starts = dict(
        spark.range(1, 49)
        .select("id", periods.format_period_start(F.col("id")))
        .collect()
    )
    assert (len(starts), starts[1], starts[2], starts[48]) == (
        48,
        "00:00",
        "00:30",
        "23:30",
    )


def test_month_windows_are_whole_months_but_count_only_days_in_range(spark):
    windows_df = spark.range(1).select(
        F.inline(calendar.month_windows(day("2019-12-31"), day("2020-02-03")))
    )
    assert values(windows_df) == [
        (day("2019-12-01"), day("2019-12-31"), 1),
        (day("2020-01-01"), day("2020-01-31"), 31),
        (day("2020-02-01"), day("2020-02-29"), 3),
    ]


def test_easter_sunday_matches_dateutil(spark):
    years_df = spark.range(1583, 4100).select(F.col("id").cast("int").alias("year"))
    actual = dict(
        years_df.select("year", holidays.easter_sunday(F.col("year"))).collect()
    )
    assert actual == {year: easter(year) for year in range(1583, 4100)}


def test_observed_holidays_in_rule_order(spark):
    expected = {
        2017: "04-14 04-17 01-02 05-01 05-29 08-28 12-25 12-26",
        2018: "03-30 04-02 01-01 05-07 05-28 08-27 12-25 12-26",
        2020: "04-10 04-13 01-01 05-04 05-25 08-31 12-25 12-28",
        2021: "04-02 04-05 01-01 05-03 05-31 08-30 12-27 12-28",
        2022: "04-15 04-18 01-03 05-02 05-30 08-29 12-26 12-27",
    }
    observed = values(
        calendar.observed_holidays(spark, day("2017-01-02"), day("2022-12-27")),
        "id_hol",
        "hol_date",
    )
    assert {
        y: " ".join(f"{d:%m-%d}" for _, d in observed if d.year == y) for y in expected
    } == expected


def test_calendar_features_for_substitute_holiday_and_null_date(spark):
    dates_df = create_small_df(
        spark, zip([None, day("2021-12-25"), day("2021-12-27")]), "sett_date date"
    )
    assert values(calendar.with_calendar_features(dates_df)) == [
        (None, None, 0, None, None, None),
        (day("2021-12-25"), None, 0, 5, 359, 12),
        (day("2021-12-27"), "Christmas Day", 7, 0, 361, 12),
    ]


def test_custom_holiday_rules_can_cross_years_and_overlap_without_duplicates(spark):
    rules = [
        holidays.HolidayRule(
            "Year end", holidays.fixed_day(12, 31, {holidays.SUNDAY: 1})
        ),
        holidays.HolidayRule("Year start", holidays.fixed_day(1, 1)),
    ]
    assert values(
        calendar.observed_holidays(spark, day("2018-01-01"), day("2019-01-01"), rules)
    ) == [
        (day("2018-01-01"), 1, "Year end"),
        (day("2018-12-31"), 1, "Year end"),
        (day("2019-01-01"), 2, "Year start"),
    ]


def test_metrics_including_edge_cases(spark):
    cases = {
        "plain": [
            (0.5, 0.6),
            (0.8, 0.7),
            (1.0, 1.0),
            (0.7, 0.9),
            (None, 1.0),
            (1.0, None),
        ],
        "constant and met": [(0.1, 0.1)] * 3,
        "constant and offset": [(2.0, 1.0)] * 3,
        "zeros": [(0.0, 1.0), (0.0, 3.0)],
        None: [(-2.0, 1.0), (4.0, 3.0), (0.0, 0.0)],
    }
    rows = [(case, *pair) for case in cases for pair in cases[case]]
    df = create_small_df(spark, rows, "c string, y double, p double")
    scores = {
        row["c"]: row.asDict() for row in score(df, ["c"], list(METRICS)).collect()
    }
    expected = {
        "plain": dict(
            n_rows=4,
            mape=0.152679,
            r2=0.538462,
            mae=0.1,
            mse=0.015,
            msle=0.004951,
            medae=0.1,
            explained_var=0.615385,
        ),
        "constant and met": dict(r2=1, explained_var=1, combo=1),
        "constant and offset": dict(r2=0, explained_var=1, bias=1),
        "zeros": dict(mape=None, mape_skipped=2, combo=None, medae=2, explained_var=0),
        None: dict(mape=-0.625, mape_skipped=1, msle=None, medae=1),
    }
    for case, expected_metrics in expected.items():
        assert {name: scores[case][name] for name in expected_metrics} == pytest.approx(
            expected_metrics, abs=1e-6
        ), case
