"""Holiday rules. Each rule maps a year column to the holiday's observed date."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DateInYear = Callable[[Column], Column]

MONDAY, SATURDAY, SUNDAY = 0, 5, 6


class HolidayRule(NamedTuple):
    name: str
    observed: DateInYear


Rules = Sequence[HolidayRule]


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter, the Sunday after the paschal full moon (Gauss's algorithm, per Lichtenberg, 1997)."""
    century = F.floor(year / 100)
    lunar_year = year % 19
    lunar_shift = 15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    days_to_full_moon = (19 * lunar_year + lunar_shift) % 30
    correction = F.floor((days_to_full_moon + F.floor(lunar_year / 11)) / 29)
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)),
        (days_to_full_moon - correction).cast("int"),
    )
    return F.next_day(full_moon, "Sunday")


def easter_offset(days: int) -> DateInYear:
    """Build a rule for a holiday ``days`` days after Easter Sunday."""
    return lambda year: F.date_add(easter_sunday(year), days)


def first_monday(month: int) -> DateInYear:
    """Build a rule for a holiday on the first Monday of ``month``."""
    return lambda year: F.next_day(
        F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), "Monday"
    )


def last_monday(month: int) -> DateInYear:
    """Build a rule for a holiday on the last Monday of ``month``."""
    return lambda year: F.next_day(
        F.date_sub(F.last_day(F.make_date(year, F.lit(month), F.lit(1))), 7), "Monday"
    )


def fixed_day(
    month: int, day: int, weekday_offsets: Mapping[int, int] | None = None
) -> DateInYear:
    """Build a rule for a fixed-date holiday. ``weekday_offsets`` maps a weekday to the days of postponement."""
    offsets_sql = ", ".join(
        f"{(weekday_offsets or {}).get(weekday, 0):d}" for weekday in range(7)
    )

    def observed_date(year: Column) -> Column:
        date = F.make_date(year, F.lit(month), F.lit(day))
        return F.date_add(date, F.get(F.expr(f"array({offsets_sql})"), F.weekday(date)))

    return observed_date


# Bank holidays in England and Wales. Do not reorder: a rule's position is its id, which is a numeric model feature.
ENGLAND_AND_WALES = (
    HolidayRule("Good Friday", easter_offset(-2)),
    HolidayRule("Easter Monday", easter_offset(1)),
    HolidayRule("New Years Day", fixed_day(1, 1, {SATURDAY: 2, SUNDAY: 1})),
    HolidayRule("Early May bank holiday", first_monday(5)),
    HolidayRule("Spring bank holiday", last_monday(5)),
    HolidayRule("Summer bank holiday", last_monday(8)),
    HolidayRule("Christmas Day", fixed_day(12, 25, {SATURDAY: 2, SUNDAY: 1})),
    HolidayRule("Boxing Day", fixed_day(12, 26, {SATURDAY: 2, SUNDAY: 2, MONDAY: 1})),
)
