"""Expressions for settlement periods: half-hour intervals of a day, numbered from 1 at midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SECONDS = 1800
DAY_SECONDS = 86400
PERIODS_PER_DAY = 48
MAX_PERIOD = 50
LOCAL_ZONE = "Europe/London"


def format_period_start(period: Column) -> Column:
    """Format the period's start as ``HH:mm``. Returns null for periods 49 and 50, which exceed a 24-hour clock."""
    minutes = (period - 1) * 30
    hour, minute = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (F.floor(minutes / 60), minutes % 60)
    )
    return F.when(period <= PERIODS_PER_DAY, F.concat_ws(":", hour, minute))


def period_start(day: Column, period: Column, time_zone: str | None = None) -> Column:
    """Return the period's start timestamp in UTC. The day begins at midnight in ``time_zone`` (UTC by default)."""
    midnight = day.cast("timestamp_ntz")
    if time_zone:
        midnight = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), midnight)
    return F.timestamp_add("SECOND", (period - 1) * PERIOD_SECONDS, midnight)


def _second_of_day(timestamp: Column) -> Column:
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def epoch_second(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole seconds since the Unix epoch."""
    return F.unix_date(timestamp.cast("date")).cast(
        "long"
    ) * DAY_SECONDS + _second_of_day(timestamp)


def nearest_half_hour(timestamp: Column) -> dict[str, Column]:
    """Round ``timestamp`` to the nearest half-hour, as ``sett_date`` and ``sett_period``. Ties round to the hour."""
    half_hours = F.rint(_second_of_day(timestamp) / PERIOD_SECONDS).cast("int")
    return {
        "sett_date": F.date_add(
            timestamp.cast("date"), (half_hours / PERIODS_PER_DAY).cast("int")
        ),
        "sett_period": half_hours % PERIODS_PER_DAY + 1,
    }


def slot_index(day: Column, period: Column) -> Column:
    """Return the number of half-hours from the Unix epoch to the period's start, ignoring DST."""
    return F.unix_date(day).cast("long") * PERIODS_PER_DAY + period - 1


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a half-hour slot index."""
    return F.timestamp_add(
        "SECOND", slot * PERIOD_SECONDS, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def periods_in_day(day: Column) -> Column:
    """Return the period count: 46 on the last Sunday of March, 50 on the last Sunday of October (DST), else 48."""
    is_last_sunday = (F.weekday(day) == 6) & (F.dayofmonth(day) >= 25)
    return (
        F.when(is_last_sunday & (F.month(day) == 3), PERIODS_PER_DAY - 2)
        .when(is_last_sunday & (F.month(day) == 10), PERIODS_PER_DAY + 2)
        .otherwise(PERIODS_PER_DAY)
    )


def bit_mask(position: Column) -> Column:
    """Return a mask with bit ``position`` (1 to 62) set. Use with ``bit_or`` to count distinct periods in one pass."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)


def bit_mask_up_to(position: Column) -> Column:
    """Return a mask with bits 1 through ``position`` set."""
    return bit_mask(position + 1) - 1
