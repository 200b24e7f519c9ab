"""Strict parsers for string fields in the feeds. Surrounding spaces are ignored, and malformed values become null.

Spark's casts are too permissive: they accept ``NaN`` and ``1d`` as numbers, and ``2018-1`` as a date. Values are
therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field formats used by the feeds. Year 0000 is invalid.
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PERIOD = r"0*+(?:[1-4][0-9]|50|[1-9])"
_COMPACT_DATE = r"(?!0000)[0-9]{8}"
_COMPACT_TIME = r"(?!0000)[0-9]{14}(?:\.0)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = _ISO_DATE + r" [0-9]{2}:[0-9]{2}(?::[0-9]{2})?"


def _when_matches(text: Column | str, pattern: str, value: Column) -> Column:
    return F.when(F.rlike(text, F.lit(rf"\A *+{pattern} *+\z")), value)


def _format_iso_date(digits: Column) -> Column:
    return F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def number(text: Column | str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return _when_matches(text, _NUMBER, finite_or_null(F.trim(text).try_cast("double")))


def parse_period(text: Column | str) -> Column:
    """Parse a settlement period: digits only, in the range 1 to 50."""
    return _when_matches(text, _PERIOD, F.trim(text).try_cast("int"))


def parse_compact_date(text: Column | str) -> Column:
    """Parse a valid date in ``yyyyMMdd`` format."""
    return _when_matches(
        text, _COMPACT_DATE, _format_iso_date(F.trim(text)).try_cast("date")
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _when_matches(text, _ISO_DATE, F.trim(text).try_cast("date"))


def parse_compact_timestamp(text: Column | str) -> Column:
    """Parse a valid ``yyyyMMddHHmmss`` timestamp. Allows a ``.0`` suffix from sources that store it as a float."""
    digits = F.trim(text)
    time = F.concat_ws(
        ":", digits.substr(9, 2), digits.substr(11, 2), digits.substr(13, 2)
    )
    return _when_matches(
        text,
        _COMPACT_TIME,
        F.concat_ws(" ", _format_iso_date(digits), time).try_cast("timestamp_ntz"),
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm`` timestamp with optional seconds."""
    return _when_matches(text, _ISO_TIME, F.trim(text).try_cast("timestamp_ntz"))
