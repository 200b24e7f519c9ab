"""Parse raw feed rows into typed rows, and record why any were dropped.

Each feed has two operators. ``clean_*`` returns the valid, typed rows. ``*_outcomes`` returns every raw row unchanged,
with its ``outcome`` and, where applicable, a ``reason`` giving the first unparseable field or why the line is
malformed. None of them deduplicates, and all support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.functions import parsing
from loadshape.functions.periods import MAX_PERIOD
from loadshape.operators.joins import skew_join
from loadshape.sources.lines import LINE

KEPT = "kept"
CONTROL = "control"
OTHER_TYPE = "other_type"
UNLISTED = "unlisted"
REJECTED = "rejected"

# Record types and control markers defined by the source systems.
HEADER, FOOTER = "HDR", "FTR"
OTHER_DEMAND_MEASURE = "ITSDO"
PEAK_DEMAND_MEASURE = "DSN"
PREAMBLE_MARK, TRAILER = "*", "<EOF>"

READING_NUMBERS = ("lon", "lat", "tmpc")
FORECAST_MEASURES = ("mean_temp", "max_temp", "min_temp", "precip")


def is_in_null_safe(column: str, *values: str) -> Column:
    """Test whether the column is in ``values``, returning false instead of null for null input."""
    return F.col(column).isNotNull() & F.col(column).isin(*values)


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Return the rejected raw rows of any ``*_outcomes`` result, with their ``reason``."""
    # The first predicate is implied by the second, but Spark can push it down below the allowlist join.
    return outcomes.filter(
        F.col("reason").isNotNull() & (F.col("outcome") == REJECTED)
    ).drop("outcome")


def _parse_columns(raw_df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace string columns with the parsed values from ``exprs``.

    With a plain projection, Spark would inline the parsing into every downstream filter and join condition, repeating
    it many times. Passing the expressions through a single-row generator ensures they are evaluated once.
    """
    raw_df = raw_df.drop(LINE)
    other_cols = [name for name in raw_df.columns if name not in exprs]
    return (
        raw_df.withColumns(exprs)
        .select(*other_cols, F.inline(F.array(F.struct(*exprs))))
        .select(raw_df.columns)
    )


def _malformed_line_reason(raw_df: DataFrame) -> Column:
    """Return why a row's source line is malformed, or null. Rows read from a table have no source line."""
    return F.col(LINE)["fault"] if LINE in raw_df.columns else F.lit(None)


def _with_rejection_reason(
    raw_df: DataFrame, required_exprs: dict[str, Column]
) -> DataFrame:
    parse_errors = [
        F.when(expr.isNull(), f"unreadable {name}")
        for name, expr in required_exprs.items()
    ]
    return raw_df.withColumn(
        "reason", F.coalesce(_malformed_line_reason(raw_df), *parse_errors)
    )


def _with_outcome(df: DataFrame, skip_outcome: Column) -> DataFrame:
    """Add ``outcome``: ``skip_outcome`` if set on a well-formed line, else rejected given a ``reason``, else kept."""
    skip_outcome = F.when(_malformed_line_reason(df).isNull(), skip_outcome)
    return df.withColumn(
        "outcome",
        F.coalesce(skip_outcome, F.nvl2("reason", F.lit(REJECTED), F.lit(KEPT))),
    )


def filter_listed(df: DataFrame, allowlist: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` column (a station or city) is in the allowlist."""
    return skew_join(df, allowlist.select(key), [key], "left_semi")


def _with_outcome_if_listed(df: DataFrame, allowlist: DataFrame, key: str) -> DataFrame:
    flagged_df = skew_join(
        df, allowlist.select(key, F.lit(True).alias("listed")).distinct(), [key], "left"
    )
    return _with_outcome(flagged_df, F.when(F.col("listed").isNull(), UNLISTED)).drop(
        "listed"
    )


def _demand_key_exprs() -> dict[str, Column]:
    return {
        "sett_date": parsing.parse_compact_date("sett_date"),
        "sett_period": parsing.parse_period("sett_period"),
    }


def clean_demand(raw_df: DataFrame) -> DataFrame:
    """Parse demand rows with a valid date and period. Keep unknown record types; null out bad timestamps and values."""
    optional_exprs = {
        "record_type": parsing.null_if_empty("record_type"),
        "zone_code": parsing.null_if_empty("zone_code"),
        "date_publ": parsing.parse_compact_timestamp("date_publ"),
    }
    key_exprs = _demand_key_exprs()
    demand = raw_df.filter(
        ~is_in_null_safe("record_type", HEADER, FOOTER, OTHER_DEMAND_MEASURE)
    )
    return (
        _parse_columns(demand, key_exprs | {"dmd": parsing.number("dmd")})
        .dropna(subset=list(key_exprs))
        .withColumns(optional_exprs)
    )


def demand_outcomes(raw_df: DataFrame) -> DataFrame:
    """Label each raw row with its :func:`clean_demand` outcome."""
    skip_outcome = F.when(is_in_null_safe("record_type", HEADER, FOOTER), CONTROL)
    skip_outcome = skip_outcome.when(
        is_in_null_safe("record_type", OTHER_DEMAND_MEASURE), OTHER_TYPE
    )
    return _with_outcome(
        _with_rejection_reason(raw_df, _demand_key_exprs()), skip_outcome
    )


def _settled_exprs() -> dict[str, Column]:
    return {
        "sett_date": F.col("sett_date"),
        "sett_period": F.when(
            F.col("sett_period").between(1, MAX_PERIOD), F.col("sett_period")
        ),
        "dmd": parsing.finite_or_null(F.col("dmd")),
    }


def clean_settled(raw_df: DataFrame) -> DataFrame:
    """Return settled demand rows with a date and a valid period. Non-finite values become null."""
    return raw_df.withColumns(_settled_exprs()).dropna(
        subset=["sett_date", "sett_period"]
    )


def settled_outcomes(raw_df: DataFrame) -> DataFrame:
    """Label each settled row by whether it can replace an initial value, which also requires a finite ``dmd``."""
    return _with_outcome(_with_rejection_reason(raw_df, _settled_exprs()), F.lit(None))


def _reading_exprs() -> dict[str, Column]:
    return {"valid_at": parsing.parse_iso_timestamp("valid_at")} | {
        name: parsing.number(name) for name in READING_NUMBERS
    }


def clean_readings(raw_df: DataFrame) -> DataFrame:
    """Parse readings from all stations, dropping any with a bad timestamp or numeric field. Timestamps stay in UTC."""
    exprs = _reading_exprs()
    return _parse_columns(raw_df, exprs).dropna(subset=list(exprs))


def reading_outcomes(raw_df: DataFrame) -> DataFrame:
    """Label each raw row with its :func:`clean_readings` outcome."""
    return _with_outcome(_with_rejection_reason(raw_df, _reading_exprs()), F.lit(None))


def clean_weather(raw_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the valid readings for the given stations."""
    return filter_listed(clean_readings(raw_df), stations, "station")


def weather_outcomes(raw_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Label each raw row with its :func:`clean_weather` outcome."""
    return _with_outcome_if_listed(
        _with_rejection_reason(raw_df, _reading_exprs()), stations, "station"
    )


def clean_weather_forecast(raw_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Explode the given cities' forecast documents into one row per valid date. Non-finite measures become null."""
    daily_df = filter_listed(raw_df, cities, "city").select(
        "city", "fetched_on", F.inline("daily")
    )
    measures = {name: parsing.finite_or_null(F.col(name)) for name in FORECAST_MEASURES}
    return (
        _parse_columns(daily_df, {"fct_date": parsing.parse_iso_date("fct_date")})
        .dropna(subset=["fct_date"])
        .withColumns(measures)
    )


def weather_forecast_outcomes(raw_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Label each document with its :func:`clean_weather_forecast` outcome. One valid date is enough to keep it."""
    has_valid_date = F.exists(
        "daily", lambda day: parsing.parse_iso_date(day["fct_date"]).isNotNull()
    )
    return _with_outcome_if_listed(
        _with_rejection_reason(raw_df, {"daily": F.when(has_valid_date, True)}),
        cities,
        "city",
    )


def _day_ahead_exprs() -> dict[str, Column]:
    return {
        "sett_date": parsing.parse_iso_date("sett_date"),
        "sett_period": parsing.parse_period("sett_period"),
        "quantity": parsing.number("quantity"),
    }


def clean_day_ahead(raw_df: DataFrame) -> DataFrame:
    """Parse day-ahead rows, dropping any with an invalid date, period or quantity (renamed to ``da_dmd``)."""
    exprs = _day_ahead_exprs()
    parsed_df = (
        _parse_columns(raw_df, exprs)
        .dropna(subset=list(exprs))
        .withColumn("zone_code", parsing.null_if_empty("zone_code"))
    )
    return parsed_df.drop("doc_ref").withColumnRenamed("quantity", "da_dmd")


def day_ahead_outcomes(raw_df: DataFrame) -> DataFrame:
    """Label each raw row with its :func:`clean_day_ahead` outcome. Valid rows are kept even with a control marker."""
    is_control = F.col("doc_ref").startswith(PREAMBLE_MARK) | is_in_null_safe(
        "doc_ref", TRAILER
    )
    return _with_outcome(
        _with_rejection_reason(raw_df, _day_ahead_exprs()),
        F.when(is_control & F.col("reason").isNotNull(), CONTROL),
    )


def clean_peaks(raw_df: DataFrame) -> DataFrame:
    """Parse published demand peaks with a valid date. Invalid periods, timestamps and values become null."""
    exprs = {
        "sett_date": parsing.parse_compact_date("sett_date"),
        "dmd_pk": parsing.number("dmd_pk"),
    }
    parsed_df = _parse_columns(
        raw_df.filter(is_in_null_safe("type_dmd", PEAK_DEMAND_MEASURE)), exprs
    ).select(
        "series_id",
        parsing.null_if_empty("id_boundary").alias("zone_code"),
        "fetched_on",
        "sett_date",
        parsing.parse_period("sett_period").alias("sett_period"),
        parsing.parse_compact_timestamp("date_publ").alias("date_publ"),
        "dmd_pk",
    )
    return parsed_df.dropna(subset=["sett_date"])


def peak_outcomes(raw_df: DataFrame) -> DataFrame:
    """Label each raw row with its :func:`clean_peaks` outcome."""
    skip_outcome = F.when(is_in_null_safe("type_dmd", HEADER, FOOTER), CONTROL)
    skip_outcome = skip_outcome.when(
        ~is_in_null_safe("type_dmd", PEAK_DEMAND_MEASURE), OTHER_TYPE
    )
    return _with_outcome(
        _with_rejection_reason(
            raw_df, {"sett_date": parsing.parse_compact_date("sett_date")}
        ),
        skip_outcome,
    )
