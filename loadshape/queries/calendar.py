"""Holiday calendar and calendar feature queries, demonstrated on the orders table because it spans many years."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.functions.holidays import ENGLAND_AND_WALES, Rules
from loadshape.operators.calendar import observed_holidays, with_calendar_features
from loadshape.operators.forecast import horizon_dates
from loadshape.queries.inputs import RUN_DATE, FeedTables


def _read_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = FeedTables(spark, tables_dir).read(
        "orders", "o_orderkey bigint, o_orderdate timestamp_ntz"
    )
    return orders.select(
        "o_orderkey", F.col("o_orderdate").cast("date").alias("cal_date")
    )


def holiday_calendar(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = RUN_DATE,
    rules: Rules = ENGLAND_AND_WALES,
) -> DataFrame:
    """Return observed holidays from the earliest order date to the end of the forecast horizon."""
    start = _read_order_dates(spark, tables_dir).agg(F.min("cal_date")).first()[0]
    return observed_holidays(
        spark, start or dt.date.max, horizon_dates(run_date)[-1], rules
    )


def calendar_features(
    spark: SparkSession, tables_dir: str, rules: Rules = ENGLAND_AND_WALES
) -> DataFrame:
    """Return the holiday, day of week, day of year and month for each order."""
    return with_calendar_features(
        _read_order_dates(spark, tables_dir), "cal_date", rules
    )
