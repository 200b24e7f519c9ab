"""Calendar dimensions: months and holidays."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.functions.holidays import ENGLAND_AND_WALES, Rules


def month_windows(start: dt.date, end: dt.date) -> Column:
    """Return an array of ``(from_date, to_date, days_due)``: each overlapping month and its day count in the range."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")

    def build_window(month_start: Column) -> Column:
        month_end = F.last_day(month_start)
        expected_days = (
            F.date_diff(
                F.least(month_end, F.lit(end)), F.greatest(month_start, F.lit(start))
            )
            + 1
        )
        return F.struct(
            month_start.alias("from_date"),
            month_end.alias("to_date"),
            expected_days.alias("days_due"),
        )

    month_diff = (end.year - start.year) * 12 + end.month - start.month
    return F.transform(
        F.sequence(F.lit(0), F.lit(month_diff)),
        lambda i: build_window(F.add_months(F.lit(start.replace(day=1)), i)),
    )


def observed_holidays(
    spark: SparkSession,
    start: dt.date = dt.date.min,
    end: dt.date = dt.date.max,
    rules: Rules = ENGLAND_AND_WALES,
) -> DataFrame:
    """Return ``(hol_date, id_hol, name_hol)`` for holidays observed from ``start`` to ``end`` inclusive.

    ``id_hol`` is the rule's 1-based index. If two rules fall on the same date, the earlier rule takes precedence.
    """
    if not rules:
        raise ValueError("a holiday calendar needs at least one rule")
    # Pad the range, because a rule may shift its holiday into an adjacent year.
    years = spark.range(start.year - 1, end.year + 2, numPartitions=1).select(
        F.col("id").cast("int").alias("year")
    )
    observed_dates = F.array([rule.observed(F.col("year")) for rule in rules])
    start_col, end_col = (F.lit(day.isoformat()).cast("date") for day in (start, end))
    return (
        years.select(F.posexplode(observed_dates).alias("rule", "hol_date"))
        .filter(F.col("hol_date").between(start_col, end_col))
        .groupBy("hol_date")
        .agg((F.min("rule") + 1).alias("id_hol"))
        .withColumn(
            "name_hol",
            F.element_at(F.lit([rule.name for rule in rules]), F.col("id_hol")),
        )
    )


def with_calendar_features(
    df: DataFrame, date_column: str = "sett_date", rules: Rules = ENGLAND_AND_WALES
) -> DataFrame:
    """Add ``name_hol``, ``id_hol`` (0 on non-holidays), ``dow`` (Monday is 0), ``doy`` and ``moy`` to every row.

    The broadcast calendar has one row per rule and four-digit year, regardless of the size of ``df``. Covering all
    years avoids an extra scan to find the date range.
    """
    date = F.col(date_column)
    holidays = observed_holidays(df.sparkSession, rules=rules).withColumnRenamed(
        "hol_date", date_column
    )
    return df.join(F.broadcast(holidays), date_column, "left").select(
        *df.columns,
        "name_hol",
        F.coalesce("id_hol", F.lit(0)).alias("id_hol"),
        F.weekday(date).alias("dow"),
        F.dayofyear(date).alias("doy"),
        F.month(date).alias("moy"),
    )
