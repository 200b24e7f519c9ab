"""Exploratory analysis of the training table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadshape.columns import CALENDAR_COLUMNS, FEATURES, LABEL, SERIES_KEYS
from loadshape.operators import profiling
from loadshape.queries.inputs import RUN_DATE, FeedTables, resolve_output_folder
from loadshape.runtime import checkpoint
from loadshape.sources import store

NUMERIC_COLUMNS = (*FEATURES, LABEL)


def target_correlations(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Rank the training columns by their correlation with the load shape."""
    return profiling.ranked_correlations(
        FeedTables(spark, tables).training(run_date), NUMERIC_COLUMNS, LABEL
    )


def series_correlations(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Compute the correlation between each feature and the load shape, per series."""
    return profiling.correlations(
        FeedTables(spark, tables).training(run_date), FEATURES, LABEL, SERIES_KEYS
    )


def describe_training_long(
    spark: SparkSession,
    tables: str,
    run_date: dt.date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Save and return a summary of the numeric training columns, with one row per column and statistic."""
    training_df = checkpoint(
        FeedTables(spark, tables).training(run_date).select(*NUMERIC_COLUMNS)
    )
    summary = profiling.describe(
        training_df, NUMERIC_COLUMNS, few_valued={"sett_period", *CALENDAR_COLUMNS}
    )
    return store.save_run(
        profiling.statistics_to_long(summary),
        resolve_output_folder(spark, output, "summary"),
        run_date,
    )


def describe_training(
    spark: SparkSession,
    tables: str,
    run_date: dt.date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return each numeric training column's count, mean, spread and exact quartiles. Also saves the long format."""
    return profiling.statistics_to_wide(
        describe_training_long(spark, tables, run_date, output)
    )


def zone_quantiles_approx(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Profile each zone's peak demand, temperature and load shape in one pass, using approximate quartiles."""
    training_df = FeedTables(spark, tables).training(run_date)
    return profiling.approximate_quartiles(
        training_df, ["zone_code"], ["dmd_pk", "tmpc", LABEL]
    )


def period_peak_density(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Compute a 2D histogram of settlement period against daily peak demand."""
    training_df = checkpoint(
        FeedTables(spark, tables).training(run_date).select("sett_period", "dmd_pk")
    )
    return profiling.histogram(
        training_df, ["sett_period"], "dmd_pk", bins=50
    ).withColumnRenamed("bin", "peak_bin")


def pair_histograms(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Compute a binned scatter matrix of the training columns, with histograms on the diagonal."""
    training_df = checkpoint(
        FeedTables(spark, tables).training(run_date).select(*NUMERIC_COLUMNS)
    )
    return profiling.pair_grids(training_df, NUMERIC_COLUMNS, bins=10)
