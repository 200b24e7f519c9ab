"""Training tables and their splits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.operators import cleaning, splits, training
from loadshape.queries.inputs import RUN_DATE, FeedTables, resolve_output_folder
from loadshape.runtime import checkpoint
from loadshape.sources import store


def training_table(
    spark: SparkSession,
    tables: str,
    run_date: dt.date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Build and save the training table: load shape per demand row, with peak, temperature, holiday and date fields."""
    training_df = FeedTables(spark, tables).training(run_date)
    return store.save_run(
        training_df, resolve_output_folder(spark, output, "training"), run_date
    )


def training_table_collapsed(
    spark: SparkSession,
    tables: str,
    run_date: dt.date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Build and save a training table deduplicated to exactly one row per series and half-hour."""
    feed_tables = FeedTables(spark, tables)
    training_df = training.build_deduplicated_rows(
        feed_tables.current_demand(), feed_tables.half_hour_means(), run_date
    )
    return store.save_run(
        training_df,
        resolve_output_folder(spark, output, "training-collapsed"),
        run_date,
    )


def training_table_local_time(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Build the deduplicated training table, correcting for daylight saving time in the weather join."""
    feed_tables = FeedTables(spark, tables)
    return training.build_local_time_rows(
        feed_tables.current_demand(), feed_tables.half_hour_means(), run_date
    )


def training_table_final(
    spark: SparkSession,
    tables: str,
    run_date: dt.date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Build and save a training table from settled rather than initial demand."""
    feed_tables = FeedTables(spark, tables)
    training_df = training.training_rows(
        cleaning.clean_settled(feed_tables.raw_settled()),
        feed_tables.reading_means(),
        run_date,
    )
    return store.save_run(
        training_df, resolve_output_folder(spark, output, "training-settled"), run_date
    )


def system_training_table(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Build a system-wide training table as a single series, using the mean temperature of all listed stations."""
    feed_tables = FeedTables(spark, tables)
    return training.build_system_rows(
        feed_tables.current_demand(),
        feed_tables.readings(),
        feed_tables.stations(),
        run_date,
    )


def split_rows(
    spark: SparkSession,
    tables: str,
    run_date: dt.date = RUN_DATE,
    settings: splits.SplitSettings = splits.SplitSettings(),
    output: str | None = None,
) -> DataFrame:
    """Shuffle the training rows and save them as train, validation and test splits of exact sizes, with folds."""
    splits_df = splits.split(FeedTables(spark, tables).training(run_date), settings)
    return store.save_partitioned_run(
        splits_df,
        resolve_output_folder(spark, output, "row-split"),
        run_date,
        "split",
        splits.SPLITS,
    )


def split_by_date(
    spark: SparkSession,
    tables: str,
    run_date: dt.date = RUN_DATE,
    settings: splits.SplitSettings = splits.SplitSettings(),
    output: str | None = None,
) -> DataFrame:
    """Save the training rows as three splits with disjoint dates, and return each date's counts and split."""
    splits_df = splits.assign_splits_by_date(
        checkpoint(FeedTables(spark, tables).training(run_date)), settings
    )
    return (
        store.save_partitioned_run(
            splits_df,
            resolve_output_folder(spark, output, "date-split"),
            run_date,
            "split",
            splits.SPLITS,
        )
        .groupBy("sett_date", "split")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("series_id").alias("n_series"),
        )
        .select("sett_date", "n_rows", "n_series", "split")
    )
