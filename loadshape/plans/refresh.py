"""Refresh a stored training table incrementally instead of rebuilding its full history on every run."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadshape.operators.training import diff_temperatures
from loadshape.plans import tables
from loadshape.plans.merging import Layout
from loadshape.runtime import materialize
from loadshape.sources import store


def refresh_training_table(
    spark: SparkSession,
    table_dir: str,
    stations: DataFrame,
    run_date: dt.date,
    batch: Mapping[str, DataFrame],
    load_id: store.LoadId | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Merge a ``batch`` of new ``demand`` and ``weather`` rows, and return the deduplicated table as of ``run_date``.

    Rewrites only the partitions affected by the new rows, those for the previous and current run dates, and those for
    zones whose ``stations`` changed. A batch is identified by its ``load_id``, or by its contents if none is given, so
    one date can have multiple batches. Replaying an earlier run is a no-op.
    """
    table = tables.training_rows(spark, table_dir, stations, run_date, layout)
    settings = table.stored_settings()
    if not settings or settings["open_day"] <= run_date.isoformat():
        table.apply(load_id, batch)
    elif not table.has_applied(load_id, batch):
        raise ValueError(
            f"the table is already as of {settings['open_day']} and cannot go back to {run_date}"
        )
    return table.read()


def change_stations(
    spark: SparkSession,
    table_dir: str,
    stations: DataFrame,
    run_date: dt.date,
    layout: Layout = Layout(),
) -> DataFrame:
    """Recompute the stored table for a new station list, and return a row-level temperature diff."""
    table = tables.training_rows(spark, table_dir, stations, run_date, layout)
    if not table.stored_settings():
        raise ValueError(f"there is no training table in {table_dir}")
    before = materialize(table.read(), "before-change")
    return diff_temperatures(
        before,
        refresh_training_table(spark, table_dir, stations, run_date, {}, layout=layout),
    )
