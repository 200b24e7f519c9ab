"""Test persisted tables with late-arriving data, reruns and mid-job failures. All data is synthetic."""

import datetime as dt
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadshape.operators import training, weather
from loadshape.operators.calendar import with_calendar_features
from loadshape.plans.refresh import change_stations, refresh_training_table
from loadshape.queries import training as training_queries
from loadshape.runtime import create_small_df
from loadshape.sources import feeds, store
from tests.support import data_files, day, settings, values


class SimulatedCrash(Exception):
    pass


def stop(*args, **kwargs):
    raise SimulatedCrash


def demand(spark, *records, series=(7,), zone="Z"):
    """Build a raw demand DataFrame from ``(date, period, publication date, demand)`` tuples."""
    rows = [
        (1, s, "INDO", d, str(p), zone, f"{pub_date}000000", dmd)
        for d, p, pub_date, dmd in records
        for s in series
    ]
    return create_small_df(spark, rows, feeds.DEMAND.schema)


def readings(spark, *records, station="A"):
    return create_small_df(
        spark,
        [(station, time, "0", "0", tmpc) for time, tmpc in records],
        feeds.WEATHER.schema,
    )


def test_late_reading_or_station_change_rewrites_only_affected_partitions(
    spark, folder
):
    def make_stations_df(*pairs):
        return create_small_df(spark, pairs, "station string, zone_code string")

    def track_rewrites(action):
        files_before = data_files(f"{folder}/current")
        return action(), len(files_before - data_files(f"{folder}/current"))

    records = [("20180101", period, "20180101", "4") for period in (1, 2, 3)]
    run_date = day("2018-02-01")
    stations = make_stations_df(("A", "Z"), ("C", "Y"))
    initial_batch = {
        "demand": demand(spark, *records).union(
            demand(spark, records[0], series=[8], zone="Y")
        ),
        "weather": readings(spark, ("2018-01-01 00:00", "1"))
        .union(
            readings(
                spark, ("2018-01-01 00:00", "2"), ("2018-01-01 01:00", "3"), station="B"
            )
        )
        .union(readings(spark, ("2018-01-01 00:00", "9"), station="C")),
    }
    assert (
        refresh_training_table(spark, folder, stations, run_date, initial_batch).count()
        == 2
    )
    late_batch = {"weather": readings(spark, ("2018-01-01 00:30", "5"))}
    assert track_rewrites(
        lambda: refresh_training_table(
            spark, folder, stations, run_date, late_batch
        ).count()
    ) == (3, 1)

    changes, n_files = track_rewrites(
        lambda: change_stations(
            spark, folder, make_stations_df(("B", "Z"), ("C", "Y")), run_date
        )
    )
    assert n_files == 1
    assert values(
        changes, "series_id", "sett_period", "tmpc_before", "tmpc_after", "change"
    ) == [
        (7, 1, 1, 2, "changed"),
        (7, 2, 5, None, "removed"),
        (7, 3, None, 3, "added"),
        (8, 1, 9, 9, "same"),
    ]


def test_split_by_date_write_is_idempotent(spark, request, folder):
    sizes = [
        training_queries.split_by_date(
            spark, request.getfixturevalue("tables"), output=folder
        )
        for _ in range(2)
    ]
    assert sizes[1].agg(F.sum("n_rows")).first()[0] == len(
        request.getfixturevalue("by_sql")("training_table")
    )


def test_save_run_sorts_rows_and_overwrites_only_its_partition(spark, folder):
    df = spark.range(5000).repartition(5)
    store.save_run(df.limit(3), folder, day("2018-01-01"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _ in range(2):
            store.save_run(
                df, folder, day("2018-01-01") + dt.timedelta(1), order_by=["id"]
            )
    files = sorted(Path(folder, "run_date=2018-01-02").glob("*.parquet"))
    assert len(files) > 1
    assert [n for file in files for n in pq.read_table(file)["id"].to_pylist()] == list(
        range(5000)
    )
    assert spark.read.parquet(folder).count() == 5003
