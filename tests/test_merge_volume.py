"""Tests for the shuffle count and storage footprint of merges. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from loadshape.plans.refresh import change_stations, refresh_training_table
from loadshape.runtime import create_small_df
from loadshape.sources import feeds, replay, store
from loadshape.sources.journal import Journal
from tests.support import day, values
from tests.test_restarts import demand, readings
from tests.test_scale import explain_plan


@pytest.mark.parametrize(
    ("n_rows", "n_cells", "shuffled"),
    [(50_000, 3, False), (50, 3, True), (50_000, 65, True)],
)
def test_publishing_shuffles_only_to_avoid_small_files(
    spark, folder, capsys, monkeypatch, n_rows, n_cells, shuffled
):
    plans, original_replace = [], store.replace_cells
    monkeypatch.setattr(
        store,
        "replace_cells",
        lambda *args: plans.append(explain_plan(args[0], capsys))
        or original_replace(*args),
    )
    df = spark.range(n_rows).select(
        "id", F.xxhash64("id").alias("noise"), (F.col("id") % n_cells).alias("cell")
    )
    with Journal(spark, folder).change() as transaction:
        transaction.replace(
            "table", df, ["cell"], [f"cell={partition}" for partition in range(n_cells)]
        )
    assert ["Exchange" in plan for plan in plans] == [shuffled]
    assert sorted(pq.read_table(f"{folder}/table")["id"].to_pylist()) == list(
        range(n_rows)
    )
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in Path(folder).rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}


def test_change_stations_keeps_previous_snapshot_in_columnar_format(
    spark, folder, capsys
):
    old_stations_df, new_stations_df = (
        create_small_df(spark, [(name, "Z")], "station string, zone_code string")
        for name in "AB"
    )
    landed_feeds = {
        "demand": demand(spark, ("20180101", 1, "20180101", "4")),
        "weather": readings(spark, ("2018-01-01 00:00", "1")),
    }
    refresh_training_table(
        spark, folder, old_stations_df, day("2018-02-01"), landed_feeds
    )
    changes_df = change_stations(spark, folder, new_stations_df, day("2018-02-01"))
    assert "ExistingRDD" not in explain_plan(changes_df, capsys)
    assert values(changes_df, "tmpc_before", "change") == [(1.0, "removed")]


def test_stream_replay_writes_compressed_files_and_preserves_rows(spark, folder):
    archived_df = demand(
        spark, *(("20180101", period, "20180101", "1") for period in range(1, 49))
    )
    replay.replay_as_stream(archived_df, feeds.DEMAND, folder)
    assert {file.suffix for file in Path(folder).rglob("part-*")} == {".gz"}
    assert values(feeds.DEMAND.read(spark, folder), *archived_df.columns) == values(
        archived_df
    )


def test_write_feed_files_avoids_partitioned_write_sort(spark, folder, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    archived_df = demand(
        spark, *(("20180101", period, "20180101", "1") for period in range(1, 49))
    )
    batch_dfs = [
        feeds.DEMAND.read(spark, str(p))
        for p in Path(
            replay.write_feed_files(archived_df, feeds.DEMAND, folder, 3)
        ).iterdir()
    ]
    batches = [values(batch_df, *archived_df.columns) for batch_df in batch_dfs]
    assert (
        len(batches) == 3
        and all(batches)
        and sorted(row for batch in batches for row in batch) == values(archived_df)
    )
