"""Tests for ingesting landed files. All lines are synthetic, and some are intentionally malformed."""

import json

import pytest
from loadshape.runtime import create_small_df
from loadshape.sources import feeds, replay
from tests.support import settings, values, write_lines

JANUARY_LINES = [
    "1,7,HDR,DEMAND",
    "1,7,INDO,20180101,1,N,20180101003000.0,24000",
    '1,7,,20180101 , 2,,2.018E13,"1,204"',
    "1,7,ITSDO,20180101,1,N,20180101003000,99000",
    "1,7,INDO,20180132,1,N,20180101003000,1",
    "1,7,INDO,20180101,51,N,20180101003000,1",
    "1,7,<html>Feed not ready</html>",
    "1,7,FTR,6",
]


@pytest.mark.parametrize(
    "feed", [feeds.DEMAND, feeds.WEATHER], ids=lambda feed: feed.name
)
def test_archived_rows_round_trip_through_replayed_files(spark, folder, feed):
    field_values = [None, "", " padded ", "a,b", "ends,", 'say "x"', '"', "back\\slash"]
    field_values += ["two\nlines", "a\r\nb", "#note", "é" * 9000]
    tags, n_fields = ((1, 2), 6) if feed is feeds.DEMAND else ((), 5)
    rows = [(*tags, *[value] * n_fields) for value in field_values] + [
        (*tags, "short", *[None] * (n_fields - 1))
    ] * 2
    archived_df = create_small_df(spark, rows, feed.schema)
    assert values(
        feed.read(
            spark, replay.write_feed_files(archived_df, feed, folder, deliveries=3)
        ).drop("line")
    ) == values(archived_df)


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    write_lines(tmp_path / "a.csv", JANUARY_LINES * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        raw_df = feeds.DEMAND.read(spark, str(tmp_path))
        assert (
            raw_df.rdd.getNumPartitions() > 2
            and raw_df.count() == len(JANUARY_LINES) * 500
        )


def test_listing_and_read_tasks_are_capped_for_many_small_files(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    max_tasks = 8 * sc.defaultParallelism
    for series in range(2 * max_tasks):
        write_lines(
            tmp_path / f"series_id={series}" / "file_id=1" / "sent.csv",
            ["INDO,20180101,1,N,,1"],
        )
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        sc.setLocalProperty("spark.jobGroup.id", "listing")
        raw_df = feeds.DEMAND.read(spark, str(tmp_path), tagged=False)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert raw_df.rdd.getNumPartitions() == max_tasks
    [listing_job_id] = tracker.getJobIdsForGroup("listing")
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in tracker.getJobInfo(listing_job_id).stageIds
    ] == [max_tasks]
    assert values(raw_df, "series_id") == list(zip(range(2 * max_tasks)))
