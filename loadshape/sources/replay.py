"""Replay archived feed tables as deliveries, to rebuild stored tables using the same jobs as live ingestion."""

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.functions import parsing
from loadshape.runtime import run_concurrently
from loadshape.sources.feeds import DEMAND, WEATHER, DeliveryOptions, Feed
from loadshape.sources.folders import FileSystem
from loadshape.sources.lines import ESCAPES
from loadshape.sources.store import fingerprint

LINES_PER_FILE = 50_000
COMPLETE_DELIVERY = DeliveryOptions(complete=True)

# RFC 4180 quoting. Leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_feed_files(
    df: DataFrame,
    feed: Feed,
    folder: str,
    deliveries: int = 1,
    compressed: bool = False,
) -> str:
    """Write archived rows unchanged under ``folder`` in the feed's file format, and return the output path.

    Each attempt writes to a hidden staging folder, which is renamed to the content fingerprint once complete. This
    makes an interrupted replay safe to retry and keeps different datasets from being confused. With multiple
    ``deliveries``, rows are hash-partitioned across that many subfolders, regardless of time order.
    """
    fs = FileSystem(df.sparkSession, folder)
    get_output_path = cache(lambda: f"{folder}/{fingerprint(df)}")
    if fs.exists(folder) and fs.exists(get_output_path()):
        return get_output_path()
    if feed.file_format == "json":
        columns, file_format, options = df.columns, "json", {}
    elif feed.headed:
        columns, file_format, options = (
            _escape_columns(df),
            "csv",
            {**_CSV_DIALECT, "header": True},
        )
    else:
        columns, file_format, options = [to_tagged_csv_line(df)], "text", {}
    if compressed:
        options |= _FAST_GZIP
    staging_dir = f"{folder}/_{uuid.uuid4().hex}"
    dfs_by_path = {staging_dir: df}
    if deliveries > 1:
        # A single partitioned write would sort, and so spill, all of a task's rows. A scan per delivery buffers none.
        bucket = _delivery_bucket([F.struct(*df.columns)], deliveries)
        dfs_by_path = {
            f"{staging_dir}/delivery={index}": df.filter(bucket == index)
            for index in range(deliveries)
        }
    writes = [
        partial(
            delivery_df.select(*columns).write.save,
            path,
            file_format,
            maxRecordsPerFile=LINES_PER_FILE,
            **options,
        )
        for path, delivery_df in dfs_by_path.items()
    ]
    run_concurrently(df.sparkSession, [*writes, get_output_path])
    fs.rename(staging_dir, get_output_path())
    return get_output_path()


def replay_as_stream(
    df: DataFrame, feed: Feed, folder: str, min_batches: int = 3
) -> DataFrame:
    """Write archived rows under ``folder`` and stream them back out of order, in at least ``min_batches`` batches."""
    spark = df.sparkSession
    landing_path = write_feed_files(df, feed, folder, min_batches, compressed=True)
    num_files = len(
        spark.read.text(landing_path, recursiveFileLookup=True).inputFiles()
    )
    return feed.stream(
        spark,
        landing_path,
        files_per_batch=max(1, (num_files - 1) // max(1, min_batches - 1)),
    )


def split_into_loads(
    df: DataFrame, key_column: str, num_loads: int = 3
) -> list[DataFrame]:
    """Hash-partition rows into ``num_loads`` loads by ``key_column``, such as a file ID."""
    return [
        df.filter(_delivery_bucket([F.col(key_column)], num_loads) == index)
        for index in range(num_loads)
    ]


def split_by_arrival_date(
    df: DataFrame, feed: Feed, days: Sequence[dt.date]
) -> dict[dt.date, DataFrame]:
    """Assign each row to the first of ``days`` on or after its publication date, falling back to the last day."""
    timestamps_by_feed = {
        DEMAND: parsing.parse_compact_timestamp("date_publ"),
        WEATHER: parsing.parse_iso_timestamp("valid_at"),
    }
    publication_date = timestamps_by_feed.get(feed, F.col("fetched_on")).cast("date")
    arrival_date = F.coalesce(
        *(F.when(publication_date <= day, day) for day in days[:-1]), F.lit(days[-1])
    )
    return {day: df.filter(arrival_date == day) for day in days}


def to_tagged_csv_line(df: DataFrame) -> Column:
    """Serialize each row as a CSV line without trailing commas, matching the source's control records."""
    return F.rtrim(F.to_csv(F.struct(*_escape_columns(df)), _CSV_DIALECT), F.lit(","))


def _escape_columns(df: DataFrame) -> list[Column]:
    columns = []
    for name, dtype in df.dtypes:
        value = F.col(name)
        for character, escape in ESCAPES.items() if dtype == "string" else ():
            value = F.replace(value, F.lit(character), F.lit(escape))
        columns.append(value.alias(name))
    return columns


def _delivery_bucket(columns: Sequence[Column], deliveries: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(deliveries))
