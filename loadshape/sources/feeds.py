"""File formats and fixed schemas of the five landed feeds.

Source records do not identify their file, series or fetch date. These tags are either prepended to each line or encoded
in the file's folder names. All source fields are read as strings, so headers, footers and malformed lines are passed
through as rows for the cleaning operators to handle.
"""

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadshape.sources import lines

# By default, Spark starts a task for every folder that it lists and for every 32 files, however small they are.
FILE_TASKS_PER_CORE = 8

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def max_file_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks for listing or reading a delivery's files."""
    return FILE_TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def scan_files(
    spark: SparkSession, paths: str | list[str], file_format: str
) -> DataFrame:
    """Scan ``paths`` recursively, capping file listing parallelism unless the session already configures it."""
    with _listing_lock:
        if was_unset := spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(_LISTING_PARALLELISM_KEY, max_file_tasks(spark))
        try:
            return spark.read.load(paths, file_format, recursiveFileLookup=True)
        finally:
            if was_unset:
                spark.conf.unset(_LISTING_PARALLELISM_KEY)


@dataclass(frozen=True)
class DeliveryOptions:
    """Options describing how feed files are delivered.

    If ``tagged`` is false, lines are unmodified source records under folders such as ``series_id=7/file_id=12``.
    A ``complete`` delivery is a full snapshot of the feed, so stored rows missing from it are deleted.
    """

    tagged: bool = True
    complete: bool = False


@dataclass(frozen=True)
class Feed:
    name: str
    schema: str
    file_format: str = "csv"
    headed: bool = False
    tags: tuple[str, ...] = ()

    def read(
        self, spark: SparkSession, paths: str | Sequence[str], tagged: bool = True
    ) -> DataFrame:
        """Read ``paths`` recursively in a single scan and parse the files with :mod:`loadshape.sources.lines`."""
        paths = [paths] if isinstance(paths, str) else list(paths)
        return self._rows(scan_files(spark, paths, "text"), tagged).coalesce(
            max_file_tasks(spark)
        )

    def stream(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int | None = None,
        tagged: bool = True,
    ) -> DataFrame:
        """Stream rows from files as they arrive under ``folder``. Each file must have a new name."""
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # By default Spark skips files over a week older than the newest one, but late deliveries must be processed.
        options = {"maxFileAge": "36500d", "recursiveFileLookup": True, **rate_limit}
        return self._rows(spark.readStream.load(folder, "text", **options), tagged)

    def _rows(self, raw_df: DataFrame, tagged: bool) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        text = F.col("text")
        lines_df = raw_df.select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")
        ).filter(text != "")
        if self.file_format == "json":
            return lines.parse_json_lines(lines_df, schema)
        if self.headed:
            lines_df = lines_df.filter(
                ~text.startswith(f"{schema.names[0]},") | text.rlike("[0-9]")
            )
        return (
            lines.parse_tagged_csv
            if tagged or not self.tags
            else lines.parse_untagged_csv
        )(lines_df, schema, self.tags)


DEMAND = Feed(
    "demand_history",
    "file_id bigint, series_id bigint, record_type string, sett_date string, sett_period string, zone_code string,"
    " date_publ string, dmd string",
    tags=("file_id", "series_id"),
)
WEATHER = Feed(
    "weather_history",
    "station string, valid_at string, lon string, lat string, tmpc string",
    headed=True,
)
WEATHER_FORECAST = Feed(
    "weather_forecast",
    "city string, fetched_on date,"
    " daily array<struct<fct_date: string, mean_temp: double, max_temp: double, min_temp: double, precip: double>>",
    file_format="json",
)
DAY_AHEAD = Feed(
    "day_ahead_forecast",
    "series_id bigint, zone_code string, fetched_on date, doc_ref string, sett_date string, sett_period string,"
    " quantity string",
    tags=("series_id", "zone_code", "fetched_on"),
)
PEAKS = Feed(
    "peak_forecast",
    "series_id bigint, fetched_on date, type_dmd string, sett_date string, sett_period string, id_boundary string,"
    " date_publ string, dmd_pk string",
    tags=("series_id", "fetched_on"),
)
ALL_FEEDS = (DEMAND, WEATHER, WEATHER_FORECAST, DAY_AHEAD, PEAKS)

# Settled demand is delivered as a typed table rather than as raw text files.
SETTLED_SCHEMA = "series_id bigint, sett_date date, sett_period int, zone_code string, date_publ timestamp_ntz, dmd double"


@dataclass(frozen=True)
class FeedFolders:
    """The landing folder of each feed, in fields named after the feeds, and the delivery options."""

    demand_history: str
    weather_history: str
    weather_forecast: str
    day_ahead_forecast: str
    peak_forecast: str
    delivery: DeliveryOptions = DeliveryOptions()

    @classmethod
    def below(
        cls, root: str, delivery: DeliveryOptions = DeliveryOptions()
    ) -> "FeedFolders":
        """Build the default layout, with one subfolder of ``root`` per feed."""
        return cls(
            **{feed.name: f"{root}/{feed.name}" for feed in ALL_FEEDS},
            delivery=delivery,
        )

    def of(self, feed: Feed) -> str:
        return getattr(self, feed.name)
