"""Access to the archived feed tables and the intermediate results shared by most queries."""

import datetime as dt
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from loadshape.columns import SERIES_KEYS, ZONE_HALF_HOUR_KEYS
from loadshape.models.comparison import learning_sets, standard_models
from loadshape.operators import cleaning, forecast, revisions, shape, training, weather
from loadshape.plans.merging import Layout
from loadshape.runtime import run_concurrently, new_scratch_path, materialize
from loadshape.sources import feeds, replay, store

# Default query dates: the first day of history, and the still incomplete day on which forecasts are made.
HISTORY_START = dt.date(2017, 1, 1)
RUN_DATE = dt.date(2018, 12, 20)
# Every replay load touches every day of history, so finer partitioning would only create more files.
REPLAY_LAYOUT = Layout("month", buckets=2)
COMPARISON_NUM_TREES = 10


def default_comparison_models() -> dict[str, Estimator]:
    """Return the six standard models that the comparison queries use by default, with ten trees per ensemble."""
    return standard_models(COMPARISON_NUM_TREES)


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a new scratch path in the shared folder."""
    return output or new_scratch_path(spark, prefix)


class FeedTables:
    """Reader for a folder containing one raw Parquet table per feed and the two zone lookup tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def raw(self, feed: feeds.Feed) -> DataFrame:
        return self.read(feed.name, feed.schema)

    def replay_folder(self, output: str | None, prefix: str) -> str:
        """Return a folder for tables merged from this archive. Merges are irreversible, so each archive has its own."""
        if output is None:
            return new_scratch_path(self.spark, prefix)
        listing = self.spark.read.load(
            self.path("*"), "binaryFile", recursiveFileLookup=True
        )
        return f"{output}/archive-{store.fingerprint(listing.drop('content'))}"

    def land(self, folder: str) -> feeds.FeedFolders:
        """Write the five feeds under ``folder`` in their source file formats."""
        jobs = [
            partial(
                replay.write_feed_files, self.raw(feed), feed, f"{folder}/{feed.name}"
            )
            for feed in feeds.ALL_FEEDS
        ]
        return feeds.FeedFolders(
            *run_concurrently(self.spark, jobs), replay.COMPLETE_DELIVERY
        )

    def raw_settled(self) -> DataFrame:
        return self.read("final_demand", feeds.SETTLED_SCHEMA)

    def stations(self) -> DataFrame:
        return self.read(
            "zone_stations", "station string, zone_code string, population bigint"
        )

    def cities(self) -> DataFrame:
        return self.read(
            "zone_cities", "city string, zone_code string, population bigint"
        )

    def demand(self) -> DataFrame:
        return cleaning.clean_demand(self.raw(feeds.DEMAND))

    def current_demand(self) -> DataFrame:
        return revisions.current_demand(self.demand())

    def readings(self) -> DataFrame:
        """Return all stations' cleaned readings. Zone mapping drops unlisted stations later, saving a join here."""
        return cleaning.clean_readings(self.raw(feeds.WEATHER))

    def reading_means(self) -> DataFrame:
        return weather.reading_means(
            weather.zone_sums(self.readings(), self.stations())
        )

    def half_hour_means(self) -> DataFrame:
        return weather.half_hour_means(self.reading_means())

    def forecast_means(self) -> DataFrame:
        cities = self.cities()
        return weather.forecast_means(
            cleaning.clean_weather_forecast(self.raw(feeds.WEATHER_FORECAST), cities),
            cities,
        )

    def day_ahead(self) -> DataFrame:
        return cleaning.clean_day_ahead(self.raw(feeds.DAY_AHEAD))

    def peaks(self) -> DataFrame:
        return cleaning.clean_peaks(self.raw(feeds.PEAKS))

    def forecast_features(self, peaks: DataFrame | None = None) -> DataFrame:
        """Build features from the day-ahead forecasts and ``peaks``, which defaults to all published peaks."""
        peaks = self.peaks() if peaks is None else peaks
        return forecast.build_forecast_features(
            peaks, shape.day_ahead_shape(self.day_ahead()), self.forecast_means()
        )

    def training(self, run_date: dt.date) -> DataFrame:
        """Build the training table.

        Demand is scanned once for peaks and again for rows, so it is materialized first, concurrently with weather.
        """
        demand_df = self.demand().select(*SERIES_KEYS, *ZONE_HALF_HOUR_KEYS, "dmd")
        weather_df = self.reading_means().select(*ZONE_HALF_HOUR_KEYS, "tmpc")
        demand_df, weather_df = run_concurrently(
            self.spark,
            [partial(materialize, df, "parsed") for df in (demand_df, weather_df)],
        )
        # Force a sort-merge join: millions of means fit in a file small enough for Spark to broadcast it.
        return training.training_rows(demand_df, weather_df.hint("merge"), run_date)

    def learning_sets(self, run_date: dt.date) -> DataFrame:
        return learning_sets(self.training(run_date))
