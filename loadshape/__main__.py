"""CLI entry point for the daily job. Run ``python -m loadshape --help``, or pass this file to ``spark-submit``."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadshape.models.comparison import STANDARD_MODELS, all_models
from loadshape.operators.splits import SEED, SplitSettings
from loadshape.plans import daily
from loadshape.plans.selection import Contest
from loadshape.sources.feeds import ALL_FEEDS, DeliveryOptions, FeedFolders
from loadshape.sources.zones import SettingsError

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadshape", description="Forecast half-hourly demand for the next two weeks."
    )
    feed_names = ", ".join(feed.name for feed in ALL_FEEDS)
    parser.add_argument(
        "--run-date",
        required=True,
        type=dt.date.fromisoformat,
        help="the unfinished day, YYYY-MM-DD",
    )
    parser.add_argument(
        "--landing", required=True, help=f"the folder with the subfolders {feed_names}"
    )
    parser.add_argument(
        "--stations",
        required=True,
        help="the list of station, zone_code and population",
    )
    parser.add_argument(
        "--cities", required=True, help="the list of city, zone_code and population"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder of the job's tables; use the same one every day",
    )
    parser.add_argument(
        "--models",
        nargs="+",
        default=STANDARD_MODELS,
        help="the names of the models to compare",
    )
    parser.add_argument(
        "--trees", type=int, help="trees per ensemble, in place of their full sizes"
    )
    parser.add_argument("--folds", type=int, default=10, help="cross-validation folds")
    parser.add_argument("--seed", type=int, default=SEED, help="the seed of the split")
    parser.add_argument(
        "--start",
        type=dt.date.fromisoformat,
        help="the first day of history to learn from",
    )
    parser.add_argument(
        "--untagged",
        action="store_true",
        help="files are as sent, with tags in their folder names",
    )
    parser.add_argument(
        "--stored-winner",
        action="store_true",
        help="forecast with the newest stored model",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    spark = (
        SparkSession.builder.appName("loadshape")
        .config(map=SESSION_CONFIG)
        .getOrCreate()
    )
    available_models = all_models(args.trees)
    if unknown_models := set(args.models) - set(available_models):
        parser.error(
            f"unknown models {sorted(unknown_models)}: choose from {', '.join(available_models)}"
        )
    models = {
        name: model for name, model in available_models.items() if name in args.models
    }
    model_selection = Contest(
        models, split=SplitSettings(folds=args.folds, seed=args.seed)
    )
    settings = daily.Settings(
        args.stations, args.cities, model_selection, history_start=args.start
    )
    landing = FeedFolders.below(args.landing, DeliveryOptions(tagged=not args.untagged))
    job = daily.forecast_from_stored if args.stored_winner else daily.run_forecast
    try:
        forecast = job(spark, args.run_date, landing, settings, args.output)
    except SettingsError as error:
        parser.error(str(error))
    daily.store_totals(forecast, args.run_date, args.output)
    print(f"{forecast.count()} rows in {args.output}/forecast/run_date={args.run_date}")


if __name__ == "__main__":
    main()
