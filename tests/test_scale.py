"""Test query plans when tables are too large to broadcast and one skewed key holds a third of the rows."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape import runtime
from loadshape.columns import FEATURES, LABEL
from loadshape.models import comparison
from loadshape.models.linear import LeastSquares
from loadshape.operators import (
    cleaning,
    forecast,
    revisions,
    scoring,
    shape,
    splits,
    training,
    weather,
)
from loadshape.queries import demand
from loadshape.queries import weather as weather_queries
from loadshape.queries.inputs import FeedTables
from loadshape.sources import feeds
from tests.support import day, settings, values

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def explain_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def make_skewed_df(spark) -> DataFrame:
    """Build combined demand and weather rows, a third of which share one series, zone, station and half-hour."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(240_000, numPartitions=8).select(
        key.alias("series_id"),
        key.cast("string").alias("zone_code"),
        key.cast("string").alias("station"),
        F.date_from_unix_date((key % 5).cast("int")).alias("sett_date"),
        (key % 48 + 1).cast("int").alias("sett_period"),
        F.timestamp_add(
            "SECOND", "id", F.lit("2018-01-01").cast("timestamp_ntz")
        ).alias("valid_at"),
        F.lit(None).cast("timestamp_ntz").alias("date_publ"),
        F.sin("id").alias("dmd"),
    )


SKEWED_JOINS = {
    "peak": lambda df: shape.with_load_shape(df),
    "station": lambda df: weather.reading_means(
        weather.zone_sums(df.withColumn("tmpc", F.col("dmd")), df)
    ),
    "actual": lambda df: scoring.join_actual_demand(
        df, revisions.current_demand(df), "dmd"
    ),
    "temperature": lambda df: training.training_rows(
        df,
        df.groupBy("zone_code", "sett_date", "sett_period").agg(
            F.avg("dmd").alias("tmpc")
        ),
        day("2018-01-01"),
    ),
}


@pytest.mark.parametrize("join", SKEWED_JOINS)
def test_joins_split_skewed_partitions(spark, capsys, join):
    with settings(spark, LARGE_TABLE_CONF):
        df = SKEWED_JOINS[join](make_skewed_df(spark))
        assert len(df.collect()) == 240_000
        joins = re.findall(r"SortMergeJoin\S*", explain_plan(df, capsys))
    assert set(joins) == {"SortMergeJoin(skew=true)"}


def test_missing_weather_uses_hash_join_without_sorting_demand(spark, tables, capsys):
    with settings(spark, LARGE_TABLE_CONF):
        plan = explain_plan(weather_queries.missing_weather(spark, tables), capsys)
    assert re.search(r"ShuffledHashJoin.*sett_date", plan) and not re.search(
        r"Sort \[.*sett_date", plan
    )


def test_gap_fill_does_not_sort_or_shuffle_after_explode(spark, tables, capsys):
    with settings(spark, LARGE_TABLE_CONF):
        after_explode, _ = explain_plan(
            demand.demand_gap_fill(spark, tables), capsys
        ).split("Generate")
    assert not re.search("Sort|Window|Exchange", after_explode)


def test_rejected_rows_filters_before_shuffle(spark, tables, capsys):
    feed_tables = FeedTables(spark, tables)
    with settings(spark, LARGE_TABLE_CONF):
        outcomes = cleaning.weather_outcomes(
            feed_tables.raw(feeds.WEATHER), feed_tables.stations()
        )
        plan = explain_plan(cleaning.rejected_rows(outcomes), capsys)
    assert re.search(r"Filter .*unreadable.*\n.*FileScan.*weather_history", plan)


def test_expand_to_periods_keeps_partitions_balanced_for_skewed_zone(spark):
    peaks = (
        make_skewed_df(spark)
        .filter("pmod(hash(dmd), 20) = 0")
        .withColumn("fetched_on", F.col("sett_date"))
    )
    temps = peaks.groupBy("zone_code", "fetched_on", "sett_date").agg(
        F.avg("dmd").alias("tmpc")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expanded = forecast.expand_to_periods(
            forecast.with_expected_temperature(peaks, temps)
        )
        sizes = [
            n
            for _, n in expanded.groupBy(F.spark_partition_id())
            .agg(F.count("tmpc"))
            .collect()
        ]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_large_date_split_sorts_by_features_within_partitions(spark):
    split_df = comparison.split_by_date(
        make_synthetic_training_df(spark, 600), splits.SplitSettings(rows_per_task=10)
    )
    partitions = split_df.select(*FEATURES).rdd.glom().collect()
    assert (
        len(partitions) == 6
        and sum(map(len, partitions)) == 600
        and all(rows == sorted(rows) for rows in partitions)
    )


def test_split_partition_count_scales_with_row_count(spark):
    split_dfs = [
        splits.split(spark.range(n), splits.SplitSettings(rows_per_task=100))
        for n in (300, 3000)
    ]
    assert [df.rdd.getNumPartitions() for df in split_dfs] == [3, 30]


def make_synthetic_training_df(spark, n: int) -> DataFrame:
    columns = [
        F.pmod(F.hash("id", F.lit(name)), F.lit(50)).alias(name)
        for name in (*FEATURES, LABEL)
    ]
    date = F.date_from_unix_date((F.col("id") % 20).cast("int"))
    return spark.range(n).select("id", date.alias("sett_date"), *columns)


@pytest.mark.parametrize(("n", "tasks"), [(30, 3), (600, 6), (6000, 42)])
def test_learning_sets_use_few_bounded_partitions_and_preserve_splits(spark, n, tasks):
    df = make_synthetic_training_df(spark, n)
    split_settings = splits.SplitSettings(rows_per_task=10)
    split_df = comparison.learning_sets(df, split_settings)
    columns = ("id", "shuffle_rank", "split", "fold")
    assert split_df.rdd.getNumPartitions() == tasks
    assert values(split_df, *columns) == values(
        splits.split(df, split_settings), *columns
    )


def test_fold_scan_prunes_partitions_and_columns(spark, capsys):
    by_fold = comparison.materialize_by_fold(
        spark.range(30).selectExpr("id", "-id AS unused", "int(id % 3) AS fold")
    )
    plan = explain_plan(by_fold.filter("fold = 1").select("id"), capsys)
    assert (
        re.search(r"PartitionFilters: \[.*fold#\d+ = 1", plan) and "unused" not in plan
    )


def test_split_materializes_distinct_rows_as_parquet(spark, capsys):
    plan = explain_plan(splits.split(make_synthetic_training_df(spark, 50)), capsys)
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_scratch_path(
        spark, "anything"
    )


def test_holdout_predictions_are_materialized_as_parquet(spark, capsys):
    split_df = comparison.learning_sets(make_synthetic_training_df(spark, 50))
    scores = comparison.holdout_scores(
        split_df, comparison.fit_models(split_df, {"LR": LeastSquares()})
    )
    assert re.search(r"FileScan parquet.*pred_coeff", explain_plan(scores, capsys))
    assert values(scores, "split", "n_rows") == [
        ("test", 10),
        ("train", 30),
        ("val", 10),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster)


def test_fit_all_caches_input_with_same_partitioning_then_unpersists(spark, capsys):
    df = runtime.checkpoint(make_synthetic_training_df(spark, 50).repartition(3))
    calls = []

    def fit(cached_df: DataFrame) -> None:
        calls.append((explain_plan(cached_df, capsys), cached_df.rdd.glom().collect()))

    comparison.fit_all(df, {"spy": SimpleNamespace(fit=fit)})
    [(plan, partitions)] = calls
    assert "InMemoryTableScan" in plan and partitions == df.rdd.glom().collect()
    assert "InMemoryTableScan" not in explain_plan(df.select("*"), capsys)


def test_cross_validation_shares_cached_input_across_folds(spark, capsys):
    class CacheCheckingLeastSquares(LeastSquares):
        def fit_without(self, train, folds):
            assert "InMemoryTableScan" in explain_plan(train, capsys)
            return super().fit_without(train, folds)

    split_df = comparison.learning_sets(
        make_synthetic_training_df(spark, 100), splits.SplitSettings(folds=2)
    )
    scores = comparison.cross_validate(
        split_df,
        {"LR": CacheCheckingLeastSquares()},
        {"R2": comparison.CV_METRICS["R2"]},
    )
    assert values(scores, "fold", "n_rows") == [(0, 30), (1, 30)]


def test_split_computes_hashes_after_shuffle(spark, capsys):
    after_shuffle, _ = explain_plan(
        splits.split(make_synthetic_training_df(spark, 50)), capsys
    ).split("Exchange", 1)
    assert "AS hash#" in after_shuffle


def test_training_table_does_not_shuffle_derived_columns(spark, capsys):
    with settings(spark, LARGE_TABLE_CONF):
        means_plan = explain_plan(
            SKEWED_JOINS["station"](
                make_skewed_df(spark).drop("sett_date", "sett_period")
            ),
            capsys,
        )
        training_plan = explain_plan(
            SKEWED_JOINS["temperature"](make_skewed_df(spark)), capsys
        )
    assert re.search("Exchange .*zone_code.*valid_at", means_plan) and not re.search(
        "Exchange .*sett_", means_plan
    )
    assert f"AS {LABEL}#" in training_plan.split("Exchange")[0]
