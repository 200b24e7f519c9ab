"""Tests for the histogram-based tree learners used on large tables, run on small synthetic datasets."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from loadshape.columns import FEATURES, LABEL
from loadshape.models import (
    binned_boosting,
    binned_forest,
    comparison,
    histograms,
    mllib,
)
from loadshape.models.extra_trees import AveragedTreesModel
from loadshape.runtime import checkpoint
from tests.support import r2, settings
from tests.test_models import (
    reference_tree_predictions,
    make_synthetic_data,
    predictions,
    make_training_df,
)

LARGE_DATA_CONF = {
    mllib.MLLIB_ROWS: "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
}


@pytest.mark.parametrize("bins", [50, 366])
def test_histogram_tree_matches_exhaustive_search(spark, monkeypatch, bins):
    monkeypatch.setattr(histograms, "LEAVES_AT_ONCE", 2)
    monkeypatch.setattr(histograms, "BLOCKS_AT_ONCE", 1)
    x, y = make_synthetic_data(360)
    x[:, 6] = np.argsort(np.argsort(y + x[:, 6] / 100)) * min(bins, 360) // 360
    with settings(spark, LARGE_DATA_CONF):
        binned = histograms.BinnedRows(
            make_training_df(spark, x, y, fold=0 * y),
            FEATURES,
            bins,
            0,
            lambda *block: block,
        )
        splits, leaf_values = binned.grow(
            1,
            4,
            lambda tree, bin_ids, row_values: (
                bin_ids,
                np.ones(bin_ids.shape[1]),
                row_values[0],
            ),
        )
    tree = splits._replace(threshold=binned.edges[tuple(splits)]).tree(0)
    np.testing.assert_allclose(
        binned.unit * leaf_values[0, tree.leaves(x.T)],
        reference_tree_predictions(x, y, np.ones(360), 4),
    )


def test_bootstrap_samples_are_poisson_and_independent():
    rng = np.random.default_rng(0)
    row_seeds = rng.integers(2**32, size=100_000)
    salts = rng.integers(2**32, size=(10, 2), dtype=np.uint32)
    counts = np.array(
        [binned_forest.bootstrap_counts(row_seeds, salt) for salt in salts]
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose((counts == 0).mean(axis=1), 1 / np.e, atol=0.01)
    np.testing.assert_allclose(np.cov(counts), np.eye(10), atol=0.03)


def test_random_forest_on_large_table_is_full_size_and_deterministic(spark):
    x, y = make_synthetic_data(3000)
    df = checkpoint(make_training_df(spark, x, y))
    forest = mllib.RandomForest(trees=10)
    with settings(spark, {mllib.MLLIB_ROWS: "1999"}):
        model, refit_model = (forest.fit(df.filter("id < 2000")) for _ in range(2))
        assert forest.learner_for(df.filter("id < 1999")) is forest.by_row
    assert isinstance(model, AveragedTreesModel) and model.arrays["value"].shape == (
        10,
        2**12,
    )
    assert len({tree.tobytes() for tree in model.arrays["threshold"]}) == 10
    np.testing.assert_equal(refit_model.arrays, model.arrays)
    predicted = predictions(model, df)
    assert (
        r2(y[2000:], predicted[2000:]) > 0.98
        and y.min() <= predicted.min()
        and predicted.max() <= y.max()
    )


def test_binned_training_rejects_null_labels(spark):
    df = make_training_df(spark, *make_synthetic_data(20)).withColumn(
        LABEL, F.when(F.col("id") > 0, F.col(LABEL))
    )
    with settings(spark, LARGE_DATA_CONF), pytest.raises(
        PythonException, match="cannot learn from null"
    ):
        mllib.bagging().fit(df)


def test_boosting_on_aggregated_rows_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(binned_boosting, "TREES_PER_REWRITE", 2)
    x, y = make_synthetic_data(600)
    x[300:] = x[:300]
    df = make_training_df(spark, x, y)
    boosting = mllib.gradient_boosting(trees=5)
    with settings(spark, LARGE_DATA_CONF):
        model = boosting.fit(df)
    assert isinstance(model, binned_boosting.AdditiveTreesModel)
    np.testing.assert_allclose(
        predictions(model, df), predictions(boosting.fit(df), df), rtol=1e-9
    )


@pytest.mark.parametrize("build", [mllib.RandomForest, mllib.gradient_boosting])
def test_jointly_trained_folds_do_not_leak_held_out_labels(spark, build):
    x, y = make_synthetic_data(300)
    fold = np.arange(300) % 3
    learner = build(trees=2, depth=2).binned
    df = checkpoint(make_training_df(spark, x, y, fold=fold))
    baseline_models = learner.fit_without(df, [0, 1])
    perturbed_models = learner.fit_without(
        df.withColumn(LABEL, F.expr(f"if(fold = 0, 50, {LABEL})")), [0, 1]
    )
    np.testing.assert_allclose(
        predictions(perturbed_models[0], df), predictions(baseline_models[0], df)
    )
    assert predictions(perturbed_models[1], df).mean() > 10


def test_cross_validation_on_large_table_shares_passes_across_folds(spark, monkeypatch):
    tree_counts = []
    original_grow = histograms.BinnedRows.grow
    monkeypatch.setattr(
        histograms.BinnedRows,
        "grow",
        lambda *args: tree_counts.append(args[1]) or original_grow(*args),
    )
    df = make_training_df(
        spark, *make_synthetic_data(300), fold=np.arange(300) % 3
    ).withColumn("split", F.lit("train"))
    models = {
        "forest": mllib.RandomForest(trees=2, depth=2),
        "boosting": mllib.gradient_boosting(trees=2, depth=2),
    }
    with settings(spark, LARGE_DATA_CONF):
        scores = comparison.cross_validate(
            df, models, {"R2": comparison.CV_METRICS["R2"]}
        ).collect()
    assert sorted(tree_counts) == [3, 3, 6]
    assert len(scores) == 6 and all(
        row["n_rows"] == 100 and row["value"] > 0.3 for row in scores
    )
