"""Test each model on small synthetic datasets against a reference solution or its optimality conditions."""

import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.columns import FEATURES, LABEL, PREDICTION
from loadshape.models import extra_trees, mllib
from loadshape.models.ada_boost import AdaBoost
from loadshape.models.extra_trees import ExtraTrees
from loadshape.models.linear import LeastSquares, fit_per_series
from loadshape.models.passes import RowBlocks
from loadshape.models.trees import Splits
from loadshape.operators.forecast import predict_demand
from loadshape.runtime import run_concurrently
from tests.support import least_squares, r2, settings


def make_synthetic_data(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate features (``id_hol`` is constant) and load shape labels with evening and workday morning peaks."""
    rng = np.random.default_rng(seed)
    period = rng.integers(1, 49, n)
    dow = rng.integers(0, 7, n)
    doy = rng.integers(1, 37, n) * 10
    tmpc = rng.integers(-5, 25, n)
    x = np.column_stack(
        [period, 0 * dow, dow, doy, doy // 31 + 1, rng.integers(1, 40, n) * 250, tmpc]
    ).astype(float)
    peaks = 0.25 * np.exp(-(((period - 18) / 5) ** 2)) * (dow < 5) + 0.45 * np.exp(
        -(((period - 36) / 5) ** 2)
    )
    return x, 0.55 + peaks - 0.003 * tmpc + rng.normal(0, 0.005, n)


def make_training_df(
    spark, x: np.ndarray, y: np.ndarray, **extra_columns: np.ndarray
) -> DataFrame:
    columns = {
        "id": np.arange(len(y)),
        **dict(zip(FEATURES, x.T)),
        LABEL: y,
        **extra_columns,
    }
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame(columns))
    ).repartition(3)


def predictions(model, df: DataFrame) -> np.ndarray:
    return model.transform(df).toPandas().sort_values("id")[PREDICTION].to_numpy()


def test_least_squares_assigns_zero_weight_to_constant_features(spark):
    x, y = make_synthetic_data(500)
    x[:, 5] = 4321.1
    df = make_training_df(spark, x, y)
    model = LeastSquares().fit(df)
    np.testing.assert_allclose(
        model.coefficients, least_squares(x, y), rtol=1e-8, atol=1e-14
    )
    assert model.coefficients[2] == model.coefficients[6] == 0
    assert model.arrays["r2"] == pytest.approx(r2(y, predictions(model, df)))


def test_least_squares_handles_collinear_features(spark):
    x, y = make_synthetic_data(5000)
    x[:, 4], x[:, 5] = x[:, 3] * 0.1 + 7, 4321.1 - 0.3 * x[:, 0]
    df = make_training_df(spark, x, y)
    coefs = least_squares(x, y)
    np.testing.assert_allclose(
        predictions(LeastSquares().fit(df), df), coefs[0] + x @ coefs[1:], rtol=1e-7
    )


def test_fit_per_series_minimizes_mse_even_for_short_series(spark):
    x, y = make_synthetic_data(300)
    series = np.repeat([0, 1, 2, 3], [1, 4, 95, 200])
    x[series == 2, 4] = x[series == 2, 3] * 0.1 + 7
    x[series == 2, 5] = 4321.1
    df = make_training_df(spark, x, y, series_id=series)
    shared_model = LeastSquares().fit(df)
    fits = fit_per_series(df, shared_model).collect()
    assert len(fits) == 4
    for fit in fits:
        mask = series == fit["series_id"]
        mse, min_mse, shared_mse = (
            np.mean((y[mask] - c[0] - x[mask] @ c[1:]) ** 2)
            for c in (
                fit["coefs"],
                least_squares(x[mask], y[mask]),
                shared_model.coefficients,
            )
        )
        assert [fit["mse"], mse, fit["shared_mse"]] == pytest.approx(
            [min_mse, min_mse, shared_mse], abs=1e-12
        )


def assert_optimal(x, y, coefficients, lasso, ridge):
    residuals = y - coefficients[0] - x @ coefficients[1:]
    neg_gradient = x.T @ residuals / len(y) - ridge * coefficients[1:]
    active = coefficients[1:] != 0
    assert residuals.mean() == pytest.approx(0, abs=1e-12)
    np.testing.assert_allclose(
        neg_gradient[active], lasso * np.sign(coefficients[1:][active]), atol=1e-9
    )
    assert active.any() and np.all(np.abs(neg_gradient[~active]) <= lasso + 1e-9)


def reference_tree_predictions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a weighted regression tree by exhaustive threshold search and return its in-sample predictions."""
    predicted = np.full(len(y), np.average(y, weights=weights))
    split_masks = [
        column <= value for column in x.T for value in np.unique(column)[:-1]
    ]
    if depth and split_masks:
        left = max(
            split_masks,
            key=lambda s: sum(
                (weights[m] @ y[m]) ** 2 / weights[m].sum() for m in (s, ~s)
            ),
        )
        for mask in (left, ~left):
            predicted[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1
            )
    return predicted


@pytest.mark.parametrize("stages_per_rewrite", [2, 5])
def test_ada_boost_matches_reference_implementation(
    spark, monkeypatch, stages_per_rewrite
):
    monkeypatch.setattr(
        "loadshape.models.ada_boost.STAGES_PER_REWRITE", stages_per_rewrite
    )
    x, y = make_synthetic_data(120)
    weights, tree_preds, votes = np.ones(len(y)), [], []
    for _ in range(4):
        tree_preds.append(reference_tree_predictions(x, y, weights, 3))
        losses = np.abs(y - tree_preds[-1]) / np.abs(y - tree_preds[-1]).max()
        beta = 1 / (1 / np.average(losses, weights=weights) - 1)
        votes.append(-np.log(beta))
        weights = weights * beta ** (1 - losses)
    votes = np.array(votes)
    expected = [
        min(p for p in row if votes[row <= p].sum() >= votes.sum() / 2)
        for row in np.transpose(tree_preds)
    ]
    df = make_training_df(spark, x, y)
    np.testing.assert_allclose(predictions(AdaBoost(trees=4).fit(df), df), expected)


def test_ada_boost_stops_early_on_perfect_or_uninformative_tree(spark):
    x, _ = make_synthetic_data(100)
    step_labels = (x[:, 0] > 20).astype(float)
    alternating_labels = np.arange(100.0) % 2
    for features, labels, expected in [
        (x, step_labels, step_labels),
        (0 * x, alternating_labels, 0.5),
    ]:
        df = make_training_df(spark, features, labels)
        model = AdaBoost().fit(df)
        assert len(model.arrays["vote"]) == 1
        np.testing.assert_allclose(predictions(model, df), expected)


def test_extra_trees_split_within_node_range_and_predict_leaf_mean(spark, monkeypatch):
    monkeypatch.setattr(extra_trees, "MAX_LEAVES_AT_ONCE", 2**7)
    x, y = make_synthetic_data(300)
    arrays = ExtraTrees(trees=3, depth=6).fit(make_training_df(spark, x, y)).arrays
    assert len({tree.tobytes() for tree in arrays["threshold"]}) == 3

    def check_subtree(
        tree: Splits, leaf_values: np.ndarray, node: int, indices: np.ndarray
    ) -> None:
        if node >= len(tree.feature):
            assert leaf_values[node - len(tree.feature)] == pytest.approx(
                y[indices].mean()
            )
            return
        right = x[indices, tree.feature[node]] > tree.threshold[node]
        assert (
            right.any() == (len(np.unique(x[indices], axis=0)) > 1) and not right.all()
        )
        check_subtree(tree, leaf_values, 2 * node + 1, indices[~right])
        if right.any():
            check_subtree(tree, leaf_values, 2 * node + 2, indices[right])

    for feature, threshold, leaf_values in zip(
        arrays["feature"], arrays["threshold"], arrays["value"]
    ):
        check_subtree(Splits(feature, threshold), leaf_values, 0, np.arange(len(y)))


def test_extra_trees_are_unchanged_by_small_sorted_blocks(spark, monkeypatch):
    x, y = make_synthetic_data(300)
    # Integer labels sum exactly in any order. The held-out fold spans entire blocks.
    df = make_training_df(spark, x, np.rint(1000 * y), fold=(x[:, 0] > 40).astype(int))
    [baseline_model] = ExtraTrees(trees=2, depth=4).fit_without(df, [1])
    monkeypatch.setattr("loadshape.models.passes.BLOCK_ROWS", 4)
    [small_block_model] = ExtraTrees(trees=2, depth=4).fit_without(
        df.orderBy(*FEATURES), [1]
    )
    np.testing.assert_equal(small_block_model.arrays, baseline_model.arrays)


@pytest.mark.parametrize(
    "build",
    [LeastSquares, lambda: AdaBoost(trees=2), lambda: ExtraTrees(trees=2, depth=3)],
)
def test_held_out_labels_do_not_leak_into_training(spark, build):
    x, y = make_synthetic_data(300)
    fold = np.arange(300) % 3
    df = make_training_df(spark, x, y, fold=fold)
    clean_models = build().fit_without(df, [0, 1])
    corrupted_models = build().fit_without(
        make_training_df(spark, x, np.where(fold == 0, 50.0, y), fold=fold), [0, 1]
    )
    np.testing.assert_allclose(
        predictions(corrupted_models[0], df), predictions(clean_models[0], df)
    )
    assert predictions(corrupted_models[1], df).mean() > 10


def test_fit_rejects_null_features(spark):
    with pytest.raises(PythonException, match="cannot learn from null"):
        ExtraTrees().fit(
            make_training_df(spark, *make_synthetic_data(5)).withColumn(
                "tmpc", F.lit(None)
            )
        )


def test_cache_capacity_limits_concurrent_fits(spark):
    df = spark.range(10, numPartitions=3)
    running = []
    concurrency = []

    def fit():
        with mllib.reserve_cache_capacity(df):
            running.append(1)
            time.sleep(0.1)
            concurrency.append(len(running))
            running.pop()

    for max_partitions, expected_concurrency in [(7, 2), (1, 1)]:
        concurrency.clear()
        with settings(spark, {mllib.CACHED_PARTITIONS_KEY: str(max_partitions)}):
            run_concurrently(spark, [fit] * 6)
        assert max(concurrency) == expected_concurrency


@pytest.mark.parametrize(("thresholds", "width"), [(127, 3), (366, 4)])
def test_ada_boost_bins_features_once_and_aggregates_narrow_blocks(
    spark, monkeypatch, thresholds, width
):
    widths, aggregate = set(), RowBlocks.aggregate
    monkeypatch.setattr(
        RowBlocks,
        "aggregate",
        lambda *args: widths.add(args[0]._width) or aggregate(*args),
    )
    x, y = make_synthetic_data(120)
    df = make_training_df(spark, x, y)
    model = AdaBoost(trees=1, depth=2, thresholds=thresholds).fit(df)
    assert widths == {width}
    np.testing.assert_allclose(
        predictions(model, df), reference_tree_predictions(x, y, np.ones(120), 2)
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
