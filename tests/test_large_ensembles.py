"""Tests for extra trees and AdaBoost on tables big enough to fill large blocks. All data is synthetic."""

import numpy as np

from loadshape.columns import FEATURES
from loadshape.models import ada_boost, extra_trees
from loadshape.models.sorted_rows import MIN_BLOCK_ROWS
from loadshape.models.trees import Splits
from loadshape.runtime import checkpoint
from tests.test_models import make_synthetic_data, predictions, make_training_df


def make_few_days_dataset(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    x, y = make_synthetic_data(n_rows)
    x[:, 3:5] = 1
    return x, y


def test_extra_trees_group_sorted_block_into_few_segments_preserving_sums():
    x, y = make_few_days_dataset(30_000)
    block = np.vstack([x.T, y, np.arange(len(y)) % 10]).take(
        np.lexsort(x.T[::-1]), axis=1
    )
    splits = Splits(np.array([[6, 0, 5]]), np.array([[9.5, 20.5, 4000.0]]))
    [(_, nonempty_leaves, segments)] = extra_trees._sort_by_leaf(
        splits, np.array([3]), block
    )
    train_block = block.compress(block[-1] != 3, axis=1)
    leaf_ids = splits.tree(0).leaves(train_block[:-2])
    thresholds = x[:4].T
    assert list(nonempty_leaves) == [0, 1, 2, 3] and len(segments.starts) <= 3 * 48 * 7
    right_masks = [
        *(train_block[:-2] > thresholds[:, leaf_ids]),
        np.ones(len(leaf_ids)),
    ]
    for (count, label_sum), mask in zip(
        segments.right_sides(thresholds), right_masks, strict=True
    ):
        np.testing.assert_array_equal(
            np.bincount(segments.leaf, count), np.bincount(leaf_ids, mask)
        )
        np.testing.assert_allclose(
            np.bincount(segments.leaf, label_sum),
            np.bincount(leaf_ids, mask * train_block[-2]),
        )


def test_extra_trees_on_large_table_match_baseline_and_are_deterministic(
    spark, monkeypatch
):
    df = checkpoint(make_training_df(spark, *make_few_days_dataset(30_000)))
    learner = extra_trees.ExtraTrees(trees=3, depth=3)
    baseline_model = learner.fit(df)
    presorted_model = learner.fit(df.coalesce(1).sortWithinPartitions(*FEATURES))
    monkeypatch.setattr(extra_trees, "MAX_UNSORTED_ROWS", 0)
    large_table_model = learner.fit(df)
    repartitioned_model = learner.fit(df.repartition(5))
    np.testing.assert_equal(repartitioned_model.arrays, large_table_model.arrays)
    for model in (presorted_model, large_table_model):
        np.testing.assert_array_equal(
            model.arrays["threshold"], baseline_model.arrays["threshold"]
        )
        np.testing.assert_allclose(
            model.arrays["value"], baseline_model.arrays["value"], rtol=1e-9
        )


def test_ada_boost_on_sorted_runs_matches_row_level_fit(spark, monkeypatch):
    df = checkpoint(
        make_training_df(spark, *make_few_days_dataset(30_000))
        .coalesce(1)
        .sortWithinPartitions(*FEATURES)
    )
    run_level_model = ada_boost.AdaBoost(trees=2, depth=2).fit(df)
    monkeypatch.setattr(ada_boost, "LARGE_BLOCK_ROWS", MIN_BLOCK_ROWS // 10)
    row_level_model = ada_boost.AdaBoost(trees=2, depth=2).fit(df)
    np.testing.assert_allclose(
        predictions(run_level_model, df), predictions(row_level_model, df), rtol=1e-9
    )
