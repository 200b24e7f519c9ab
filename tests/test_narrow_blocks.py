"""Test that training passes read few bytes per row regardless of the fold count. All data is synthetic."""

import gc

import numpy as np
import pytest

from loadshape.columns import FEATURES
from loadshape.models import ada_boost, binned_boosting, histograms, mllib, passes
from loadshape.runtime import checkpoint
from tests.test_models import make_synthetic_data, make_training_df

BOOSTERS = [
    ada_boost.AdaBoost(trees=3, depth=1),
    binned_boosting.BinnedBoosting(3, 1, 0.1, 0, FEATURES, mllib.BINS),
]


def test_serialization_downcasts_losslessly():
    narrow = np.array([[0, 255], [1, 366], [7, 2**32 - 1], [-0.0, -np.inf]])
    wide = np.array(
        [[0.1, 1e300], [5e-324, 1], np.array([0x7FF0000000000001, -1]).view(float)]
    )
    for matrix, n_bytes in ((narrow, 22), (wide, 48), (wide[:, :0], 0)):
        serialized = passes.to_bytes(matrix)
        assert len(serialized) == len(matrix) + 1 + n_bytes
        np.testing.assert_array_equal(
            passes.from_bytes(serialized).view(np.int64), matrix.view(np.int64)
        )


@pytest.mark.parametrize("learner", BOOSTERS, ids=["adaptive", "gradient"])
def test_block_size_does_not_grow_with_fold_count(spark, monkeypatch, learner):
    checkpoints = []
    for module in (passes, histograms):
        monkeypatch.setattr(
            module,
            "checkpoint",
            lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
        )
    learner.fit_without(
        make_training_df(spark, *make_synthetic_data(2000), fold=np.arange(2000) % 10),
        range(10),
    )
    assert max(blocks.toArrow().nbytes for blocks in checkpoints) < 24 * 2000


def test_checkpointing_residuals_does_not_change_fold_models(spark, monkeypatch):
    df = checkpoint(
        make_training_df(spark, *make_synthetic_data(300), fold=np.arange(300) % 3)
    )
    learner = BOOSTERS[1]
    baseline_models = learner.fit_without(df, [0, 2])
    monkeypatch.setattr(binned_boosting, "TREES_PER_REWRITE", 1)
    for baseline, checkpointed in zip(
        baseline_models, learner.fit_without(df, [0, 2]), strict=True
    ):
        np.testing.assert_equal(baseline.arrays, checkpointed.arrays)


def test_workers_exclude_modules_from_garbage_collection(spark):
    blocks = passes.RowBlocks(spark.range(1, numPartitions=1), ["id"])
    assert (
        blocks.aggregate(lambda acc, block: acc.fill(gc.get_freeze_count()), (1, 1))
        > 10_000
    )
