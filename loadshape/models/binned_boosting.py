"""Gradient boosting with squared loss (Friedman, 2001) for large tables.

Rows with identical bins always reach the same leaf, so they can be aggregated losslessly into a count and a residual
sum. The cost of a pass is therefore bounded by the number of bin combinations, regardless of the row count.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from loadshape.models.base import NO_FOLD, ArrayModel, FoldEstimator, predict_in_batches
from loadshape.models.histograms import BinnedRows, Block
from loadshape.models.sorted_rows import FeatureBlock
from loadshape.models.trees import Splits

# Residuals are materialized at this interval, which caps the number of trees replayed in a pass.
TREES_PER_REWRITE = 10

_Stage = tuple[Splits, np.ndarray]


class AdditiveTreesModel(ArrayModel):
    """Tree ensemble that returns the sum of its trees' predictions."""

    def prediction(self) -> Column:
        splits = Splits(self.arrays["feature"], self.arrays["threshold"])
        values = self.arrays["value"]

        def predict(x: np.ndarray) -> np.ndarray:
            return sum(
                leaf_values.take(splits.tree(tree).leaves(x))
                for tree, leaf_values in enumerate(values)
            )

        return predict_in_batches(predict, self.features)


def pooled(folds: Sequence[int], bins: np.ndarray, numbers: np.ndarray) -> Block:
    """Aggregate consecutive rows with identical bins into counts, then label sums, excluding each fold in turn."""
    labels, fold_ids, _ = numbers
    starts = np.flatnonzero(
        np.concatenate([[True], (bins[:, 1:] != bins[:, :-1]).any(axis=0)])
    )
    train_mask = fold_ids != np.reshape(folds, (-1, 1))
    return bins.take(starts, axis=1), np.add.reduceat(
        np.vstack([train_mask, train_mask * labels]), starts, axis=1
    )


def _compute_residuals(
    stages: Sequence[_Stage], ensemble: int, bins: FeatureBlock, numbers: np.ndarray
) -> tuple:
    """Return a block's bins with one ensemble's counts and its residual sums after applying ``stages``."""
    counts, residuals = numbers.reshape(2, -1, bins.shape[1])[:, ensemble]
    predictions = sum(
        bins.predictions(splits.tree(ensemble), values[ensemble])
        for splits, values in stages
    )
    return bins, counts, residuals - counts * predictions


def _store_residuals(
    stages: Sequence[_Stage], bins: np.ndarray, numbers: np.ndarray
) -> Block:
    feature_block = FeatureBlock(bins)
    _, counts, residuals = zip(
        *(
            _compute_residuals(stages, ensemble, feature_block, numbers)
            for ensemble in range(len(numbers) // 2)
        )
    )
    return bins, np.vstack([*counts, *residuals])


class BinnedBoosting(FoldEstimator):
    """Fits shallow trees sequentially, sharing passes over the data across all folds.

    As in MLlib, the first tree has weight 1 and each later tree adds ``rate`` times the negative gradient, which is
    twice the residual.
    """

    def __init__(
        self,
        trees: int,
        depth: int,
        rate: float,
        seed: int,
        features: Sequence[str],
        bins: int,
    ) -> None:
        super().__init__()
        self.trees = trees
        self.depth = depth
        self.rate = rate
        self.seed = seed
        self.features = features
        self.bins = bins

    def fit_without(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[AdditiveTreesModel]:
        binned_rows = BinnedRows(
            train, self.features, self.bins, self.seed, partial(pooled, folds)
        )
        # Each ensemble needs its own statistics, so aggregation is only guaranteed to shrink blocks for one ensemble.
        if len(folds) == 1:
            binned_rows.rewrite()
        stages, n_stored = [], 0
        while len(stages) < self.trees:
            if len(stages) - n_stored == TREES_PER_REWRITE:
                binned_rows.rewrite(partial(_store_residuals, stages[n_stored:]))
                n_stored = len(stages)
            splits, means = binned_rows.grow(
                len(folds), self.depth, partial(_compute_residuals, stages[n_stored:])
            )
            stages.append((splits, np.rint(2 * self.rate * means if stages else means)))
        feature, split_bin, value = (
            np.stack(arrays, axis=1) for arrays in zip(*((*s, v) for s, v in stages))
        )
        fold_arrays = zip(
            feature, binned_rows.edges[feature, split_bin], value * binned_rows.unit
        )
        return [
            AdditiveTreesModel(self.features, feature=f, threshold=t, value=v)
            for f, t, v in fold_arrays
        ]

    def fit_folds_and_whole(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[AdditiveTreesModel]:
        return self.fit_without(train, [*folds, NO_FOLD])
