"""Random forests (Breiman, 2001) for large tables. All trees across all folds are grown in one pass per level."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from loadshape.models.base import NO_FOLD, FoldEstimator
from loadshape.models.extra_trees import AveragedTreesModel
from loadshape.models.histograms import BinnedRows
from loadshape.models.sorted_rows import FeatureBlock

# Inverse CDF lookup table that maps a uniform 16-bit value to a row's Poisson(1) bootstrap count.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def bootstrap_counts(row_seeds: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Derive one tree's bootstrap counts from 32-bit ``row_seeds`` and two random salts. Stable across passes."""
    hashes = (row_seeds.astype(np.uint32) ^ salt[0]) * (salt[1] | 1)
    return _POISSON_LOOKUP.take(hashes >> 16, mode="wrap")


class BinnedForest(FoldEstimator):
    """Averages trees that are each fitted on their own bootstrap sample and consider all features at every split."""

    def __init__(
        self, trees: int, depth: int, seed: int, features: Sequence[str], bins: int
    ) -> None:
        super().__init__()
        self.trees = trees
        self.depth = depth
        self.seed = seed
        self.features = features
        self.bins = bins

    def fit_without(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[AveragedTreesModel]:
        return self._grow(train, folds, self._salts(len(folds)))

    def fit_folds_and_whole(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[AveragedTreesModel]:
        return self._grow(
            train,
            [*folds, NO_FOLD],
            np.vstack([self._salts(len(folds)), self._salts(1)]),
        )

    def _salts(self, n_forests: int) -> np.ndarray:
        return np.random.default_rng(self.seed % 2**64).integers(
            2**32, size=(n_forests * self.trees, 2), dtype=np.uint32
        )

    def _grow(
        self, train: DataFrame, folds: Sequence[int], salts: np.ndarray
    ) -> list[AveragedTreesModel]:
        binned_rows = BinnedRows(train, self.features, self.bins, self.seed)
        holdout_folds = np.repeat(folds, self.trees)

        def sample_block(
            tree: int, bins: FeatureBlock, numbers: np.ndarray
        ) -> tuple[FeatureBlock, np.ndarray, np.ndarray]:
            labels, fold_ids, row_seeds = numbers
            weights = (
                bootstrap_counts(row_seeds, salts[tree])
                * (fold_ids != holdout_folds[tree])
            ).astype(float)
            return bins, weights, weights * labels

        splits, values = binned_rows.grow(len(holdout_folds), self.depth, sample_block)
        arrays = (
            splits.feature,
            binned_rows.edges[tuple(splits)],
            np.clip(values * binned_rows.unit, *binned_rows.label_range),
        )
        fold_arrays = (np.split(array, len(folds)) for array in arrays)
        return [
            AveragedTreesModel(self.features, feature=f, threshold=t, value=v)
            for f, t, v in zip(*fold_arrays)
        ]
