"""Adaptive boosting for regression: AdaBoost.R2 with linear loss (Drucker, 1997)."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.columns import FEATURES, LABEL
from loadshape.functions.numbers import TOLERANCE
from loadshape.models.base import NO_FOLD, ArrayModel, FoldEstimator, predict_in_batches
from loadshape.models.passes import RowBlocks
from loadshape.models.sorted_rows import (
    LARGE_BLOCK_ROWS,
    FeatureBlock,
    FeatureRuns,
    leaf_histograms,
    pack_complex,
)
from loadshape.models.trees import Splits
from loadshape.runtime import run_concurrently

THRESHOLDS_PER_FEATURE = 127
# Sample weights are materialized at this interval, which caps the number of trees replayed in a pass. Reading a
# stored weight is slower than evaluating several trees.
STAGES_PER_REWRITE = 10


class WeightedMedianOfTrees(ArrayModel):
    """Tree ensemble that returns the lower weighted median of its trees' predictions, weighted by ``vote``."""

    def prediction(self) -> Column:
        splits = Splits(self.arrays["feature"], self.arrays["threshold"])
        values = self.arrays["value"]
        weights = self.arrays["vote"]

        def predict(x: np.ndarray) -> np.ndarray:
            predictions = np.stack(
                [
                    values[tree][splits.tree(tree).leaves(x)]
                    for tree in range(len(weights))
                ],
                axis=1,
            )
            order = np.argsort(predictions, axis=1)
            row_indices = np.arange(len(predictions))
            median_rank = np.argmax(
                np.cumsum(weights[order], axis=1) >= weights.sum() / 2, axis=1
            )
            return predictions[row_indices, order[row_indices, median_rank]]

        return predict_in_batches(predict, self.features)


class _Binning:
    """Bins features by the candidate ``thresholds``, packing several bin indices into each 8-byte block element."""

    def __init__(self, thresholds: np.ndarray) -> None:
        self.thresholds = thresholds
        self.n_features = len(thresholds)
        self.n_bins = thresholds.shape[1] + 1
        self.kind = np.min_scalar_type(self.n_bins - 1)
        self.width = math.ceil(self.n_features * self.kind.itemsize / 8)

    def packed(self, block: np.ndarray) -> np.ndarray:
        """Return the block with its leading feature rows dropped and their packed bin indices appended."""
        packed = np.vstack(
            [block[self.n_features :], np.zeros((self.width, block.shape[1]))]
        )
        self.bins(packed)[:] = list(map(np.searchsorted, self.thresholds, block))
        return packed

    def bins(self, packed: np.ndarray) -> np.ndarray:
        return (
            packed[-self.width :]
            .view(self.kind)
            .reshape(-1, packed.shape[1])[: self.n_features]
        )

    def threshold_values(self, splits: Splits) -> np.ndarray:
        return np.column_stack([self.thresholds, np.full(self.n_features, np.inf)])[
            splits.feature, splits.threshold
        ]


class _Stage(NamedTuple):
    splits: Splits
    value: np.ndarray
    worst_error: float
    vote: float
    log_total_weight: float


class _Booster(NamedTuple):
    """Training state for one ensemble.

    A block holds the label, the fold, each ensemble's log-weights (once materialized) and the binned features.
    Rows in the ``left_out`` fold have a log-weight of ``-inf``. During training, tree thresholds are also bin indices.
    """

    binning: _Binning
    left_out: int
    weight_row: int
    stages: list[_Stage]

    def weights(self, block: np.ndarray, bins: FeatureBlock) -> np.ndarray:
        return np.exp(
            self.log_weights(block, bins, len(self.stages) % STAGES_PER_REWRITE)
        )

    def log_weights(
        self, block: np.ndarray, bins: FeatureBlock, n_stages: int
    ) -> np.ndarray:
        """Apply the last ``n_stages`` updates to the stored log-weights, or to the initial ones if none are stored."""
        is_stored = n_stages < len(self.stages)
        log_weights = (
            block[self.weight_row].copy()
            if is_stored
            else np.where(block[1] == self.left_out, -np.inf, 0.0)
        )
        for stage in self.stages[len(self.stages) - n_stages :]:
            loss = (
                np.abs(block[0] - bins.predictions(stage.splits, stage.value))
                / stage.worst_error
            )
            log_weights -= stage.vote * (1 - loss) + stage.log_total_weight
        return log_weights


class AdaBoost(FoldEstimator):
    """Fits shallow trees sequentially, upweighting the rows on which earlier trees had the largest errors.

    Training stops early on a perfect fit or when the weighted mean loss reaches 0.5. Each stage takes one pass per
    tree level plus one to compute the loss, shared by all folds. Splits are chosen from ``thresholds`` quantiles of
    each feature; 366 is enough to distinguish every day of the year.
    """

    def __init__(
        self,
        trees: int = 50,
        depth: int = 3,
        features: Sequence[str] = FEATURES,
        thresholds: int = THRESHOLDS_PER_FEATURE,
    ) -> None:
        super().__init__()
        self.trees = trees
        self.depth = depth
        self.features = features
        self.thresholds = thresholds

    def fit_without(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[WeightedMedianOfTrees]:
        build_blocks = partial(
            RowBlocks, train, [*self.features, LABEL], ["fold"], LARGE_BLOCK_ROWS
        )
        blocks, thresholds = run_concurrently(
            train.sparkSession, [build_blocks, partial(self._thresholds, train)]
        )
        binning = _Binning(thresholds)
        blocks.replace(binning.packed, 2 + binning.width)
        active = boosters = [
            _Booster(binning, fold, 2 + index, []) for index, fold in enumerate(folds)
        ]
        for stage in range(self.trees):
            if stage and stage % STAGES_PER_REWRITE == 0:
                blocks.replace(
                    partial(_update_weights, active),
                    active[-1].weight_row + 1 + binning.width,
                )
            splits = Splits.roots(len(active))
            for _ in range(self.depth):
                splits, values = _grow_level(blocks, active, splits)
            booster_stats = zip(
                active, _compute_error_stats(blocks, active, splits, values)
            )
            active = [
                booster
                for index, (booster, error_stats) in enumerate(booster_stats)
                if _add_stage(booster, splits.tree(index), values[index], *error_stats)
            ]
            if not active:
                break
        return [self._model(booster.stages, binning) for booster in boosters]

    def fit_folds_and_whole(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[WeightedMedianOfTrees]:
        return self.fit_without(train, [*folds, NO_FOLD])

    def _thresholds(self, train: DataFrame) -> np.ndarray:
        """Compute candidate thresholds at evenly spaced quantiles of each feature, independent of the labels."""
        percentiles = np.linspace(0, 1, self.thresholds, endpoint=False).tolist()
        quantiles_df = train.agg(
            *(
                F.percentile_approx(F.col(name).cast("double"), percentiles, 2000)
                for name in self.features
            )
        )
        quantiles = quantiles_df.first()
        if quantiles[0] is None:
            raise ValueError("there are no rows to learn from")
        return np.array(quantiles) + TOLERANCE

    def _model(self, stages: list[_Stage], binning: _Binning) -> WeightedMedianOfTrees:
        return WeightedMedianOfTrees(
            self.features,
            feature=[stage.splits.feature for stage in stages],
            threshold=[binning.threshold_values(stage.splits) for stage in stages],
            value=[stage.value for stage in stages],
            vote=[stage.vote for stage in stages],
        )


def _update_weights(boosters: list[_Booster], block: np.ndarray) -> np.ndarray:
    binning = boosters[0].binning
    bins = FeatureBlock(binning.bins(block))
    updated = np.zeros((boosters[-1].weight_row + 1, block.shape[1]))
    updated[:2] = block[:2]
    for booster in boosters:
        updated[booster.weight_row] = booster.log_weights(
            block, bins, STAGES_PER_REWRITE
        )
    return np.vstack([updated, block[-binning.width :]])


def _grow_level(
    blocks: RowBlocks, boosters: list[_Booster], splits: Splits
) -> tuple[Splits, np.ndarray]:
    """Add a level to each booster's new tree in a single pass, using weighted per-leaf feature histograms."""
    binning = boosters[0].binning
    n_features = binning.n_features
    n_bins = binning.n_bins
    n_leaves = splits.n_leaves

    def add_block(sums: np.ndarray, block: np.ndarray) -> None:
        bins = FeatureBlock(binning.bins(block))
        runs = FeatureRuns(bins.x, n_leaves)
        for tree, booster in enumerate(boosters):
            weights, (leaf_ids, active_leaves) = booster.weights(
                block, bins
            ), bins.descend(splits.tree(tree))
            histograms = leaf_histograms(
                bins.x,
                n_bins,
                runs,
                leaf_ids,
                active_leaves,
                pack_complex(weights, weights * block[0]),
            )
            sums[:, tree, active_leaves] += histograms.real, histograms.imag

    sums = blocks.aggregate(add_block, (2, len(boosters), n_leaves, n_features, n_bins))
    left = np.cumsum(sums[..., :-1], axis=-1)
    right = np.cumsum(sums[..., :0:-1], axis=-1)[..., ::-1]
    weights, label_sums = np.stack([left, right], axis=1)
    new_splits, values = splits.deepened(
        np.broadcast_to(np.arange(n_bins - 1), weights.shape[1:]), weights, label_sums
    )
    return (
        Splits(
            new_splits.feature,
            np.minimum(new_splits.threshold, n_bins - 1).astype(binning.kind),
        ),
        values,
    )


def _compute_error_stats(
    blocks: RowBlocks, boosters: list[_Booster], splits: Splits, values: np.ndarray
) -> np.ndarray:
    """Compute the total weight, weighted absolute error and maximum error of each new tree in a single pass."""

    def add_block(stats: np.ndarray, block: np.ndarray) -> None:
        bins = FeatureBlock(boosters[0].binning.bins(block))
        for tree, booster in enumerate(boosters):
            weights = booster.weights(block, bins)
            errors = np.abs(
                block[0] - bins.predictions(splits.tree(tree), values[tree])
            )
            stats[:2, tree] += weights.sum(), weights @ errors
            stats[2, tree] = (errors * (block[1] != booster.left_out)).max(
                initial=stats[2, tree]
            )

    return blocks.aggregate(add_block, (3, len(boosters)), ["sum", "sum", "max"]).T


def _add_stage(
    booster: _Booster,
    splits: Splits,
    value: np.ndarray,
    weight_sum: float,
    error_sum: float,
    max_error: float,
) -> bool:
    """Assign a new tree its weight and return whether to continue boosting. A perfect tree replaces all stages."""
    if not weight_sum:
        raise ValueError("there are no rows to learn from")
    loss = error_sum / weight_sum / max_error if max_error > TOLERANCE else 0
    if 0 < loss < 0.5:
        booster.stages.append(
            _Stage(
                splits, value, max_error, np.log((1 - loss) / loss), np.log(weight_sum)
            )
        )
        return True
    if loss == 0 or not booster.stages:
        booster.stages[:] = [_Stage(splits, value, max_error, 1.0, 0.0)]
    return False
