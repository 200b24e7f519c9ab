"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006)."""

from collections.abc import Iterator, Sequence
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
    exact_sum_resolution,
    repartition_by_range,
    leaf_indices,
)
from loadshape.models.trees import FOREST_DEPTH, Splits
from loadshape.operators.splits import SEED

# Caps the size of the statistics held per task and collected per pass. Larger ensembles are grown in batches.
MAX_LEAVES_AT_ONCE = 2**19
# Above this row count, sorting the table before training is worth the cost.
MAX_UNSORTED_ROWS = 250_000

# Chunks of trees that are grown together. Each has its trees' held-out folds and the RNG for their thresholds.
_Batch = list[tuple[np.ndarray, np.random.Generator]]


class AveragedTreesModel(ArrayModel):
    """Tree ensemble that returns the mean of its trees' predictions."""

    def prediction(self) -> Column:
        splits = Splits(self.arrays["feature"], self.arrays["threshold"])
        values = self.arrays["value"]

        def predict(x: np.ndarray) -> np.ndarray:
            total = sum(
                leaf_values[splits.tree(tree).leaves(x)]
                for tree, leaf_values in enumerate(values)
            )
            return total / len(values)

        return predict_in_batches(predict, self.features)


class _RowSegments(NamedTuple):
    """One tree's training rows in a block, grouped into segments with the same leaf and ``steady`` feature values."""

    starts: np.ndarray
    leaf: np.ndarray
    steady: np.ndarray
    # These fields have one entry per row rather than per segment.
    varying: np.ndarray
    labels: np.ndarray

    def right_sides(
        self, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-segment counts and label sums for rows above each feature's threshold, then for all rows."""
        counts = np.diff(self.starts, append=len(self.labels))
        label_sums = np.add.reduceat(self.labels, self.starts)
        for values, thresholds in zip(self.steady, candidates):
            goes_right = values > thresholds.take(self.leaf)
            yield counts * goes_right, label_sums * goes_right
        for values, thresholds in zip(self.varying, candidates[len(self.steady) :]):
            goes_right = (values > thresholds.take(self.leaf).repeat(counts)).astype(
                float
            )
            yield np.add.reduceat(goes_right, self.starts), np.add.reduceat(
                goes_right * self.labels, self.starts
            )
        yield counts, label_sums


def _sort_by_leaf(
    splits: Splits, holdout_folds: np.ndarray, block: np.ndarray
) -> Iterator[tuple]:
    """Yield each tree's index, its non-empty leaves in this block, and its row segments sorted by leaf."""
    feature_block = FeatureBlock(block[:-2])
    for fold in np.unique(holdout_folds):
        train_indices = np.flatnonzero(block[-1] != fold)
        if not len(train_indices):
            continue
        rows = (
            block[:-1]
            if len(train_indices) == block.shape[1]
            else block[:-1].take(train_indices, axis=1, mode="wrap")
        )
        runs = FeatureRuns(rows[:-1], splits.n_leaves)
        steady, row_values = np.split(rows, [runs.n_steady or len(feature_block.x)])
        for tree in np.flatnonzero(holdout_folds == fold):
            leaf_ids = feature_block.descend(splits.tree(tree))[0].take(
                train_indices, mode="wrap"
            )
            order, starts = runs.by_leaf(leaf_ids)
            first_rows = starts if order is None else order.take(starts)
            sorted_values = (
                row_values
                if order is None
                else row_values.take(order, axis=1, mode="wrap")
            )
            segment_leaves = leaf_ids.take(first_rows).astype(np.intp)
            segments = _RowSegments(
                starts,
                segment_leaves,
                steady.take(first_rows, axis=1),
                sorted_values[:-1],
                sorted_values[-1],
            )
            yield tree, np.flatnonzero(np.bincount(segment_leaves)), segments


class ExtraTrees(FoldEstimator):
    """Fits each tree on all rows. Each node samples one threshold per feature from its local range and picks the best.

    Each level takes two passes, shared by all trees: one to compute the ranges and one to evaluate the thresholds.
    """

    def __init__(
        self,
        trees: int = 100,
        depth: int = FOREST_DEPTH,
        seed: int = SEED,
        features: Sequence[str] = FEATURES,
    ) -> None:
        super().__init__()
        if not 2 <= 2**depth <= MAX_LEAVES_AT_ONCE:
            raise ValueError(
                f"the depth must be from 1 to {MAX_LEAVES_AT_ONCE.bit_length() - 1}, not {depth}"
            )
        self.trees = trees
        self.depth = depth
        self.seed = seed
        self.features = features

    def fit_without(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[AveragedTreesModel]:
        return self._fit_groups(train, folds)

    def fit_folds_and_whole(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[AveragedTreesModel]:
        return self._fit_groups(train, folds, [NO_FOLD])

    def _fit_groups(
        self, train: DataFrame, *fold_groups: Sequence[int]
    ) -> list[AveragedTreesModel]:
        """Fit one model per held-out fold. Each group has its own RNG, so it samples thresholds as if fitted alone."""
        blocks, label_range = self._blocks(train)
        batches = [[]]
        batch_size = MAX_LEAVES_AT_ONCE >> self.depth
        for folds in fold_groups:
            holdout_folds = np.repeat(folds, self.trees)
            rng = np.random.default_rng(self.seed)
            for chunk in np.split(
                holdout_folds, range(batch_size, len(holdout_folds), batch_size)
            ):
                if (
                    sum(len(batched_chunk) for batched_chunk, _ in batches[-1])
                    + len(chunk)
                    > batch_size
                ):
                    batches.append([])
                batches[-1].append((chunk, rng))
        batch_arrays = [self._grow(blocks, batch) for batch in batches]
        fold_arrays = (
            np.split(np.concatenate(parts), sum(map(len, fold_groups)))
            for parts in zip(*batch_arrays)
        )
        return [
            AveragedTreesModel(
                self.features,
                feature=feature,
                threshold=threshold,
                value=np.clip(value, *label_range),
            )
            for feature, threshold, value in zip(*fold_arrays)
        ]

    def _blocks(self, train: DataFrame) -> tuple[RowBlocks, list[float]]:
        """Pack all rows into blocks and return them with the label range.

        Large tables are sorted, so their partitioning varies between runs. Their labels are therefore rounded to
        make sums exact regardless of order.
        """
        columns = [*self.features, LABEL, "fold"]
        label = F.col(LABEL).cast("double")
        stats_df = train.agg(
            F.count("*"), F.min(label), F.max(label), F.sum(F.abs(label))
        )
        n_rows, *label_range, abs_sum = stats_df.first()
        if n_rows <= MAX_UNSORTED_ROWS:
            return RowBlocks(train, columns), label_range
        # Break ties by source partition ID to spread heavily repeated feature vectors across tasks and avoid skew.
        salted_df = train.select(*columns, F.spark_partition_id().alias("origin"))
        resolution = exact_sum_resolution(abs_sum)
        df = repartition_by_range(salted_df, n_rows, *self.features, "origin")
        df = df.sortWithinPartitions(*self.features).withColumn(
            LABEL, F.rint(label / resolution) * resolution
        )
        return RowBlocks(df, columns, block_rows=LARGE_BLOCK_ROWS), label_range

    def _grow(self, blocks: RowBlocks, batch: _Batch) -> tuple[np.ndarray, ...]:
        holdout_folds = np.concatenate([chunk for chunk, _ in batch])
        splits = Splits.roots(len(holdout_folds))
        for _ in range(self.depth):
            low, high = self._ranges(blocks, splits, holdout_folds)
            can_split = high > low + TOLERANCE
            thresholds = np.full(low.shape, np.inf)
            fractions = np.hstack(
                [
                    rng.random((len(low), len(chunk), splits.n_leaves))
                    for chunk, rng in batch
                ]
            )
            thresholds[can_split] = low[can_split] + fractions[can_split] * (
                high[can_split] - low[can_split]
            )
            counts, label_sums = self._sides(blocks, splits, holdout_folds, thresholds)
            splits, values = splits.deepened(
                np.moveaxis(thresholds, 0, -1)[..., None], counts, label_sums
            )
        return *splits, values

    def _ranges(
        self, blocks: RowBlocks, splits: Splits, holdout_folds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the minimum and maximum values, each indexed by feature, tree and leaf."""

        def add_block(bounds: np.ndarray, block: np.ndarray) -> None:
            low, high = np.split(bounds, 2)
            for tree, active_leaves, segments in _sort_by_leaf(
                splits, holdout_folds, block
            ):
                leaf_starts = segments.leaf.searchsorted(active_leaves)
                for reducer, acc in ((np.minimum, low), (np.maximum, high)):
                    leaf_bounds = [
                        reducer.reduceat(values, leaf_starts)
                        for values in segments.steady
                    ]
                    leaf_bounds += [
                        reducer.reduceat(values, segments.starts[leaf_starts])
                        for values in segments.varying
                    ]
                    acc[:, tree, active_leaves] = reducer(
                        acc[:, tree, active_leaves], leaf_bounds
                    )

        agg_funcs = ["min"] * len(self.features) + ["max"] * len(self.features)
        return np.split(
            blocks.aggregate(
                add_block,
                (len(agg_funcs), len(holdout_folds), splits.n_leaves),
                agg_funcs,
            ),
            2,
        )

    def _sides(
        self,
        blocks: RowBlocks,
        splits: Splits,
        holdout_folds: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return the row counts and label sums, each indexed by split side, tree, leaf and feature."""
        n_features = len(self.features)
        n_leaves = splits.n_leaves

        def add_block(sums: np.ndarray, block: np.ndarray) -> None:
            counts, label_sums = sums.reshape(2, n_features + 1, -1, n_leaves)
            for tree, active_leaves, segments in _sort_by_leaf(
                splits, holdout_folds, block
            ):
                leaf_positions = leaf_indices(segments.leaf, active_leaves)
                segment_stats = segments.right_sides(thresholds[:, tree])
                leaf_stats = np.array(
                    [
                        [np.bincount(leaf_positions, values) for values in stats]
                        for stats in segment_stats
                    ]
                )
                counts[:, tree, active_leaves] += leaf_stats[:, 0]
                label_sums[:, tree, active_leaves] += leaf_stats[:, 1]

        sums = blocks.aggregate(
            add_block, (2 * (n_features + 1), len(holdout_folds), n_leaves)
        )
        sums = np.moveaxis(sums.reshape(2, n_features + 1, -1, n_leaves), 1, -1)
        right, total = sums[..., :-1], sums[..., -1:]
        if not total[0].any(axis=1).all():
            raise ValueError("there are no rows to learn from")
        return np.stack([total - right, right], axis=1)
