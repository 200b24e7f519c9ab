"""Optimisations for evaluating many trees on a block of sorted rows. Unsorted rows give the same results.

Sorted rows reach few nodes of a tree, so each node can route all its rows at once as a bitset. They also form runs
with identical leading features, so those features can be aggregated per run instead of per row.
"""

import math
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame

from loadshape.models.trees import Splits

# The preferred block size for these optimisations, and the size below which they give little benefit.
LARGE_BLOCK_ROWS, MIN_BLOCK_ROWS = 40_000, 12_000
# Cost model: the cost of splitting a node's bitset in individually routed rows, and of building a bitset in splits.
ROWS_PER_NODE, NODES_PER_NEW_SET = 1_500, 4
MAX_CACHED_SETS = 256
# Minimum average run length for run-length encoding the leading features, with few and many leaves respectively.
SHORT_RUN, LONG_RUN = 8, 64
ROWS_PER_TASK = 4_000_000


def repartition_by_range(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Range-partition ``df`` by ``keys`` into partitions of bounded size, using a multiple of the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        cores * math.ceil(n_rows / cores / ROWS_PER_TASK), *keys
    )


def exact_sum_resolution(abs_label_sum: float | None) -> float:
    """Return the finest quantisation step that keeps label sums exact, given the sum of absolute label values."""
    # Reserve four of a double's 53 significand bits for the row weights.
    return 2.0 ** (math.frexp(abs_label_sum or 1.0)[1] - 49)


class FeatureBlock:
    """A block of feature values or bin indices ``x`` with shape (n_features, n_rows). Must not contain NaN."""

    def __init__(self, x: np.ndarray) -> None:
        self.x = x
        self.shape = x.shape
        self._all = (1 << x.shape[1]) - 1
        self._low = x.min(axis=1).tolist()
        self._high = x.max(axis=1).tolist()
        self._sets: dict[tuple[int, float], int] = {}

    def predictions(self, splits: Splits, leaf_values: np.ndarray) -> np.ndarray:
        """Return one tree's prediction for each row, or a single value if all rows reach the same leaf."""
        leaf_ids, active_leaves = self.descend(splits)
        return (
            leaf_values[active_leaves[0]]
            if len(active_leaves) == 1
            else leaf_values.take(leaf_ids, mode="wrap")
        )

    def descend(self, splits: Splits) -> tuple[np.ndarray, np.ndarray]:
        """Traverse one tree. Return each row's leaf ID in a compact integer dtype, and the sorted distinct leaf IDs."""
        n_rows, level_start = self.shape[1], 0
        nodes, path = [(0, self._all)], np.zeros(
            n_rows, np.min_scalar_type(splits.n_leaves - 1)
        )
        while (
            level_start < splits.n_leaves - 1 and len(nodes) * ROWS_PER_NODE <= n_rows
        ):
            features = [splits.feature.item(level_start + node) for node, _ in nodes]
            n_new_bitsets = sum(not self._is_whole[feature] for feature in features)
            if (
                len(nodes) + NODES_PER_NEW_SET * n_new_bitsets
            ) * ROWS_PER_NODE > n_rows:
                break
            children, level_right_bits = [], 0
            for (node, row_bits), feature in zip(nodes, features):
                right_bits = self._above(
                    row_bits, feature, splits.threshold.item(level_start + node)
                )
                if right_bits != row_bits:
                    children.append(
                        (2 * node, row_bits ^ right_bits if right_bits else row_bits)
                    )
                if right_bits:
                    children.append((2 * node + 1, right_bits))
                    level_right_bits |= right_bits
            path += path
            if level_right_bits == self._all:
                path += 1
            elif level_right_bits:
                packed = np.frombuffer(
                    level_right_bits.to_bytes((n_rows + 7) // 8, "little"), np.uint8
                )
                path += np.unpackbits(packed, count=n_rows, bitorder="little")
            nodes, level_start = children, 2 * level_start + 1
        if level_start == splits.n_leaves - 1:
            return path, np.array([node for node, _ in nodes])
        leaf_ids = splits.leaves_from(
            self.x, path.astype(np.intp), level_start.bit_length()
        )
        return leaf_ids.astype(path.dtype), np.flatnonzero(np.bincount(leaf_ids))

    @cached_property
    def _is_whole(self) -> list[bool]:
        """Whether each feature is integer-valued, in which case its bitsets are likely to be reused."""
        return [
            values.dtype.kind != "f" or np.array_equal(values, np.floor(values))
            for values in self.x
        ]

    def _above(self, row_bits: int, feature: int, threshold: float) -> int:
        """Return the bitset of rows in ``row_bits`` whose feature value exceeds the threshold."""
        if threshold >= self._high[feature]:
            return 0
        if threshold < self._low[feature]:
            return row_bits
        if self._is_whole[feature]:
            threshold = math.floor(threshold)
        if (above_bits := self._sets.get((feature, threshold))) is None:
            above_bits = int.from_bytes(
                np.packbits(self.x[feature] > threshold, bitorder="little").tobytes(),
                "little",
            )
            if self._is_whole[feature] and len(self._sets) < MAX_CACHED_SETS:
                self._sets[feature, threshold] = above_bits
        return row_bits & above_bits


def leaf_indices(leaf_ids: np.ndarray, active_leaves: np.ndarray) -> np.ndarray:
    """Map each leaf ID to its index in ``active_leaves``."""
    lookup = np.empty(active_leaves.max() + 1, np.intp)
    lookup[active_leaves] = np.arange(len(active_leaves))
    return lookup.take(leaf_ids, mode="wrap")


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


class FeatureRuns:
    """Run-length encoding of the first ``n_steady`` features. Skipped if there are fewer than ``min_points`` rows."""

    def __init__(
        self, x: np.ndarray, n_leaves: int, min_points: int = MIN_BLOCK_ROWS
    ) -> None:
        # More leaves split a run into more segments, so runs must be longer to give a speedup.
        n_rows = x.shape[1]
        min_run_length = min(LONG_RUN, SHORT_RUN + 2 * n_leaves)
        self.n_steady = 0
        is_start = np.zeros(n_rows, bool)
        for values in x if n_rows >= min_points else ():
            if (
                np.count_nonzero(candidate_starts := is_start | _run_start_mask(values))
                * min_run_length
                > n_rows
            ):
                break
            self.n_steady = self.n_steady + 1
            is_start = candidate_starts
        self._starts = np.flatnonzero(is_start)
        self._steady, self._sizes = x[: self.n_steady, self._starts], np.diff(
            self._starts, append=n_rows
        )

    def pooled(
        self, group_idx: np.ndarray, n_groups: int, row_stats: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Aggregate rows by run and group. Return the encoded features, group indices and summed ``row_stats``."""
        n_runs = len(self._starts)
        if n_groups == 1:
            return (
                self._steady,
                np.zeros(n_runs, np.intp),
                np.add.reduceat(row_stats, self._starts),
            )
        if n_runs * n_groups > 2 * len(row_stats):
            return self._steady.take(self._run, axis=1), group_idx, row_stats
        sums = np.zeros(n_groups * n_runs, complex)
        np.add.at(sums, group_idx * n_runs + self._run, row_stats)
        nonempty_idx = np.flatnonzero(sums.real > 0)
        group_idx = nonempty_idx // n_runs
        return (
            self._steady.take(nonempty_idx - group_idx * n_runs, axis=1),
            group_idx,
            sums.take(nonempty_idx),
        )

    def by_leaf(self, leaf_ids: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
        """Return the indices that sort the rows by leaf (``None`` if already sorted) and the segment start offsets.

        Rows in a segment share the same run and leaf. Without runs, each row is its own segment.
        """
        # NumPy sorts small integer dtypes in linear time.
        order = (
            leaf_ids.argsort(kind="stable")
            if (leaf_ids[1:] < leaf_ids[:-1]).any()
            else None
        )
        if not self.n_steady:
            return order, np.arange(len(leaf_ids))
        run_ids, leaf_ids = (
            values if order is None else values.take(order, mode="wrap")
            for values in (self._run, leaf_ids)
        )
        return order, np.flatnonzero(
            _run_start_mask(run_ids) | _run_start_mask(leaf_ids)
        )

    @cached_property
    def _run(self) -> np.ndarray:
        return np.arange(len(self._starts), dtype=np.int32).repeat(self._sizes)


def pack_complex(weights: np.ndarray, weighted_labels: np.ndarray) -> np.ndarray:
    """Pack weights and weighted labels into complex numbers so both can be summed in a single operation."""
    row_stats = np.empty(len(weighted_labels), complex)
    row_stats.real, row_stats.imag = weights, weighted_labels
    return row_stats


def leaf_histograms(
    bins: np.ndarray,
    n_bins: int,
    runs: FeatureRuns,
    leaf_ids: np.ndarray,
    active_leaves: np.ndarray,
    row_stats: np.ndarray,
) -> np.ndarray:
    """Sum ``row_stats``, as packed by :func:`pack_complex`, by active leaf, feature and bin."""
    sums = np.zeros((len(bins), len(active_leaves) * n_bins), complex)
    leaf_idx = (
        leaf_indices(leaf_ids, active_leaves) if len(active_leaves) > 1 else np.intp(0)
    )
    feature_subsets = [
        (sums[runs.n_steady :], bins[runs.n_steady :], leaf_idx, row_stats)
    ]
    if runs.n_steady:
        feature_subsets.append(
            (sums, *runs.pooled(leaf_idx, len(active_leaves), row_stats))
        )
    for histograms, subset_bins, subset_leaf_idx, subset_stats in feature_subsets:
        bin_offset = subset_leaf_idx * n_bins
        for histogram, bin_idx in zip(histograms, subset_bins):
            np.add.at(histogram, bin_offset + bin_idx, subset_stats)
    return sums.reshape(len(bins), len(active_leaves), n_bins).swapaxes(0, 1)
