"""Array-backed regression trees, used for ensembles that MLlib lacks and for large tables.

Each tree is a perfect binary tree with its splits stored in level order. A row goes right if its feature value exceeds
the threshold, so unsplit nodes have an infinite threshold. Spark grows all trees of an ensemble one level at a time.
"""

from typing import NamedTuple

import numpy as np

FOREST_DEPTH = 12


class Splits(NamedTuple):
    """The split ``feature`` and ``threshold`` of each node. Leading axes, if any, index multiple trees."""

    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def roots(cls, n_trees: int) -> "Splits":
        """Create ``n_trees`` trees with no splits."""
        return cls(np.empty((n_trees, 0), np.int16), np.empty((n_trees, 0)))

    @property
    def n_leaves(self) -> int:
        return self.feature.shape[-1] + 1

    def tree(self, index: int) -> "Splits":
        return Splits(self.feature[index], self.threshold[index])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return each sample's leaf index in a single tree. ``x`` has shape ``(n_features, n_samples)``."""
        if self.n_leaves == 1:
            return np.zeros(x.shape[1], np.intp)
        return self.leaves_from(
            x, (x[self.feature[0]] > self.threshold[0]).astype(np.intp), 1
        )

    def leaves_from(
        self, x: np.ndarray, node: np.ndarray, start_depth: int
    ) -> np.ndarray:
        """Traverse a single tree from each sample's ``node`` to its leaf, updating ``node`` in place."""
        n_samples = x.shape[1]
        values = x.ravel()
        sample_idx = np.arange(n_samples)
        offsets = self.feature.astype(np.intp) * n_samples
        # Node indices are relative to their level and always in range; mode="wrap" is just the cheapest bounds check.
        for depth in range(start_depth, self.n_leaves.bit_length() - 1):
            level = slice(2**depth - 1, None)
            flat_idx = offsets[level].take(node, mode="wrap")
            flat_idx += sample_idx
            goes_right = values.take(flat_idx, mode="wrap") > self.threshold[
                level
            ].take(node, mode="wrap")
            node += node
            node += goes_right
        return node

    def deepened(
        self, thresholds: np.ndarray, weights: np.ndarray, label_sums: np.ndarray
    ) -> tuple["Splits", np.ndarray]:
        """Split each leaf on the candidate that minimises squared error. Return the new splits and mean label per leaf.

        ``thresholds`` is indexed by tree, leaf, feature and candidate. ``weights`` and ``label_sums`` have an extra
        leading axis for the left and right child, and hold the sums of sample weights and weighted labels respectively.
        """
        n_trees, n_leaves, _, candidates_per_feature = thresholds.shape
        thresholds = thresholds.reshape(n_trees, n_leaves, -1)
        weights, label_sums = (
            sums.reshape(2, n_trees, n_leaves, -1) for sums in (weights, label_sums)
        )
        child_means = np.divide(
            label_sums, weights, out=np.zeros_like(label_sums), where=weights > 0
        )
        parent_weights = np.maximum(weights.sum(axis=0), np.finfo(float).tiny)
        gains = (
            weights[0]
            / parent_weights
            * weights[1]
            * (child_means[0] - child_means[1]) ** 2
        )

        best_idx = (*np.indices((n_trees, n_leaves)), gains.argmax(axis=-1))
        should_split = gains[best_idx] > 0
        new_splits = Splits(
            np.hstack(
                [
                    self.feature,
                    (best_idx[-1] // candidates_per_feature).astype(np.int16),
                ]
            ),
            np.hstack(
                [self.threshold, np.where(should_split, thresholds[best_idx], np.inf)]
            ),
        )
        parent_means = label_sums.sum(axis=0)[best_idx] / parent_weights[best_idx]
        leaf_values = np.stack(
            [
                np.where(should_split, means[best_idx], parent_means)
                for means in child_means
            ],
            axis=-1,
        )
        return new_splits, leaf_values.reshape(n_trees, -1)
