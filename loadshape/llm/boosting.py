"""Gradient-boosted classification trees with monotonic constraints, fitted on a bounded sample.

MLlib's GBTs do not support monotonic constraints, and cannot be evaluated inside a vectorized UDF or on the elements of
an array column. These trees support both, either as flat node arrays or as a single SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loadshape.llm import logistic


@dataclass(frozen=True)
class TreeArrays:
    """A tree ensemble stored as parallel node arrays.

    A row moves to ``left[node]``, or to ``left[node] + 1`` if its feature exceeds the threshold. A leaf has an infinite
    threshold and is its own left child, so traversal can be vectorized as ``depth`` steps for all rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return self.prior + self.value[nodes].sum(axis=1)

    def margin_sql(self, features: Sequence[str]) -> str:
        """Build a SQL expression for the log-odds, given one SQL expression per feature."""

        def node_to_sql(node: int) -> str:
            left = self.left[node]
            if left == node:
                return f"{float(self.value[node])!r}D"
            condition = (
                f"{features[self.feature[node]]} > {float(self.threshold[node])!r}D"
            )
            return f"IF({condition}, {node_to_sql(left + 1)}, {node_to_sql(left)})"

        return " + ".join([f"{self.prior!r}D", *map(node_to_sql, self.roots)])


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for histogram-based, second-order gradient boosting with log loss."""

    trees: int = 100
    depth: int = 4
    rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 5
    penalty: float = 1.0

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int] | None = None,
    ) -> TreeArrays:
        """Fit the ensemble with per-feature monotonic ``constraints``: +1 increasing, -1 decreasing, 0 none."""
        prior = logistic.prior_log_odds(labels)
        builder = _TreeBuilder(self, features, constraints)
        margins = np.full(len(labels), prior)
        roots = []
        for _ in range(self.trees if labels.any() and not labels.all() else 0):
            probabilities = logistic.sigmoid(margins)
            roots.append(len(builder.nodes))
            margins += builder.add_tree(
                labels - probabilities, probabilities * (1 - probabilities)
            )
        feature, threshold, left, value = np.array(builder.nodes).reshape(-1, 4).T
        return TreeArrays(
            feature.astype(int),
            threshold,
            left.astype(int),
            value,
            np.array(roots, int),
            self.depth,
            prior,
        )


class _TreeBuilder:
    def __init__(
        self,
        settings: BoostingConfig,
        features: np.ndarray,
        constraints: Sequence[int] | None,
    ) -> None:
        self.settings, self.features = settings, features
        self.directions = np.array(constraints or [0] * features.shape[1])[:, None]
        self.binned = np.column_stack(
            [_quantile_bin_indices(column, settings.bins) for column in features.T]
        )
        self.nodes: list[tuple | None] = []

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append a tree to ``nodes`` and return the margin update for each row."""
        margin_updates = np.zeros(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = (
                self._best_split(rows, residuals, hessians, bounds)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                step, _ = self._fit(residuals[rows].sum(), hessians[rows].sum(), bounds)
                margin_updates[rows] = value = self.settings.rate * step
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, last_left_bin, midpoint = split
            left_mask = self.binned[rows, feature] <= last_left_bin
            values = self.features[rows, feature]
            left = len(self.nodes)
            self.nodes[node] = (
                feature,
                (values[left_mask].max() + values[~left_mask].min()) / 2,
                left,
                0.0,
            )
            self.nodes += [None, None]
            # To enforce monotonicity, bound all descendant leaves by the midpoint of the two child values.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            limits = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self.directions[feature, 0]
            ]
            stack += [
                (left, rows[left_mask], depth + 1, limits[0]),
                (left + 1, rows[~left_mask], depth + 1, limits[1]),
            ]
        return margin_updates

    def _fit(
        self, residual: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        hessian = hessian + self.settings.penalty
        value = np.clip(residual / hessian, *bounds)
        return value, value * residual - value**2 * hessian / 2

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> tuple | None:
        n_features = self.binned.shape[1]
        n_bins = self.settings.bins
        flat_indices = (self.binned[rows] + n_bins * np.arange(n_features)).ravel()
        count, residual, hessian = (
            np.bincount(flat_indices, weights, n_features * n_bins)
            .reshape(n_features, n_bins)
            .cumsum(axis=1)
            for weights in (
                None,
                np.repeat(residuals[rows], n_features),
                np.repeat(hessians[rows], n_features),
            )
        )
        left_value, left_gain = self._fit(residual, hessian, bounds)
        right_value, right_gain = self._fit(
            residual[:, -1:] - residual, hessian[:, -1:] - hessian, bounds
        )
        gain = left_gain + right_gain - left_gain[:, -1:]
        gain[np.minimum(count, len(rows) - count) < self.settings.min_leaf_rows] = 0
        gain[self.directions * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )


def _quantile_bin_indices(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign values to quantile bins, or to one bin per distinct value for low-cardinality columns."""
    edges = np.unique(column)
    if len(edges) > n_bins:
        edges = np.unique(
            np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="higher")
        )
    return np.searchsorted(edges, column)
