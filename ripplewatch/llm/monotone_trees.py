"""Gradient-boosted trees for binary classification, with optional monotonic constraints.

Constraints are enforced as in XGBoost: a split on a constrained feature must order its children's
values in the required direction, and the midpoint of those values then bounds both subtrees.
"""

from dataclasses import dataclass

import numpy as np


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as node arrays with one row per tree.

    The children of node ``i`` are ``2i + 1`` and ``2i + 2``, and a sample goes right if its feature
    exceeds the threshold. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for histogram-based Newton boosting with logistic loss."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 128
    ridge: float = 5.0
    min_gain: float = 1.0

    def fit(
        self, samples: np.ndarray, targets: np.ndarray, constraints: np.ndarray
    ) -> BoostedTrees:
        """Fit a model to ``targets`` in [0, 1]. With no samples, the model always predicts 0.5.

        The predicted probability is non-decreasing in features whose constraint is 1, and
        non-increasing in features whose constraint is -1.
        """
        prior = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
        shape = (self.n_trees if len(samples) else 0, 2**self.depth - 1)
        model = BoostedTrees(
            np.zeros(shape, np.intp),
            np.zeros(shape),
            np.zeros((shape[0], shape[1] + 1)),
            prior,
        )
        if not len(samples):
            return model
        edges = np.stack([self._bin_edges(column) for column in samples.T])
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        margins = np.full(len(samples), prior)
        for tree in range(self.n_trees):
            predictions = _sigmoid(margins)
            features, split_bins, leaf_values, leaf_indices = self._grow(
                bins,
                predictions - targets,
                predictions * (1 - predictions),
                constraints,
            )
            model.features[tree], model.thresholds[tree] = (
                features,
                edges[features, split_bins],
            )
            model.leaves[tree] = self.learning_rate * leaf_values
            margins += model.leaves[tree, leaf_indices]
        return model

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper edges of quantile bins, midway between adjacent values; the last is infinite."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.n_bins + 1) / self.n_bins, method="lower"
        )
        return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2

    def _grow(self, bins, gradients, hessians, constraints):
        """Grow one tree and return its split features, split bins, leaf values and each sample's leaf.

        A node's split bin is the last bin that goes to its left child.
        """
        n_features, n_samples = bins.shape
        node_ids, lower, upper = (
            np.zeros(n_samples, np.intp),
            np.array([-np.inf]),
            np.array([np.inf]),
        )
        features, split_bins = [], []
        for level in range(self.depth):
            nodes = np.arange(2**level)
            left_sums = np.empty((2, len(nodes), n_features, self.n_bins))
            for feature, histogram_indices in enumerate(node_ids * self.n_bins + bins):
                for stat_index, weights in enumerate((gradients, hessians)):
                    sums = np.bincount(
                        histogram_indices, weights, len(nodes) * self.n_bins
                    )
                    left_sums[stat_index, :, feature] = sums.reshape(
                        len(nodes), -1
                    ).cumsum(axis=1)
            total_sums = left_sums[..., -1:]
            bounds = (lower[:, None, None], upper[:, None, None])
            left_value, left_gain = self._best_value(*left_sums, *bounds)
            right_value, right_gain = self._best_value(
                *(total_sums - left_sums), *bounds
            )
            gain = left_gain + right_gain - self._best_value(*total_sums, *bounds)[1]
            gain[constraints[:, None] * (right_value - left_value) < 0] = 0

            feature, split_bin = np.divmod(
                gain.reshape(len(nodes), -1).argmax(axis=1), self.n_bins
            )
            should_split = gain[nodes, feature, split_bin] > self.min_gain
            midpoint = (left_value + right_value)[nodes, feature, split_bin] / 2
            direction = constraints[feature] * should_split
            split_bin[~should_split] = self.n_bins - 1
            child_direction = np.outer(direction, [-1, 1])
            lower = np.where(
                child_direction > 0, midpoint[:, None], lower[:, None]
            ).ravel()
            upper = np.where(
                child_direction < 0, midpoint[:, None], upper[:, None]
            ).ravel()
            node_ids = 2 * node_ids + (
                bins[feature[node_ids], np.arange(n_samples)] > split_bin[node_ids]
            )
            features.append(feature)
            split_bins.append(split_bin)
        sums = (
            np.bincount(node_ids, weights, len(lower))
            for weights in (gradients, hessians)
        )
        leaf_values = self._best_value(*sums, lower, upper)[0]
        return (
            np.concatenate(features),
            np.concatenate(split_bins),
            leaf_values,
            node_ids,
        )

    def _best_value(
        self, gradient, hessian, lower, upper
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a node's optimal value within its bounds, and the resulting loss reduction."""
        hessian = hessian + self.ridge
        value = np.clip(-gradient / hessian, lower, upper)
        return value, -(gradient + hessian * value / 2) * value
