"""Gradient-boosted trees over small integer features, fitted on aggregated counts and scored as a SQL expression."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE, _RIDGE = 0.3, 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Tally:
    """Distinct rows of ``features``, each with its positive label count (``positives``) and ``total`` example count."""

    features: np.ndarray
    positives: np.ndarray
    total: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.

    An example goes right if its feature value exceeds the node's threshold. Its log-odds are ``bias`` plus the sum
    of the leaf values it reaches.
    """

    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(cls, counts: Tally, trees: int, depth: int) -> "BoostedTrees":
        """Fit trees sequentially, each taking a Newton step on the logistic loss of the current ensemble."""
        margins = np.zeros(len(counts.total))
        fitted_trees = []
        for _ in range(trees):
            probs = _sigmoid(margins)
            gradients = counts.total * probs - counts.positives
            hessians = counts.total * probs * (1 - probs)
            fitted_trees.append(_grow_tree(counts.features, gradients, hessians, depth))
            margins += cls(*(array[None] for array in fitted_trees[-1]))._margins(
                counts.features
            )
        return cls(*map(np.stack, zip(*fitted_trees)))

    def calibrated(self, held_out: Tally) -> "BoostedTrees":
        """Return a copy of the model calibrated on held-out data using Platt scaling (Platt, 1999)."""
        negatives = held_out.total - held_out.positives
        # Smooth the labels with one pseudo-count per class; otherwise perfectly separable data has no optimum.
        targets = held_out.positives * (
            1 - 1 / (held_out.positives.sum() + 2)
        ) + negatives / (negatives.sum() + 2)
        inputs = np.column_stack(
            [self._margins(held_out.features), np.ones(len(targets))]
        )
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(inputs @ coefs)
            hessian = (inputs.T * (held_out.total * probs * (1 - probs))) @ inputs
            coefs -= np.linalg.solve(
                hessian + 1e-6 * np.eye(2),
                inputs.T @ (held_out.total * probs - targets),
            )
        return replace(
            self,
            leaves=coefs[0] * self.leaves,
            bias=float(coefs[0] * self.bias + coefs[1]),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        return _sigmoid(self._margins(features))

    def probability(self, features: Column) -> Column:
        """Build a SQL expression that predicts the positive-class probability from a feature array column.

        The expression traverses the trees, which are embedded as array literals.
        """
        tree_count, leaf_count = self.leaves.shape
        split_features = _array_literal(self.split_features, "int")
        thresholds = _array_literal(self.thresholds, "int")
        leaves = _array_literal(self.leaves, "double")

        def add_tree_score(acc: Column, offset: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return 2 * node + (
                    features[split_features[offset + node]] > thresholds[offset + node]
                ).cast("int")

            leaf = F.aggregate(
                F.array_repeat(F.lit(0), self._depth), F.lit(1), select_child
            )
            return acc + leaves[offset + leaf - leaf_count]

        margin = F.aggregate(
            _array_literal(np.arange(tree_count) * leaf_count, "int"),
            F.lit(self.bias),
            add_tree_score,
        )
        return 1 / (1 + F.exp(-margin))

    @property
    def _depth(self) -> int:
        return self.leaves.shape[1].bit_length() - 1

    def _margins(self, features: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.leaves))[:, None]
        row_ids = np.arange(len(features))
        nodes = np.ones((len(tree_ids), len(row_ids)), int)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                features[row_ids, self.split_features[tree_ids, nodes]]
                > self.thresholds[tree_ids, nodes]
            )
        return self.bias + self.leaves[tree_ids, nodes - self.leaves.shape[1]].sum(
            axis=0
        )


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level, using feature histograms to choose the highest-gain split at each node."""
    (row_count, feature_count), bin_count, leaf_count = (
        features.shape,
        features.max(initial=0) + 1,
        1 << depth,
    )
    split_features, thresholds, nodes = (
        np.zeros(leaf_count, int),
        np.zeros(leaf_count, int),
        np.ones(row_count, int),
    )
    for level in range(depth):
        node_count = 1 << level
        bin_indices = (
            (nodes - node_count)[:, None] * feature_count + np.arange(feature_count)
        ) * bin_count + features
        left_gradient, left_hessian = (
            np.bincount(
                bin_indices.ravel(),
                np.repeat(weights, feature_count),
                node_count * feature_count * bin_count,
            )
            .reshape(node_count, feature_count, bin_count)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        right_gradient = left_gradient[..., -1:] - left_gradient
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_gradient**2 / (left_hessian + _RIDGE) + right_gradient**2 / (
            right_hessian + _RIDGE
        )
        best_splits = gains.reshape(node_count, -1).argmax(axis=1)
        (
            split_features[node_count : 2 * node_count],
            thresholds[node_count : 2 * node_count],
        ) = np.divmod(best_splits, bin_count)
        nodes = 2 * nodes + (
            features[np.arange(row_count), split_features[nodes]] > thresholds[nodes]
        )
    leaf_gradient, leaf_hessian = (
        np.bincount(nodes - leaf_count, weights, leaf_count)
        for weights in (gradients, hessians)
    )
    return (
        split_features,
        thresholds,
        -_LEARNING_RATE * leaf_gradient / (leaf_hessian + _RIDGE),
    )


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    """Build an array that is constant-folded into one literal. Much faster than creating a literal per element."""
    return F.split(F.lit(" ".join(map(repr, values.ravel().tolist()))), " ").cast(
        f"array<{element_type}>"
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
