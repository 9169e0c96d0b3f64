"""Gradient-boosted trees that are fitted on a small sample and evaluated as a Spark expression.

As an expression, the model can score array elements directly, without exploding them into rows,
assembling vectors or calling Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit

from lodgemart.llm.calibration import logistic

_SPLITS_PER_FEATURE = 64
_LEAF_PENALTY = 1.0


class Tree(NamedTuple):
    """A full binary decision tree stored as arrays.

    Node ``n`` branches to ``2n + 2`` if its feature exceeds the threshold, otherwise to ``2n + 1``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to the positive-class log odds."""

    trees: Sequence[Tree]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit on integer features using Newton boosting with logistic loss.

        Empty input produces a model with no trees.
        """
        if not len(features):
            return cls([], depth)
        quantiles = np.quantile(
            features, np.linspace(0, 1, _SPLITS_PER_FEATURE), axis=0, method="lower"
        )
        splits = np.array(
            [
                (i, threshold)
                for i, values in enumerate(quantiles.T)
                for threshold in np.unique(values)
            ]
        )
        above_threshold = (features[:, splits[:, 0]] > splits[:, 1]).astype(float)
        margins, trees = np.zeros(len(features)), []
        for _ in range(num_rounds):
            probs = logistic(margins)
            best_splits, leaves, leaf_indices = _fit_tree(
                above_threshold, labels - probs, probs * (1 - probs), depth
            )
            trees.append(
                Tree(
                    splits[best_splits, 0],
                    splits[best_splits, 1],
                    learning_rate * leaves,
                )
            )
            margins += learning_rate * leaves[leaf_indices]
        return cls(trees, depth)

    def of_values(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a NumPy feature matrix."""
        margins = np.zeros(len(features))
        row_indices = np.arange(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        features[row_indices, tree.features[node]]
                        > tree.thresholds[node]
                    )
                )
            margins += tree.leaves[node - len(tree.features)]
        return margins

    def of_column(self, features: Column) -> Column:
        """Predict log odds from a feature array column, evaluating it once per tree and level."""
        if not self.trees:
            return lit(0.0)

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                above_threshold = (
                    features[tree["features"][node]] > tree["thresholds"][node]
                )
                return 2 * node + 1 + above_threshold.cast("int")

            leaf = aggregate(lit(list(range(self.depth))), lit(0), descend)
            return acc + tree["leaves"][leaf - (2**self.depth - 1)]

        ensemble = expr(f"array({', '.join(map(_tree_to_sql, self.trees))})")
        return aggregate(ensemble, lit(0.0), add_leaf_value)


def _fit_tree(
    above_threshold: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split index, each leaf's value and each row's leaf index."""
    node, best_splits = np.zeros(len(above_threshold), int), []
    for level in range(depth):
        node_mask = node == np.arange(2**level)[:, None]
        weights = np.stack([node_mask * residuals, node_mask * hessians])
        right = weights @ above_threshold
        left = weights.sum(axis=2, keepdims=True) - right
        gains = sum(side[0] ** 2 / (side[1] + _LEAF_PENALTY) for side in (left, right))
        best_splits.append(gains.round(9).argmax(axis=1))
        node = 2 * node + above_threshold[
            np.arange(len(above_threshold)), best_splits[-1][node]
        ].astype(int)
    residual_sums, hessian_sums = (
        np.bincount(node, values, 2**depth) for values in (residuals, hessians)
    )
    return (
        np.concatenate(best_splits),
        residual_sums / (hessian_sums + _LEAF_PENALTY),
        node,
    )


def _tree_to_sql(tree: Tree) -> str:
    def to_sql_array(values: np.ndarray, suffix: str = "") -> str:
        return f"array({', '.join(f'{value}{suffix}' for value in values.tolist())})"

    return (
        f"struct({to_sql_array(tree.features)} AS features, {to_sql_array(tree.thresholds)} AS thresholds, "
        f"{to_sql_array(tree.leaves, 'D')} AS leaves)"
    )
