"""Gradient-boosted trees with calibrated probabilities, fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass, replace

import numpy as np

_LEARNING_RATE = 0.3
_REGULARISATION = 1.0
_MIN_GAIN = 0.2
_CALIBRATION_STEPS = 200


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are plain floats."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose summed output, scaled by ``slope`` and shifted by ``intercept``, is the predicted log odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 4
    ) -> "Forest":
        """Fit each tree to a Newton step on the logistic loss. Features must be small, non-negative integers."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probabilities = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                    depth,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Forest":
        """Return a copy calibrated by Platt scaling on held-out rows. Targets are smoothed to keep the fit finite."""
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        design = np.column_stack([self._margins(features), np.ones(len(labels))])
        # Use an upper bound on the Hessian so that the updates cannot overshoot.
        inverse_hessian = np.linalg.pinv(design.T @ design / 4)
        coefficients = np.array([1.0, 0.0])
        for _ in range(_CALIBRATION_STEPS):
            coefficients += (
                inverse_hessian @ design.T @ (targets - _sigmoid(design @ coefficients))
            )
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, features_expr: str) -> str:
        """Return the SQL equivalent of :meth:`probabilities` for the feature array ``features_expr``."""
        trees_sql = ", ".join(_tree_to_sql(tree, features_expr) for tree in self.trees)
        margin_sql = f"aggregate(array({trees_sql}), 0D, (total, leaf) -> total + leaf)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin_sql} + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    def score_leaf(residual_sum, hessian_sum):
        return residual_sum**2 / (hessian_sum + _REGULARISATION)

    best_split = None
    best_score = score_leaf(residuals.sum(), hessians.sum()) + _MIN_GAIN
    for feature, values in enumerate(features.T if depth else []):
        cum_residuals = np.bincount(values, residuals).cumsum()
        cum_hessians = np.bincount(values, hessians).cumsum()
        scores = score_leaf(cum_residuals, cum_hessians) + score_leaf(
            cum_residuals[-1] - cum_residuals, cum_hessians[-1] - cum_hessians
        )
        if scores.max() > best_score:
            best_split = (feature, int(scores.argmax()))
            best_score = scores.max()
    if best_split is None:
        return float(
            _LEARNING_RATE * residuals.sum() / (hessians.sum() + _REGULARISATION)
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (is_low, ~is_low)
        ),
    )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.at_most,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float, features_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, features_expr)
    high_sql = _tree_to_sql(tree.high, features_expr)
    return (
        f"if({features_expr}[{tree.feature}] <= {tree.at_most}, {low_sql}, {high_sql})"
    )
