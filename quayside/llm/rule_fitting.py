"""Fit a sparse rule ensemble (RuleFit) to a bounded sample.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every path in a set of shallow boosted
trees is a candidate rule, and lasso logistic regression selects a sparse subset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 30
_MAX_SWEEPS = 50
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A split condition: feature > threshold if `above` is true, otherwise feature <= threshold."""

    feature: int
    threshold: float
    above: bool


Path = tuple[Condition, ...]


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> tuple[float, dict[Path, float]]:
    """Return the intercept and nonzero rule weights, or just the smoothed prior log-odds if a class is missing."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return prior, {}
    # Deduplicate rules that match the same rows, keeping the shortest.
    path_by_mask: dict[bytes, Path] = {}
    for path in sorted(
        _boosted_paths(features, labels, prior, trees, depth, seed), key=len
    ):
        path_by_mask.setdefault(np.packbits(holds(path, features)).tobytes(), path)
    paths = list(path_by_mask.values())
    design = np.column_stack([holds(path, features) for path in [(), *paths]])
    intercept, *weights = lasso_logistic(design, labels, penalty).tolist()
    return intercept, {path: weight for path, weight in zip(paths, weights) if weight}


def holds(path: Path, features: np.ndarray) -> np.ndarray:
    mask = np.ones(len(features), bool)
    for feature, threshold, above in path:
        mask &= (features[:, feature] > threshold) == above
    return mask


def _boosted_paths(
    features: np.ndarray,
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[Path]:
    """Yield the path to each node. For diversity, subsample half the rows per tree and half the features per split."""
    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), prior)
    for _ in range(trees):
        probabilities = _sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = [((), rng.permutation(len(labels))[: (len(labels) + 1) // 2])]
        while nodes:
            path, rows = nodes.pop()
            candidates = rng.permutation(features.shape[1])[
                : (features.shape[1] + 1) // 2
            ]
            split = (
                _best_split(features[rows], residuals[rows], candidates)
                if len(path) < depth
                else None
            )
            if split is None:
                margins[holds(path, features)] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (Condition(*split, False), Condition(*split, True)):
                yield (*path, condition)
                nodes.append(
                    ((*path, condition), rows[holds((condition,), features[rows])])
                )


def _best_split(
    features: np.ndarray, residuals: np.ndarray, candidates: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold that most reduce residual variance, or None if no valid split does."""
    best_split, best_gain = None, 1e-9
    n_left = np.arange(1, len(residuals))
    n_right = n_left[::-1]
    for feature in candidates.tolist():
        order = np.argsort(features[:, feature], kind="stable")
        values = features[order, feature]
        is_valid = (values[1:] > values[:-1]) & (
            np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
        )
        gains = (
            is_valid
            * np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
            * (1 / n_left + 1 / n_right)
        )
        if gains.max(initial=0) > best_gain:
            best_index = gains.argmax()
            best_split = (feature, float(values[best_index : best_index + 2].mean()))
            best_gain = gains[best_index]
    return best_split


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for a boolean design matrix by minimizing mean log loss plus `penalty` times their L1 norm.

    The first column is the intercept and is not penalized. Each Newton step is solved by coordinate descent.
    """
    _, unique_indices, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_weights = np.bincount(inverse) / len(labels)
    positive_weights = np.bincount(inverse, labels) / len(labels)
    design = design[unique_indices].astype(float)
    penalties = np.where(np.arange(design.shape[1]) > 0, penalty, 0)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            row_weights @ np.logaddexp(0, margins)
            - positive_weights @ margins
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (row_weights * probabilities - positive_weights)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        scaled = design[:, active]
        scaled *= np.sqrt(
            row_weights * np.maximum(probabilities * (1 - probabilities), 1e-6)
        )[:, None]
        step = np.zeros_like(weights)
        new_weights = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        step[active] = new_weights - weights[active]
        while loss(weights + step) > loss(weights) and np.abs(step).max() > _TOLERANCE:
            step /= 2
        weights += step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_MAX_SWEEPS):
        for column, curvature in enumerate(hessian.diagonal().tolist()):
            rho = curvature * weights[column] - gradient[column]
            new_weight = (
                rho - min(max(rho, -penalties[column]), penalties[column])
            ) / curvature
            if new_weight != weights[column]:
                gradient += (new_weight - weights[column]) * hessian[column]
                weights[column] = new_weight
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
