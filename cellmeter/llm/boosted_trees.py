"""Gradient-boosted trees that are fitted on a small sample and scored by a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.llm.columns import nested_literal

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, limit: array<double>, value: array<double>>>"
)
_LEAF_PENALTY = 1.0
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees as heaps, one per row: node n leads to 2n, or over its limit 2n + 1."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits on the way to a leaf."""
        return self.features.shape[1].bit_length() - 1

    def margins(self, points: np.ndarray) -> np.ndarray:
        """The log-odds for each row of `points`."""
        trees = np.arange(len(self.features))[:, None]
        rows = np.arange(len(points))
        nodes = np.ones((len(trees), len(points)), int)
        for _ in range(self.depth):
            right = (
                points[rows, self.features[trees, nodes]] > self.limits[trees, nodes]
            )
            nodes = 2 * nodes + right
        return self.values[trees, nodes].sum(axis=0)

    def margin(self, point: Column) -> Column:
        """The log-odds for an array of doubles."""
        trees = [
            {
                "feature": feature.tolist(),
                "limit": limit.tolist(),
                "value": value.tolist(),
            }
            for feature, limit, value in zip(
                self.features, self.limits, self.values, strict=True
            )
        ]

        def add_tree(margin: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                right = F.get(point, F.get(tree["feature"], node)) > F.get(
                    tree["limit"], node
                )
                return 2 * node + right.cast("int")

            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(1), descend)
            return margin + F.get(tree["value"], leaf)

        return F.aggregate(nested_literal(trees, _TREES_SCHEMA), F.lit(0.0), add_tree)


def fit_boosted_trees(
    points: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.3,
) -> BoostedTrees:
    """Minimize the logistic loss; each tree takes a Newton step from the margins so far."""
    features = np.zeros((trees, 2**depth), int)
    limits = np.zeros((trees, 2**depth))
    values = np.zeros((trees, 2 ** (depth + 1)))
    binned = [np.unique(column, return_inverse=True) for column in points.T]
    margins = np.zeros(len(points))
    for feature, limit, value in zip(features, limits, values, strict=True):
        probabilities = sigmoid(margins)
        slopes = (labels - probabilities, probabilities * (1 - probabilities))
        nodes = np.ones(len(points), int)
        for level in range(depth):
            at_level = slice(2**level, 2 ** (level + 1))
            feature[at_level], limit[at_level] = _find_best_splits(
                binned, slopes, nodes, 2**level
            )
            nodes = 2 * nodes + (
                points[np.arange(len(points)), feature[nodes]] > limit[nodes]
            )
        gradient, curvature = (
            np.bincount(nodes, slope, len(value)) for slope in slopes
        )
        value[:] = rate * gradient / (curvature + _LEAF_PENALTY)
        margins += value[nodes]
    return BoostedTrees(features, limits, values)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and offset that turn the margins of held-out rows into calibrated log-odds."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([margins, np.ones(len(margins))])
    fitted = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probabilities = sigmoid(fitted @ inputs)
        curvature = inputs * probabilities * (1 - probabilities) @ inputs.T + np.eye(2)
        fitted += np.linalg.solve(curvature, inputs @ (targets - probabilities))
    return float(fitted[0]), float(fitted[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities with these log-odds."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _find_best_splits(
    binned: list[tuple], slopes: tuple, nodes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The feature and limit of greatest gain for each of the `width` nodes of one level."""
    gains, limits = [], []
    for levels, bins in binned:
        cells = (nodes - width) * len(levels) + bins
        gradient, curvature = (
            np.bincount(cells, slope, width * len(levels))
            .reshape(width, -1)
            .cumsum(axis=1)
            for slope in slopes
        )
        gain = gradient**2 / (curvature + _LEAF_PENALTY)
        gain += (gradient[:, -1:] - gradient) ** 2 / (
            curvature[:, -1:] - curvature + _LEAF_PENALTY
        )
        gains.append(gain.max(axis=1))
        limits.append(levels[gain.argmax(axis=1)])
    best = np.argmax(gains, axis=0)
    return best, np.array(limits)[best, np.arange(width)]
