"""A small classification tree that turns into a column expression."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class SplitNode:
    """Examples whose feature is at most the threshold go ``below``, the others ``above``."""

    feature: str
    threshold: float
    below: SplitNode | bool
    above: SplitNode | bool


def fit_tree(
    features: Mapping[str, np.ndarray], labels: np.ndarray, depth: int
) -> SplitNode | bool:
    """Split by least Gini impurity until leaves are pure or ``depth`` deep. A tied leaf says yes."""
    if not depth or labels.all() or not labels.any():
        return bool(2 * labels.sum() >= len(labels))
    options = [
        (
            sum(
                len(side) * side.var()
                for side in (labels[values <= cut], labels[values > cut])
            ),
            name,
            cut,
        )
        for name, values in features.items()
        for cut in _midpoints(values)
    ]
    if not options:
        return fit_tree(features, labels, 0)
    _, feature, threshold = min(options, key=lambda option: round(option[0], 9))
    is_below = features[feature] <= threshold
    sides = (
        fit_tree(
            {name: values[side] for name, values in features.items()},
            labels[side],
            depth - 1,
        )
        for side in (is_below, ~is_below)
    )
    return SplitNode(feature, threshold, *sides)


def predict_with_tree(
    tree: SplitNode | bool, feature: Callable[[str], Column]
) -> Column:
    """The tree's answer, given how to get a feature by its name."""
    if isinstance(tree, bool):
        return lit(tree)
    is_below = feature(tree.feature) <= tree.threshold
    return when(is_below, predict_with_tree(tree.below, feature)).otherwise(
        predict_with_tree(tree.above, feature)
    )


def _midpoints(values: np.ndarray) -> list[float]:
    distinct = np.unique(values)
    return ((distinct[1:] + distinct[:-1]) / 2).tolist()
