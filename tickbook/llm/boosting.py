"""Gradient-boosted trees over counts of small integer features.

All rows with the same features count as one weighted row, so the table that a
model is fitted on is bounded by the features' ranges, however many rows were
counted. The fitted model is a Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class BoostedTrees:
    """Trees of depth two as (feature, limit, left, right), whose leaves are numbers, and the score from which to accept."""

    start: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    accept_from: float = float("inf")


def _split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, depth: int) -> tuple | float:
    """The best tree below a node; a leaf is one Newton step."""
    leaf = float(slope[rows].sum() / (curve[rows].sum() + 1.0))
    best = (1e-6, None)
    if depth:
        for k in range(x.shape[1]):
            for limit in np.unique(x[rows, k])[:-1]:
                left = rows & (x[:, k] <= limit)
                right = rows & ~left
                gain = sum(slope[r].sum() ** 2 / (curve[r].sum() + 1.0) for r in (left, right)) - slope[rows].sum() ** 2 / (curve[rows].sum() + 1.0)
                if gain > best[0]:
                    best = (gain, (k, int(limit), left, right))
    if best[1] is None:
        return leaf
    k, limit, left, right = best[1]
    return k, limit, _split(x, slope, curve, left, depth - 1), _split(x, slope, curve, right, depth - 1)


def _value(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    k, limit, left, right = tree
    return np.where(x[:, k] <= limit, _value(left, x), _value(right, x))


def fit(x: np.ndarray, good: np.ndarray, bad: np.ndarray, check_good: np.ndarray, check_bad: np.ndarray,
        precision: float, rounds: int = 15, rate: float = 0.5) -> BoostedTrees:
    """Fit to the numbers of good and bad rows with each combination of features.

    ``check_good`` and ``check_bad`` count rows kept out of training; the score
    from which to accept is the least that has the given precision on them, and
    infinite if none has.
    """
    model = BoostedTrees()
    if not len(x) or not good.sum():
        return model
    model.start = float(np.log((good.sum() + 1) / (bad.sum() + 1)))
    score, rows = np.full(len(x), model.start), np.ones(len(x), bool)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        tree = _split(x, good * (1 - p) - bad * p, (good + bad) * p * (1 - p), rows, 2)
        model.trees.append((rate, tree))
        score += rate * _value(tree, x)
    order = np.argsort(-score, kind="stable")
    right, wrong = np.cumsum(check_good[order]), np.cumsum(check_bad[order])
    last = np.append(np.diff(score[order]) != 0, True)
    fine = np.flatnonzero(last & (right > 0) & (right >= precision * (right + wrong)))
    if len(fine):
        model.accept_from = float(score[order][fine[-1]]) - 1e-9
    return model


def score(model: BoostedTrees, features: list[Column]) -> Column:
    """The model's log-odds as an expression of the feature columns."""
    def expression(tree: tuple | float) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        k, limit, left, right = tree
        return F.when(features[k] <= limit, expression(left)).otherwise(expression(right))

    total = F.lit(model.start)
    for rate, tree in model.trees:
        total = total + F.lit(rate) * expression(tree)
    return total
