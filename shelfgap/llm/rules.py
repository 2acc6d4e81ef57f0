"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules, lasso regression selects a sparse subset, and the
selected rules compile to a single human-readable Spark expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.llm.arrays import sigmoid

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3
_LASSO_STEPS = 600


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = Mapping[str, np.ndarray]


def evaluate_rule(rule: Rule, features: Statistics | Column) -> np.ndarray | Column:
    """Return whether each row meets all conditions, given named arrays or a struct column."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log-odds for label 1 are the intercept plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct of features."""
        terms = (
            F.when(evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = [
            f"{w:+.2f} if {' and '.join(map(str, r))}" for r, w in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    features: Statistics,
    labels: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, falling back to the smoothed base rate if a class is missing."""
    base_log_odds = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    if len(set(labels.tolist())) < 2:
        return RuleEnsemble(base_log_odds, {})
    rules = _generate_candidate_rules(
        features, labels, base_log_odds, n_trees, max_depth, seed
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(rules, key=len):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    if not rules_by_mask:
        return RuleEnsemble(base_log_odds, {})
    rules = list(rules_by_mask.values())
    design_matrix = np.stack([evaluate_rule(rule, features) for rule in rules], axis=1)
    intercept, weights = fit_lasso_logistic(design_matrix, labels, penalty)
    selected_idx = np.argsort(-np.abs(weights))[: np.count_nonzero(weights)]
    return RuleEnsemble(
        intercept, {rules[index]: float(weights[index]) for index in selected_idx}
    )


def _generate_candidate_rules(
    features: Statistics,
    labels: np.ndarray,
    base_log_odds: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Fit gradient-boosted trees of varying depth on subsamples and return the path to each node."""
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), base_log_odds)
    sample_size = min(len(labels), 200 + int(8 * len(labels) ** 0.5))
    rules = []
    for tree_idx in range(n_trees):
        probs = sigmoid(log_odds)
        residual = labels - probs
        hessian = probs * (1 - probs)
        sample_idx = rng.choice(len(labels), sample_size, replace=False)
        for leaf in _iter_leaf_paths(
            features, residual, sample_idx, (), 1 + tree_idx % max_depth
        ):
            rules += [leaf[:depth] for depth in range(1, len(leaf) + 1)]
            rows = evaluate_rule(leaf, features) if leaf else slice(None)
            log_odds[rows] += (
                _LEARNING_RATE * residual[rows].sum() / (hessian[rows].sum() + 1)
            )
    return list(dict.fromkeys(rules))


def _iter_leaf_paths(
    features: Statistics,
    residual: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[Rule]:
    if len(path) < max_depth and len(rows) >= 2 * _MIN_LEAF_ROWS:
        splits = (
            (*_find_best_split(v[rows], residual[rows]), name)
            for name, v in features.items()
        )
        gain, _, threshold, name = max(splits)
        if gain > 0:
            is_above = features[name][rows] > threshold
            for branch in (False, True):
                child_path = (*path, Condition(name, branch, threshold))
                yield from _iter_leaf_paths(
                    features, residual, rows[is_above == branch], child_path, max_depth
                )
            return
    yield path


def _find_best_split(
    values: np.ndarray, residual: np.ndarray
) -> tuple[float, float, float]:
    """Return the best split's squared-error reduction, relative gap (tie-breaker) and threshold."""
    order = np.argsort(values)
    values, n_left = values[order], np.arange(1, len(values))
    gaps = np.diff(values)
    is_valid = (gaps > 0) & (np.minimum(n_left, n_left[::-1]) >= _MIN_LEAF_ROWS)
    left_sum = np.cumsum(residual[order] - residual.mean())[:-1]
    gains = is_valid * left_sum**2 * len(values) / (n_left * n_left[::-1])
    best_idx = gains.argmax()
    margin = gaps[best_idx] / (values.std() or 1)
    return (
        round(float(gains[best_idx]), 10),
        float(margin),
        float(values[best_idx] + gaps[best_idx] / 2),
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression and return its intercept and weights.

    Minimises the mean log loss plus ``penalty`` times the L1 norm of the weights, using cyclic
    coordinate descent with clipped Newton steps. ``design_matrix`` must be boolean.
    """
    unique_rows, counts = np.unique(
        np.column_stack([design_matrix, labels > 0]), axis=0, return_counts=True
    )
    sample_weight = counts / len(labels)
    target = unique_rows[:, -1]
    rows_by_feature = [
        np.arange(len(unique_rows)),
        *map(np.flatnonzero, unique_rows[:, :-1].T),
    ]
    weights = np.zeros(len(rows_by_feature))
    log_odds = np.zeros(len(unique_rows))
    for iteration in range(_LASSO_STEPS):
        # Decay the penalty from a high initial value so the most predictive rules enter first.
        current_penalty = max(penalty, 0.2 * 0.97**iteration)
        for index in (
            range(len(rows_by_feature))
            if iteration % 10 == 0
            else np.flatnonzero(weights)
        ):
            rows = rows_by_feature[index]
            probs = sigmoid(log_odds[rows])
            gradient = sample_weight[rows] @ (probs - target[rows])
            hessian = sample_weight[rows] @ (probs * (1 - probs)) + 1e-12
            unpenalised = weights[index] - gradient / hessian
            thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - (index > 0) * current_penalty / hessian, 0
            )
            step = np.clip(thresholded - weights[index], -1, 1)
            weights[index] += step
            log_odds[rows] += step
    return float(weights[0]), weights[1:]
