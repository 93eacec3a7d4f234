"""Sparse logistic regression over conjunctive rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules, one for the path to each node. Lasso selects a small
subset, which compiles to a native column expression that needs no Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast.functions.combine import sum_columns, all_of

_NOISE_ESTIMATES = 4
_MAX_NEWTON_STEPS = 100
_NEW_RULES_PER_STEP = 32
_MAX_COORDINATE_STEPS = 2_000
_TOLERANCE = 1e-9


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1, given a struct with one field per statistic."""
        terms = [
            F.when(
                all_of(condition.column(statistics) for condition in rule), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow, even with many rules.
        while len(terms) > 1:
            terms = [sum_columns(terms[i : i + 2]) for i in range(0, len(terms), 2)]
        return 1 / (1 + F.exp(-sum_columns([F.lit(self.intercept), *terms])))

    def describe(self) -> list[tuple[str, float]]:
        """Return (rule description, weight) pairs, sorted by descending absolute weight."""
        descriptions = [
            (" AND ".join(map(str, rule)), w) for rule, w in self.weights.items()
        ]
        return sorted(descriptions, key=lambda item: -abs(item[1]))


@dataclass(frozen=True)
class RuleTrainer:
    """Rule ensemble trainer and its hyperparameters.

    Attributes:
        row_share: Fraction of rows sampled per tree, and of features sampled per split.
        least_noise: Lower bound on the label noise, which is estimated from the residuals. The
            lasso penalty is the largest gradient that this noise could produce for any rule (Sun
            and Zhang, 2012).
    """

    n_trees: int = 60
    max_depth: int = 3
    min_leaf_rows: int = 2
    row_share: float = 0.5
    shrinkage: float = 0.05
    least_noise: float = 0.02
    seed: int = 42

    def fit(
        self, features: np.ndarray, labels: np.ndarray, feature_names: Sequence[str]
    ) -> RuleEnsemble:
        """Fit an ensemble to 0/1 ``labels``. ``features`` has one column per feature name.

        If either class is missing, return an intercept-only model based on the class counts, with
        additive smoothing of 0.5.
        """
        prior_log_odds = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        # Deduplicate rules that match the same rows, keeping the shortest.
        rule_by_mask = {}
        if 0 < labels.sum() < len(labels):
            candidates = self._propose(features, labels, feature_names)
            for rule, matches in sorted(
                candidates, key=lambda candidate: len(candidate[0])
            ):
                rule_by_mask.setdefault(matches.tobytes(), rule)
        if not rule_by_mask:
            return RuleEnsemble(prior_log_odds, {})
        matches = np.array([np.frombuffer(mask, bool) for mask in rule_by_mask]).T
        # Penalize longer rules more, so conditions are not added just to fit a few noisy rows.
        rule_lengths = np.array([len(rule) for rule in rule_by_mask.values()])
        penalty_factors = np.sqrt(
            rule_lengths * len(labels) * np.log1p(len(rule_lengths)) / 2
        )
        noise = 0.0
        for _ in range(_NOISE_ESTIMATES):
            penalty = penalty_factors * max(noise, self.least_noise)
            intercept, *weights = fit_lasso_logistic(matches, labels, penalty)
            noise = np.std(
                labels - _sigmoid(intercept + np.einsum("ij,j->i", matches, weights))
            )
        nonzero_weights = {
            rule: float(w) for rule, w in zip(rule_by_mask.values(), weights) if w
        }
        return RuleEnsemble(float(intercept), nonzero_weights)

    def _propose(
        self, features: np.ndarray, labels: np.ndarray, feature_names: Sequence[str]
    ) -> Iterator[tuple[Rule, np.ndarray]]:
        """Grow boosted trees and yield the decision path and row mask of each non-root node."""
        rng = np.random.default_rng(self.seed)
        columns = np.ascontiguousarray(features.T)
        sort_indices = columns.argsort(axis=1, kind="stable")
        residuals = labels - labels.mean()
        for _ in range(self.n_trees):
            in_bag = rng.random(len(labels)) < self.row_share
            nodes = [((), np.ones(len(labels), bool))]
            while nodes:
                path, node_mask = nodes.pop()
                train_mask, splits = node_mask & in_bag, []
                if len(path) < self.max_depth:
                    for feature_idx in np.flatnonzero(
                        rng.random(len(feature_names)) < self.row_share
                    ):
                        rows = sort_indices[feature_idx][
                            train_mask[sort_indices[feature_idx]]
                        ]
                        split = self._best_cut(
                            columns[feature_idx, rows], residuals[rows]
                        )
                        splits.append((*split, feature_idx))
                gain, threshold, feature_idx = max(splits, default=(0, None, None))
                if gain > _TOLERANCE:
                    for is_above in (False, True):
                        condition = Condition(
                            feature_names[feature_idx], is_above, threshold
                        )
                        branch_mask = (columns[feature_idx] > threshold) == is_above
                        nodes.append(((*path, condition), node_mask & branch_mask))
                        yield nodes[-1]
                elif train_mask.any():
                    residuals[node_mask] -= (
                        self.shrinkage * residuals[train_mask].mean()
                    )

    def _best_cut(
        self, sorted_values: np.ndarray, residuals: np.ndarray
    ) -> tuple[float, float]:
        """Return the squared-error reduction and midpoint threshold of the best split."""
        n_rows = len(sorted_values)
        n_left = np.flatnonzero(np.diff(sorted_values)) + 1
        n_left = n_left[np.minimum(n_left, n_rows - n_left) >= self.min_leaf_rows]
        if not len(n_left):
            return 0.0, 0.0
        left_sums = np.cumsum(residuals - residuals.mean())[n_left - 1]
        gains = left_sums**2 * n_rows / (n_left * (n_rows - n_left))
        split_idx = n_left[gains.argmax()]
        return float(gains.max()), float(
            sorted_values[split_idx - 1 : split_idx + 1].mean()
        )


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    """Return the intercept and boolean feature weights that minimize the L1-penalized log-loss.

    Each Newton step solves its quadratic approximation by coordinate descent (Friedman, Hastie and
    Tibshirani, 2010). Rows with identical features are grouped and weighted by their count.
    """
    _, unique_indices, group_ids = np.unique(
        np.packbits(features, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.column_stack(
        [np.ones(len(unique_indices), bool), features[unique_indices]]
    )
    n_rows = np.bincount(group_ids)
    n_positives = np.bincount(group_ids, labels)
    penalties = np.append(0, np.broadcast_to(penalty, features.shape[1]))

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return design[:, weights != 0] @ weights[weights != 0]

    def compute_loss(weights: np.ndarray) -> float:
        margins = compute_margins(weights)
        return (
            n_rows @ np.logaddexp(0, margins)
            - n_positives @ margins
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(compute_margins(weights))
        gradient = np.einsum("ij,i->j", design, n_rows * probs - n_positives)
        # A zero weight stays zero unless its absolute gradient exceeds its penalty. Adding only the
        # largest KKT violations to the active set at each step keeps the matrices small.
        violations = np.where(weights == 0, np.abs(gradient) - penalties, np.inf)
        active = np.argsort(-violations, kind="stable")[
            : np.count_nonzero(weights) + _NEW_RULES_PER_STEP
        ]
        active = np.union1d([0], active[violations[active] > 0])
        scaled = (
            design[:, active]
            * np.sqrt(n_rows * probs * (1 - probs) + _TOLERANCE)[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        previous_loss = compute_loss(weights)
        while compute_loss(weights + step) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - compute_loss(weights) <= _TOLERANCE * previous_loss:
            break
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize the L1-penalized quadratic by greedy coordinate descent and return the step."""
    weights = initial_weights.copy()
    curvature = hessian.diagonal()
    for _ in range(_MAX_COORDINATE_STEPS):
        linear_terms = curvature * weights - gradient
        candidate_weights = (
            np.sign(linear_terms)
            * np.maximum(np.abs(linear_terms) - penalties, 0)
            / curvature
        )
        gains = curvature * (candidate_weights - weights) ** 2
        index = gains.argmax()
        if gains[index] <= _TOLERANCE:
            break
        gradient = gradient + hessian[index] * (
            candidate_weights[index] - weights[index]
        )
        weights[index] = candidate_weights[index]
    return weights - initial_weights
