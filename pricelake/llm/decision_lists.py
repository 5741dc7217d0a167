"""Learn ordered, interpretable threshold rules that Spark can evaluate as one CASE expression.

The method is sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen,
1995). Each rule is grown on two thirds of the examples and pruned on the rest. The examples it
covers are then removed, and the next rule is learnt on the remainder.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the feature's values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


class DecisionList(NamedTuple):
    """Ordered rules that override the ``default`` label. The first matching rule applies."""

    rules: list[Rule]
    default: bool

    def verdict(self) -> Column:
        """Predict a row's label from its feature columns. Nulls never satisfy a condition."""
        return self._cases([not self.default] * len(self.rules), self.default)

    def reason(self) -> Column:
        """Return the text of the first matching rule, or ``default`` if none matches."""
        return self._cases(
            [" and ".join(map(str, rule)) for rule in self.rules], "default"
        )

    def _cases(self, outcomes: list[bool] | list[str], fallback: bool | str) -> Column:
        case_expr = when(lit(False), fallback)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(
                reduce(and_, (c.holds(col(c.feature)) for c in rule)), outcome
            )
        return case_expr.otherwise(fallback)


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules for the minority class from shuffled examples with boolean labels.

    Learning stops when the next rule would have fewer than ``min_support`` true positives, or
    precision below ``min_precision``. The default label is the majority class, or true if the
    classes are tied or the input is empty.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    remaining = np.ones(len(labels), bool)
    rules = []
    while (is_target & remaining).sum() >= min_support:
        holdout = _select_every_third(remaining & is_target) | _select_every_third(
            remaining & ~is_target
        )
        unpruned_rule = _grow_rule(features, is_target, remaining & ~holdout)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, features, is_target, holdout)
        covered = _coverage_mask(rule, features) & remaining
        covered_holdout = covered & holdout
        precision = min(
            is_target[mask].mean() for mask in (covered, covered_holdout) if mask.any()
        )
        if precision < min_precision or is_target[covered].sum() < min_support:
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(rules, default)


def _select_every_third(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _coverage_mask(rule: Rule, features: Features) -> np.ndarray:
    return reduce(
        and_, (condition.holds(features[condition.feature]) for condition in rule)
    )


def _grow_rule(features: Features, is_target: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule is pure or no gain is positive."""
    rule = ()
    while not is_target[covered].all():
        gain, condition = max(
            _find_best_split(name, values[covered], is_target[covered])
            for name, values in features.items()
        )
        if gain <= 0:
            break
        rule += (condition,)
        covered = covered & condition.holds(features[condition.feature])
    return rule


def _find_best_split(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition]:
    """Score both sides of each candidate threshold by FOIL information gain and return the best."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, Condition(name, True, np.inf)
    positives_below = np.cumsum(np.bincount(value_indices, is_target))[:-1]
    totals_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives = np.stack([positives_below, is_target.sum() - positives_below])
    totals = np.stack([totals_below, len(values) - totals_below])
    gains = positives * np.log2(np.maximum(positives, 1) / totals / is_target.mean())
    above, split = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains.max()), Condition(
        name, bool(above), float(unique_values[split : split + 2].mean())
    )


def _prune_rule(
    rule: Rule, features: Features, is_target: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule with the fewest errors on the holdout set."""
    if not (is_target & holdout).any():
        return rule
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes,
        key=lambda prefix: (_coverage_mask(prefix, features) != is_target)[
            holdout
        ].sum(),
    )
