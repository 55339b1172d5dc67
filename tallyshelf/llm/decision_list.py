"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]

# A rule can fail validation because of an unlucky holdout split, so stop only after this many consecutive failures.
_MAX_ATTEMPTS = 4


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict the target class, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _find_best_condition(features: Features, target: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL information gain, with its threshold midway between adjacent values."""
    best_condition, best_gain = None, 1e-9
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        split_indices = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        if not len(split_indices):
            continue
        positives_below = np.cumsum(target[order])[split_indices]
        counts_by_side = {
            False: (positives_below, split_indices + 1),
            True: (target.sum() - positives_below, len(target) - split_indices - 1),
        }
        for above, (num_positives, num_covered) in counts_by_side.items():
            gains = num_positives * np.log(
                np.maximum(num_positives, 1) / num_covered / target.mean()
            )
            if gains.max() > best_gain:
                split_index = split_indices[gains.argmax()]
                best_condition = Condition(
                    name,
                    above,
                    float(sorted_values[split_index : split_index + 2].mean()),
                )
                best_gain = gains.max()
    return best_condition


def _grow_rule(
    features: Features, target: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions: list[Condition] = []
    while (
        len(conditions) < max_conditions
        and target.any()
        and (condition := _find_best_condition(features, target))
    ):
        conditions.append(condition)
        covered_mask = condition.holds(features)
        features = _select_rows(features, covered_mask)
        target = target[covered_mask]
    return conditions


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    target: np.ndarray,
    min_precision: float,
) -> Rule | None:
    """Return the shortest rule prefix with the best holdout score, or ``None`` if none exceeds ``min_precision``."""
    best_rule, best_score = None, 0.0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered_labels = target[rule.holds(features)]
        if (
            score := covered_labels.sum() - min_precision * len(covered_labels)
        ) > best_score:
            best_rule, best_score = rule, score
    return best_rule


def learn_decision_list(
    features: Features,
    target: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 3,
    max_conditions: int = 4,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that predict the rows where ``target`` is true.

    Each rule is grown on two thirds of the rows not covered by earlier rules, and pruned on the held-out third. It is
    accepted if its holdout precision exceeds ``min_precision`` and it covers at least ``min_support`` positive rows
    across both splits. The list is empty unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules = []
    consecutive_failures = 0
    while consecutive_failures < _MAX_ATTEMPTS:
        holdout_mask = np.zeros(len(target), bool)
        holdout_mask[np.lexsort((rng.random(len(target)), target))[2::3]] = True
        conditions = _grow_rule(
            _select_rows(features, ~holdout_mask), target[~holdout_mask], max_conditions
        )
        rule = _prune_rule(
            conditions,
            _select_rows(features, holdout_mask),
            target[holdout_mask],
            min_precision,
        )
        if rule is None or target[rule.holds(features)].sum() < min_support:
            consecutive_failures += 1
            continue
        rules.append(rule)
        uncovered_mask = ~rule.holds(features)
        features = _select_rows(features, uncovered_mask)
        target = target[uncovered_mask]
        consecutive_failures = 0
    return DecisionList(tuple(rules))
