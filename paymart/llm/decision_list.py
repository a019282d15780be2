"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)

_PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    """A predicate on one feature: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping[str, Values]) -> Values:
        """Check whether all conditions hold."""
        return reduce(
            and_, [condition.holds(features) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered (rule, label) pairs. A row gets the label of the first matching rule, or `default` if none matches."""

    rules: tuple[tuple[Rule, bool], ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label as a single CASE expression."""
        return self._first_match(
            features, [label for _, label in self.rules], F.lit(self.default)
        )

    def deciding_rule(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if the default applies."""
        return self._first_match(
            features, [str(rule) for rule, _ in self.rules], F.lit(None).cast("string")
        )

    def _first_match(
        self, features: Mapping[str, Column], outcomes: Sequence, otherwise: Column
    ) -> Column:
        if not self.rules:
            return otherwise
        first, *rest = zip(
            [rule.covers(features) for rule, _ in self.rules], outcomes, strict=True
        )
        return reduce(
            lambda acc, branch: acc.when(*branch), rest, F.when(*first)
        ).otherwise(otherwise)

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"WHEN {rule} THEN {label}" for rule, label in self.rules),
                f"ELSE {self.default}",
            ]
        )


def learn_decision_list(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> DecisionList:
    """Learn rules for the minority class from rows in random order. With no rows, the list always predicts true.

    Each rule is grown on two thirds of the rows not covered by earlier rules, and pruned on the held-out third.
    Learning stops at the first rule with precision at most 0.5, or whose gain does not exceed its description length.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target, rules = labels != default, []
    while is_target.any():
        rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
        is_holdout = rank_in_class % _PRUNE_EVERY == 0
        conditions = _grow_rule(
            _select_rows(features, ~is_holdout), is_target[~is_holdout]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_rows(features, is_holdout), is_target[is_holdout]
        )
        covered = rule.covers(features)
        if not _gain_exceeds_cost(rule, covered, is_target, len(features)):
            break
        rules.append((rule, not default))
        features = _select_rows(features, ~covered)
        is_target = is_target[~covered]
    return DecisionList(tuple(rules), default)


def _select_rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only target rows are covered or no split has positive gain."""
    conditions = []
    while not is_target.all():
        splits = [
            _find_best_split(name, above, values, is_target)
            for name, values in features.items()
            for above in (True, False)
        ]
        candidates = [split for split in splits if split is not None]
        if not candidates:
            break
        conditions.append(max(candidates, key=lambda split: split[0])[1])
        covered = conditions[-1].holds(features)
        features, is_target = _select_rows(features, covered), is_target[covered]
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return ((gain, margin), condition) for the split with the highest FOIL gain, if any. The margin breaks ties."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    last_covered = np.flatnonzero(np.diff(sorted_values))
    true_positives = np.cumsum(is_target[order])[last_covered]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (last_covered + 1) / is_target.mean()
    )
    if not (gains > 1e-9).any():
        return None
    split_index = last_covered[gains.argmax()]
    low, high = sorted(sorted_values[split_index : split_index + 2].tolist())
    threshold = min((low + high) / 2, math.nextafter(high, low))
    return (gains.max(), (high - low) / values.std()), Condition(name, above, threshold)


def _prune_rule(
    conditions: Sequence[Condition],
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the conditions that minimizes errors on the holdout set."""
    rules = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return min(
        rules, key=lambda rule: np.count_nonzero(rule.covers(features) != is_target)
    )


def _gain_exceeds_cost(
    rule: Rule, covered: np.ndarray, is_target: np.ndarray, feature_count: int
) -> bool:
    true_positives = is_target[covered].sum()
    precision = is_target[covered].mean()
    cost = len(rule.conditions) * math.log2(feature_count * len(is_target))
    return (
        precision > 0.5
        and true_positives * math.log2(precision / is_target.mean()) > cost
    )
