"""Decision lists: learn interpretable rejection rules by sequential covering and compile them to Spark expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a Spark column or NumPy array of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first rule whose conditions all match, and kept otherwise."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return a human-readable description of each rule."""
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def rejected_by(self) -> Column:
        """Build a CASE expression that returns the description of the first matching rule, or null."""
        case = when(lit(False), lit(None).cast("string"))
        for rule, description in zip(self.rules, self.describe(), strict=True):
            case = case.when(
                reduce(
                    and_,
                    (condition.holds(col(condition.feature)) for condition in rule),
                ),
                description,
            )
        return case


def learn_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules for the examples flagged by ``is_bad`` using sequential covering. Examples must be in random order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third. Learning
    stops at the first rule that covers fewer than ``min_support`` bad examples or whose precision is below
    ``min_precision`` on either the training or the holdout set.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while len(rules) < max_rules:
        holdout_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            holdout_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        train_mask = uncovered & ~holdout_mask
        if not (rule := _grow_rule(examples, is_bad, train_mask, max_conditions)):
            break
        rule = _prune_rule(rule, examples, is_bad, holdout_mask)
        covered = _covers(rule, examples) & uncovered
        meets_precision = all(
            is_bad[covered & mask].sum() >= min_precision * (covered & mask).sum()
            for mask in (train_mask, holdout_mask)
        )
        if not meets_precision or is_bad[covered].sum() < min_support:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _covers(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return reduce(
        and_, (condition.holds(examples[condition.feature]) for condition in rule)
    )


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray, max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until only bad examples are covered, up to ``max_conditions``."""
    rule = []
    while len(rule) < max_conditions and 0 < is_bad[covered].sum() < covered.sum():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values[covered], is_bad[covered])
        ]
        if not splits:
            break
        _, condition = max(splits, key=lambda split: split[0])
        rule.append(condition)
        covered = covered & _covers([condition], examples)
    return tuple(rule)


def _find_best_splits(feature: str, values: np.ndarray, is_bad: np.ndarray):
    """Yield ``(score, condition)`` for the split with the highest positive FOIL gain in each direction, if any.

    The threshold is the midpoint of two adjacent values. The score is the gain, with the relative width of
    the gap between those values as a tie-breaker.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    n_below, n_bad_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
    )
    for above, n, n_bad in (
        (True, len(is_bad) - n_below, is_bad.sum() - n_bad_below),
        (False, n_below, n_bad_below),
    ):
        gains = n_bad * (np.log2(np.maximum(n_bad, 1) / n) - np.log2(is_bad.mean()))
        if gains[best_index := gains.argmax()] > 0:
            low, high = unique_values[best_index : best_index + 2].tolist()
            yield (gains[best_index], (high - low) / np.ptp(unique_values)), Condition(
                feature, above, (low + high) / 2
            )


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, holdout_mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the holdout set."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes,
        key=lambda prefix: (_covers(prefix, examples) != is_bad)[holdout_mask].sum(),
    )
