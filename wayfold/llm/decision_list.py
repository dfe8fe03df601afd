"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown on two thirds of the rows not covered by earlier rules, adding one condition at a
time by information gain, and then pruned on the held-out third.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Table = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression returning the first matching rule as text, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            and_, (condition.holds(F.col(condition.feature)) for condition in rule)
        )
        case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
    return case_expr


def learn_rules(
    features: Table, positive: np.ndarray, min_support: int = 3
) -> list[Rule]:
    """Learn rules for the ``positive`` rows until the next rule lacks precision or support."""
    rules = []
    uncovered = np.ones(len(positive), bool)
    while (positive & uncovered).sum() >= min_support:
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (positive, ~positive):
            prune_mask[np.flatnonzero(class_mask & uncovered)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(features, positive, uncovered & ~prune_mask),
            features,
            positive,
            prune_mask,
        )
        if not rule:
            break
        covered = _coverage_mask(rule, features) & uncovered
        if (
            _margin(covered & prune_mask, positive) < 0
            or _margin(covered, positive) < min_support
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _coverage_mask(rule: Rule, features: Table) -> np.ndarray:
    return reduce(
        and_, (condition.holds(features[condition.feature]) for condition in rule)
    )


def _margin(covered: np.ndarray, positive: np.ndarray) -> int:
    """Return the number of covered positives minus the number of covered negatives."""
    return 2 * (covered & positive).sum() - covered.sum()


def _grow_rule(features: Table, positive: np.ndarray, grow_mask: np.ndarray) -> Rule:
    rule: Rule = ()
    while (grow_mask & ~positive).any():
        splits = (
            split
            for feature, values in features.items()
            for split in _find_best_splits(
                feature, values[grow_mask], positive[grow_mask]
            )
        )
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        rule += (condition,)
        grow_mask = grow_mask & condition.holds(features[condition.feature])
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, positive: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the highest-gain ``<=`` and ``>`` splits, each midway between two observed values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_left, n_left_positive = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, positive)
    )
    split_counts = (n_left, n_left_positive), (
        len(values) - n_left,
        positive.sum() - n_left_positive,
    )
    splits = []
    for above, (n_rows, n_positive) in zip((False, True), split_counts):
        gains = n_positive * np.log2(n_positive.clip(1) / n_rows / positive.mean())
        best_index = gains.argmax()
        threshold = float(unique_values[best_index : best_index + 2].mean())
        splits.append((gains[best_index], Condition(feature, above, threshold)))
    return splits


def _prune_rule(
    rule: Rule, features: Table, positive: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Return the rule prefix with the highest margin on the pruning set (shortest on ties)."""
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return max(
        prefixes,
        key=lambda r: _margin(_coverage_mask(r, features) & prune_mask, positive),
        default=(),
    )
