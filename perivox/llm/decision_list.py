"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the other
third (Cohen, "Fast Effective Rule Induction", 1995).
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


# A rule covers the rows that satisfy all of its conditions.
Rule = tuple[Condition, ...]


def rule_text(rule: Rule) -> str:
    """Format a rule as a human-readable SQL predicate."""
    return " AND ".join(map(str, rule))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    case_expr = when(lit(False), "")
    for predicate in map(rule_text, rules):
        case_expr = case_expr.when(expr(predicate), predicate)
    return case_expr


def learn_rules(statistics: Statistics, is_target: np.ndarray) -> list[Rule]:
    """Learn rules that cover the target rows and return them in the order learned.

    A rule is accepted if a clear majority of its newly covered rows are targets and the pruning
    set does not contradict it. Learning stops when none of the three folds yields such a rule.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(is_target), bool)
    while rule := _learn_next_rule(statistics, is_target, remaining):
        rules.append(rule)
        remaining &= ~_coverage_mask(rule, statistics)
    return rules


def _learn_next_rule(
    statistics: Statistics, is_target: np.ndarray, remaining: np.ndarray
) -> Rule:
    positives = remaining & is_target
    negatives = remaining & ~is_target
    fold_ids = np.where(is_target, np.cumsum(positives), np.cumsum(negatives)) % 3
    for fold in range(3):
        prune_mask = remaining & (fold_ids == fold)
        full_rule = _grow_rule(statistics, is_target, remaining & ~prune_mask)
        if not full_rule:
            continue
        # Prefixes are ordered by length, so ties go to the shorter rule.
        prefixes = [full_rule[:length] for length in range(1, len(full_rule) + 1)]
        rule = max(
            prefixes,
            key=lambda prefix: _target_margin(
                is_target[prune_mask & _coverage_mask(prefix, statistics)]
            ),
        )
        covered = remaining & _coverage_mask(rule, statistics)
        is_significant = (
            _target_margin(is_target[covered]) >= 1.4 * covered.sum() ** 0.5
        )
        # A rule that covers no rows in the pruning set is accepted only if it has one condition.
        is_validated = _target_margin(is_target[covered & prune_mask]) >= min(
            len(rule) - 1, 2
        )
        if is_significant and is_validated:
            return rule
    return ()


def _grow_rule(
    statistics: Statistics, is_target: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add the highest-gain condition until no condition has a positive gain."""
    rule: Rule = ()
    while 0 < is_target[covered].sum() < covered.sum():
        candidates = [
            _find_best_condition(name, above, values[covered], is_target[covered])
            for name, values in statistics.items()
            for above in (True, False)
        ]
        gain, _, condition = max(candidates)
        if gain <= 1e-9:
            break
        rule += (condition,)
        covered = covered & condition.holds(statistics)
    return rule


def _find_best_condition(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, relative gap and condition for the best split on one statistic."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(is_target[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = (
        true_positives
        * np.log2(precision / is_target.mean())
        * (values[:-1] != values[1:])
    )
    split_index = gains.argmax()
    low, high = sorted(values[split_index : split_index + 2].tolist())
    gap = (high - low) / (abs(high) + abs(low) or 1)
    return (
        gains[split_index],
        gap,
        Condition(name, above, _round_number_between(low, high)),
    )


def _round_number_between(low: float, high: float) -> float:
    mid = (low + high) / 2
    candidates = (float(f"{mid:.{digits}g}") for digits in range(1, 18))
    rounded = next(
        value for value in candidates if abs(value - mid) <= (high - low) / 4
    )
    return rounded if rounded < high else low


def _coverage_mask(rule: Rule, statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(statistics) for condition in rule])


def _target_margin(is_target: np.ndarray) -> int:
    """Return the number of target rows minus the number of non-target rows."""
    return 2 * int(is_target.sum()) - len(is_target)
