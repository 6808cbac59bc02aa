"""Decision lists of threshold rules, learned by sequential covering (Fürnkranz and Widmer's IREP).

Each rule is grown on two thirds of the rows until it covers no negative examples, then pruned on
the remaining third. The rows it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.session import SEED

MIN_PRECISION = 0.75
MIN_POSITIVES = 2
# Allow retries so that one bad random split does not stop training early.
_MAX_FAILURES = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(
    rules: Sequence[Rule], get_column: Callable[[str], Column] = F.col
) -> Column:
    """Build a ``CASE`` expression returning the description of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        is_match = reduce(and_, (cond.holds(get_column(cond.feature)) for cond in rule))
        case_expr = case_expr.when(is_match, " and ".join(map(str, rule)))
    return case_expr


def learn_rules(rows: np.ndarray, is_positive: np.ndarray) -> list[Rule]:
    """Learn rules covering the positive ``rows``, a structured array with one field per feature.

    Returns an empty list if all rows belong to the same class.
    """
    rng = np.random.default_rng(SEED)
    rules, n_failures = [], 0
    while is_positive.any() and n_failures < _MAX_FAILURES:
        stratified_order = np.lexsort((rng.random(len(rows)), ~is_positive))
        is_holdout = np.isin(np.arange(len(rows)), stratified_order[2::3])
        unpruned_rule = _grow_rule(rows[~is_holdout], is_positive[~is_holdout])
        rule = _prune_rule(unpruned_rule, rows[is_holdout], is_positive[is_holdout])

        covered = _coverage_mask(rule, rows)
        labels, holdout_labels = is_positive[covered], is_positive[covered & is_holdout]
        is_precise = all(
            len(y) and y.mean() >= MIN_PRECISION for y in (labels, holdout_labels)
        )
        if rule and is_precise and labels.sum() >= MIN_POSITIVES:
            # Keep only the last bound per feature and direction, since it is the tightest.
            rules.append(
                tuple({(cond.feature, cond.above): cond for cond in rule}.values())
            )
            rows = rows[~covered]
            is_positive = is_positive[~covered]
        else:
            n_failures += 1
    return rules


def _coverage_mask(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (cond.holds(rows[cond.feature]) for cond in rule),
        np.ones(len(rows), bool),
    )


def _grow_rule(rows: np.ndarray, is_positive: np.ndarray) -> Rule:
    rule = ()
    while not is_positive.all():
        candidates = [
            _find_best_condition(feature, above, rows[feature], is_positive)
            for feature in rows.dtype.names
            for above in (True, False)
        ]
        gain, _, condition = max(filter(None, candidates), default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.holds(rows[condition.feature])
        rows, is_positive = rows[covered], is_positive[covered]
    return rule


def _find_best_condition(
    feature: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float, Condition] | None:
    """Return (gain, relative margin, condition) for the threshold with the highest FOIL gain."""
    order = np.argsort(-values if above else values)
    values = values[order]
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return None
    n_positive = np.cumsum(is_positive[order])[splits]
    gains = n_positive * np.log2(
        np.maximum(n_positive, 1) / (splits + 1) / is_positive.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / abs(values[0] - values[-1])
    return (
        gains.max(),
        margin,
        Condition(feature, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(rule: Rule, rows: np.ndarray, is_positive: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule with the best smoothed precision on these rows."""

    def smoothed_precision(prefix: Rule) -> float:
        labels = is_positive[_coverage_mask(prefix, rows)]
        return (labels.sum() + 1) / (len(labels) + 2)

    return max(
        (rule[: n + 1] for n in range(len(rule))), key=smoothed_precision, default=()
    )
