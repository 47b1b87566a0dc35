"""Decision lists learned by sequential covering, with rules grown and pruned as in Cohen's IREP* (1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule must be right about this many examples. Covering ends after so many rules in a row have been turned down.
MIN_SUPPORT = 2
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Threshold:
    """Whether a statistic lies above ``value``, or else at or below it."""

    statistic: str
    above: bool
    value: float

    def holds(self, statistics: Mapping):
        """The test on arrays or on columns."""
        return (operator.gt if self.above else operator.le)(
            statistics[self.statistic], self.value
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctions of thresholds. A row is flagged by the first that holds."""

    rules: tuple[tuple[Threshold, ...], ...] = ()

    def descriptions(self) -> list[str]:
        return [" and ".join(map(str, rule)) or "always" for rule in self.rules]

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """The list as one CASE expression: the description of the first rule that holds, or null."""
        cases = F.when(F.lit(False), "")
        for rule, description in zip(self.rules, self.descriptions()):
            cases = cases.when(
                _evaluate_rule(rule, statistics, F.lit(True)), description
            )
        return cases


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    flagged: np.ndarray,
    weights: np.ndarray,
    seed: int = 0,
) -> DecisionList:
    """Rules that cover the ``flagged`` examples. Each is learned on the examples that the earlier ones leave.

    A rule is grown on two thirds of them, pruned on the rest, and accepted if it is right more often than wrong.
    Of equally informative thresholds, that in the widest gap wins, then that of the earlier statistic.
    """
    random = np.random.default_rng(seed)
    left = np.ones(len(flagged), bool)
    rules = []
    failures = 0
    while failures < MAX_ATTEMPTS and np.count_nonzero(left & flagged) >= MIN_SUPPORT:
        held_back = np.zeros_like(left)
        for kind in (flagged, ~flagged):
            held_back[random.permutation(np.flatnonzero(left & kind))[2::3]] = True
        grown = _grow_rule(statistics, flagged, weights, left & ~held_back)
        gains = np.where(flagged, weights, -weights)
        rule = _prune_rule(grown, statistics, gains, held_back)
        covered = _evaluate_rule(rule, statistics, left)
        is_sound = gains[covered].sum() > 0 and gains[covered & held_back].sum() >= 0
        if is_sound and np.count_nonzero(covered & flagged) >= MIN_SUPPORT * max(
            len(rule), 1
        ):
            rules.append(rule)
            left, failures = left & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _evaluate_rule(rule: Sequence[Threshold], statistics: Mapping, among):
    return reduce(
        operator.and_, (threshold.holds(statistics) for threshold in rule), among
    )


def _grow_rule(
    statistics: Mapping[str, np.ndarray],
    flagged: np.ndarray,
    weights: np.ndarray,
    covered: np.ndarray,
) -> list[Threshold]:
    """Add the most informative threshold until only flagged examples are covered or none helps."""
    rule = []
    while (covered & ~flagged).any():
        splits = [
            split
            for name, values in statistics.items()
            for split in _find_best_splits(
                name, values[covered], flagged[covered], weights[covered]
            )
        ]
        gain, _, threshold = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(threshold)
        covered = covered & threshold.holds(statistics)
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, flagged: np.ndarray, weights: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """For each direction, the threshold of greatest FOIL gain, with that gain and the relative gap that it halves."""
    levels, level = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    hits = np.cumsum(np.bincount(level, weights * flagged))
    total = np.cumsum(np.bincount(level, weights))
    sides = {
        False: (hits[:-1], total[:-1]),
        True: (hits[-1] - hits[:-1], total[-1] - total[:-1]),
    }
    splits = []
    for above, (right, covered) in sides.items():
        gains = right * np.log2(
            np.maximum(right / covered, 1e-12) * total[-1] / hits[-1]
        )
        low, high = levels[gains.argmax() :][:2]
        gap = (high - low) / (abs(high) + abs(low))
        splits.append(
            (
                round(float(gains.max()), 6),
                gap,
                Threshold(name, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    rule: list[Threshold],
    statistics: Mapping[str, np.ndarray],
    gains: np.ndarray,
    held_back: np.ndarray,
) -> tuple[Threshold, ...]:
    """The shortest beginning of ``rule`` with the best (right - wrong) / (right + wrong) on the held-back examples."""

    def worth(length: int) -> float:
        covered = gains[_evaluate_rule(rule[:length], statistics, held_back)]
        return covered.sum() / np.abs(covered).sum() if len(covered) else 0.0

    return tuple(rule[: max(range(1, len(rule) + 1), key=worth, default=0)])
