"""Threshold-based classifiers: decision lists and random forests.

Both are trained on a bounded sample of features computed by Spark, and both are applied as plain
conditional expressions, so inference runs entirely in the JVM.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Examples:
    """A matrix of named features with binary labels. ``sought`` is true for the positive class."""

    names: Sequence[str]
    values: np.ndarray
    sought: np.ndarray

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        feature_names: Sequence[str],
        label: Column,
        sample_size: int,
    ) -> "Examples":
        """Collect up to ``sample_size`` rows with the lowest values in the ``draw`` column."""
        sampled_rows = (
            df.orderBy("draw")
            .limit(sample_size)
            .select(*feature_names, label)
            .collect()
        )
        matrix = np.array(sampled_rows, float).reshape(-1, len(feature_names) + 1)
        return cls(feature_names, matrix[:, :-1], matrix[:, -1] > 0)

    def __len__(self) -> int:
        return len(self.sought)

    def __getitem__(self, index: np.ndarray) -> "Examples":
        return Examples(self.names, self.values[index], self.sought[index])

    def cuts(self, feature: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a feature's midpoint split thresholds, with row and positive counts below each."""
        values = self.values[:, self.names.index(feature)]
        order = np.argsort(values)
        split_idx = np.flatnonzero(np.diff(values[order]) > 1e-9)
        midpoints = (values[order[split_idx]] + values[order[split_idx + 1]]) / 2
        return midpoints, split_idx + 1, np.cumsum(self.sought[order])[split_idx]


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        """Return a mask of the examples that satisfy the condition."""
        values = examples.values[:, examples.names.index(self.feature)]
        return (values > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(self, examples: Examples) -> np.ndarray:
        """Return a mask of the examples that satisfy the rule."""
        return np.all(
            [condition.holds(examples) for condition in self.conditions], axis=0
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_decision_list(
    examples: Examples, min_support: int, min_precision: float
) -> list[Rule]:
    """Learn rules for the positive class by sequential covering with reduced-error pruning.

    Each rule is grown on two thirds of the rows not covered by earlier rules, and pruned on the
    remaining third. Training stops at the first rule below ``min_support`` or ``min_precision``.
    """
    rules = []
    while True:
        is_holdout = np.arange(len(examples)) % 3 == 2
        conditions = _grow_rule(examples[~is_holdout])
        if not conditions:
            return rules
        rule = _prune_rule(conditions, examples[is_holdout])
        is_covered = rule.holds(examples)
        covered_labels = examples.sought[is_covered]
        if covered_labels.sum() < min_support or covered_labels.mean() < min_precision:
            return rules
        rules.append(rule)
        examples = examples[~is_covered]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the SQL text of the first rule that matches each row, or null if none does."""
    matched_rule = F.lit(None).cast("string")
    for rule in reversed(rules):
        matched_rule = F.when(F.expr(str(rule)), str(rule)).otherwise(matched_rule)
    return matched_rule


def learn_forest(
    examples: Examples, num_trees: int, max_depth: int, seed: int
) -> list[str]:
    """Train a random forest and return each tree's positive-class probability as a SQL expression.

    Each tree is grown on a bootstrap sample, and each split considers sqrt(n) of the n features.
    """
    if not len(examples):
        return []
    rng = np.random.default_rng(seed)
    return [
        _grow_tree(
            examples[rng.integers(len(examples), size=len(examples))], max_depth, rng
        )
        for _ in range(num_trees)
    ]


def forest_vote(trees: Sequence[str]) -> Column:
    """Return the mean of the trees' probabilities, or 0.5 if there are no trees."""
    return F.expr(" + ".join(trees)) / len(trees) if trees else F.lit(0.5)


def _grow_rule(examples: Examples) -> list[Condition]:
    """Greedily add the condition with the highest FOIL gain until only positive rows remain."""
    conditions = []
    while 0 < (total_positives := examples.sought.sum()) < len(examples):
        best_gain, best_condition = 1e-9, None
        for feature in examples.names:
            thresholds, counts, positives = examples.cuts(feature)
            branches = {
                False: (counts, positives),
                True: (len(examples) - counts, total_positives - positives),
            }
            for above, (counts, positives) in branches.items():
                gains = positives * np.log(
                    np.maximum(positives, 1) / counts * len(examples) / total_positives
                )
                if gains.max(initial=0) > best_gain:
                    best_gain = gains.max()
                    best_condition = Condition(
                        feature, above, thresholds[gains.argmax()]
                    )
        if best_condition is None:
            break
        conditions.append(_round_threshold(best_condition, examples))
        examples = examples[best_condition.holds(examples)]
    return conditions


def _round_threshold(condition: Condition, examples: Examples) -> Condition:
    """Round the threshold to the fewest significant digits (at least 2) that preserve the split."""
    for digits in range(2, 18):
        threshold = float(f"{condition.threshold:.{digits}g}")
        rounded = Condition(condition.feature, condition.above, threshold)
        if (rounded.holds(examples) == condition.holds(examples)).all():
            break
    return rounded


def _prune_rule(conditions: list[Condition], examples: Examples) -> Rule:
    """Return the shortest prefix of a rule that minimizes errors on the holdout examples."""
    prefixes = (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions)))
    return min(
        prefixes, key=lambda rule: (rule.holds(examples) != examples.sought).sum()
    )


def _grow_tree(examples: Examples, max_depth: int, rng: np.random.Generator) -> str:
    total_positives = examples.sought.sum()
    splits = []
    if max_depth and 0 < total_positives < len(examples):
        for feature in rng.permutation(examples.names):
            thresholds, counts, positives = examples.cuts(feature)
            if thresholds.size:
                purity = positives**2 / counts + (
                    total_positives - positives
                ) ** 2 / (len(examples) - counts)
                splits.append((purity.max(), str(feature), thresholds[purity.argmax()]))
            if len(splits) > math.isqrt(len(examples.names) - 1):
                break
    if not splits:
        return f"{total_positives / len(examples):.4f}D"
    _, feature, threshold = max(splits)
    condition = _round_threshold(Condition(feature, True, threshold), examples)
    is_above = condition.holds(examples)
    above_sql, below_sql = (
        _grow_tree(examples[mask], max_depth - 1, rng) for mask in (is_above, ~is_above)
    )
    return f"IF({condition}D, {above_sql}, {below_sql})"
