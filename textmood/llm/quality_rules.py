"""Filter documents with a learned decision list of ordered, human-readable rules.

Rules are learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994;
Cohen, 1995). Each rule is grown on two thirds of the examples not covered by earlier rules and
pruned on the remaining third.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from textmood.llm.rows import wrap_rows, text_or_empty, unwrap_rows
from textmood.llm.text_statistics import (
    FEATURES,
    MAX_EXAMPLES,
    ThresholdCondition,
    Rule,
    find_candidate_splits,
    collect_labelled_features,
    compute_text_counts,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. A text is rejected by the first matching rule, or kept if none match."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        min_precision: float = 0.8,
        min_covered: int = 3,
    ) -> "DecisionList":
        """Fit the rules on at most ``max_examples`` documents with a ``quality`` label of 0 or 1.

        Training stops at the first rule that covers fewer than ``min_covered`` bad examples or whose
        precision is below ``min_precision``. If either class is missing, the list is empty.
        """
        features, is_good = collect_labelled_features(docs, labels, max_examples)
        return cls.from_examples(features, ~is_good, min_precision, min_covered)

    @classmethod
    def from_examples(
        cls,
        features: np.ndarray,
        is_bad: np.ndarray,
        min_precision: float,
        min_covered: int,
    ) -> "DecisionList":
        """Fit the rules by sequentially covering the bad rows of a matrix whose columns are ``FEATURES``."""
        rules = []
        while is_bad.any():
            is_holdout = (
                np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
            )
            rule = _prune_rule(
                _grow_rule(features[~is_holdout], is_bad[~is_holdout]),
                features[is_holdout],
                is_bad[is_holdout],
            )
            covered = rule.covers(features)
            if not rule.conditions or is_bad[covered].sum() < max(
                min_covered, min_precision * covered.sum()
            ):
                break
            rules.append(rule.simplified())
            features = features[~covered]
            is_bad = is_bad[~covered]
        return cls(tuple(rules))

    def reason(self, counts: Column) -> Column:
        """Build a ``CASE`` expression giving the first base or learned rule that rejects a text, or null."""
        rejection_reason = when(_too_short(counts), "too short").when(
            _too_repetitive(counts), "too repetitive"
        )
        for rule in self.rules:
            rejection_reason = rejection_reason.when(rule.column(counts), str(rule))
        return rejection_reason

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``REPORTED_COUNTS`` columns, ``base_failed``, ``kept`` and ``rejected_by``.

        Two base rules apply before the learned rules: a text needs at least ``MIN_WORDS`` words, with at most
        ``MAX_REPEAT_PERCENT`` percent of them in repeated n-grams. Null and empty texts are therefore rejected.
        """
        counts = col("counts")
        return unwrap_rows(
            _with_text_counts(docs),
            **{name: counts[name] for name in REPORTED_COUNTS},
            base_failed=_too_short(counts) | _too_repetitive(counts),
            kept=self.reason(counts).isNull(),
            rejected_by=self.reason(counts),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`judge` marks as kept, with only their original columns."""
        return unwrap_rows(
            _with_text_counts(docs).filter(self.reason(col("counts")).isNull())
        )


def _with_text_counts(docs: DataFrame) -> DataFrame:
    return wrap_rows(docs).select(
        "row", compute_text_counts(text_or_empty("row.text")).alias("counts")
    )


def _too_short(counts: Column) -> Column:
    return counts["n_words"] < MIN_WORDS


def _too_repetitive(counts: Column) -> Column:
    return 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good examples or no condition improves it."""
    rule = Rule()
    while not is_bad.all() and (condition := _best_condition(features, is_bad)):
        rule = rule.extended(condition)
        covered = rule.covers(features)
        features = features[covered]
        is_bad = is_bad[covered]
    return rule


def _best_condition(
    features: np.ndarray, is_bad: np.ndarray
) -> ThresholdCondition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the largest margin to the nearest example."""
    label_stats = np.column_stack([is_bad, np.ones(len(is_bad))])
    candidates = []
    for name, values in zip(FEATURES, features.T):
        thresholds, left_sums = find_candidate_splits(values, label_stats)
        for above, (n_bad, n_covered) in (
            (True, (label_stats.sum(axis=0) - left_sums).T),
            (False, left_sums.T),
        ):
            gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            if gains.max(initial=0) > 1e-9:
                threshold = float(thresholds[gains.argmax()])
                margin = np.abs(values - threshold).min() / values.std()
                candidates.append(
                    (gains.max(), margin, ThresholdCondition(name, above, threshold))
                )
    return max(candidates)[-1] if candidates else None


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Prune a rule to its shortest best-scoring prefix on the holdout set, unless that set has no bad examples."""
    if not is_bad.any():
        return rule
    prefixes = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    return max(
        prefixes,
        key=lambda prefix: np.where(is_bad, 1, -1)[prefix.covers(features)].sum(),
        default=rule,
    )
