"""Score document quality with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees trained on text statistics generate one candidate rule per root-to-node path.
Lasso logistic regression selects a sparse subset. The model is evaluated as a single Spark expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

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

_LEARNING_RATE = 0.2
_SUBSAMPLE = 0.6
_MIN_LEAF = 3
_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 200
_SWEEPS_PER_STEP = 100


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log-odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        trees: int = 30,
        depth: int = 3,
        penalty: float = 0.002,
    ) -> "RuleEnsemble":
        """Fit the model on at most ``max_examples`` documents with a ``quality`` label of 0 or 1.

        A higher ``penalty`` selects fewer rules. If either class is missing, the model has no rules and
        every text is scored with the smoothed fraction of good examples (0.5 for an empty training set).
        """
        return cls.from_examples(
            *collect_labelled_features(docs, labels, max_examples),
            trees,
            depth,
            penalty
        )

    @classmethod
    def from_examples(
        cls,
        features: np.ndarray,
        is_good: np.ndarray,
        trees: int,
        depth: int,
        penalty: float,
    ) -> "RuleEnsemble":
        """Fit the model on a feature matrix whose columns are ``FEATURES``."""
        if is_good.all() or not is_good.any():
            return cls(_log_odds(is_good))
        rules = {}
        for rule in sorted(
            _boosted_rules(features, is_good, trees, depth),
            key=lambda rule: len(rule.conditions),
        ):
            covered = rule.covers(features)
            # A rule and its complement partition the examples identically, so treat them as duplicates.
            rules.setdefault(
                np.packbits(covered ^ covered[0]).tobytes(), rule.simplified()
            )
        design = np.column_stack(
            [rule.covers(features) for rule in (Rule(), *rules.values())]
        )
        intercept, *weights = lasso_logistic(design, is_good, penalty).tolist()
        return cls(
            intercept,
            tuple(
                (rule, weight)
                for rule, weight in zip(rules.values(), weights)
                if weight
            ),
        )

    def probability(self, counts: Column) -> Column:
        """Return the probability of good quality as an expression over the output of ``compute_text_counts``."""
        terms = (
            when(rule.column(counts), weight).otherwise(0.0)
            for rule, weight in self.weights
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Null or empty text is scored normally, with all statistics equal to 0.
        """
        counts_df = wrap_rows(docs).select(
            "row", compute_text_counts(text_or_empty("row.text")).alias("counts")
        )
        scored_df = counts_df.withColumn("score", self.probability(col("counts")))
        return unwrap_rows(
            scored_df,
            score=col("score"),
            predicted=(col("score") >= threshold).cast("int"),
        )


def _log_odds(is_good: np.ndarray) -> float:
    return float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _boosted_rules(
    features: np.ndarray, is_good: np.ndarray, trees: int, depth: int
) -> Iterator[Rule]:
    """Yield the decision paths of gradient-boosted trees, each trained on its own reproducible subsample."""
    rng = np.random.default_rng(0)
    margins = np.full(len(is_good), _log_odds(is_good))
    for _ in range(trees):
        probs = _sigmoid(margins)
        gradient_stats = np.column_stack(
            [is_good - probs, probs * (1 - probs), np.ones(len(probs))]
        )
        sample_mask = rng.random(len(probs)) < _SUBSAMPLE
        feature_names = rng.permutation(FEATURES)[
            : round(_SUBSAMPLE * len(FEATURES))
        ].tolist()
        for path, step in _nodes(
            Rule(),
            features[sample_mask],
            gradient_stats[sample_mask],
            feature_names,
            depth,
        ):
            margins[path.covers(features)] += _LEARNING_RATE * step
            if path.conditions:
                yield path


def _nodes(
    path: Rule,
    features: np.ndarray,
    gradient_stats: np.ndarray,
    feature_names: list[str],
    depth: int,
) -> Iterator[tuple[Rule, float]]:
    """Grow a tree and yield each node's path and Newton step (0 for internal nodes).

    ``gradient_stats`` holds each example's gradient, Hessian and a count of 1.
    """
    split = _best_split(features, gradient_stats, feature_names) if depth else None
    gradient, hessian, _ = gradient_stats.sum(axis=0)
    yield path, 0.0 if split else gradient / (hessian + 1)
    if split:
        name, threshold = split
        for above in (True, False):
            branch = path.extended(ThresholdCondition(name, above, threshold))
            covered = branch.covers(features)
            yield from _nodes(
                branch,
                features[covered],
                gradient_stats[covered],
                feature_names,
                depth - 1,
            )


def _best_split(
    features: np.ndarray, gradient_stats: np.ndarray, feature_names: list[str]
) -> tuple[str, float] | None:
    """Return the split with the largest loss reduction, or None if it fails the Bayesian information criterion."""

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + 1)

    total = gradient_stats.sum(axis=0)
    best_split = None
    best_score = score_node(total) + np.log(len(features) + 1)
    for name in feature_names:
        thresholds, left_sums = find_candidate_splits(
            features[:, FEATURES.index(name)], gradient_stats
        )
        scores = (score_node(left_sums) + score_node(total - left_sums)) * (
            np.minimum(left_sums, total - left_sums)[:, 2] >= _MIN_LEAF
        )
        if scores.max(initial=0) > best_score:
            best_split = (name, float(thresholds[scores.argmax()]))
            best_score = scores.max()
    return best_split


def lasso_logistic(
    design: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize the mean log loss plus ``penalty`` times their L1 norm.

    The first column is the intercept and is not penalized. Each Newton step solves a quadratic approximation by
    coordinate descent (Friedman, Hastie and Tibshirani, 2010) and is halved until it no longer increases the loss.
    """
    design = design.astype(float)
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def compute_loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return np.mean(
            np.logaddexp(0, margins) - target * margins
        ) + penalties @ np.abs(candidate)

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (probs - target) / len(target)
        if (
            np.abs(weights - _soft_threshold(weights - gradient, penalties)).max()
            < _TOLERANCE
        ):
            return weights
        hessian = (
            (design.T * np.maximum(probs * (1 - probs), 1e-6)) @ design / len(target)
        )
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights = weights + step
    raise RuntimeError("the rule weights did not converge; try a higher penalty")


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - thresholds, 0)


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS_PER_STEP):
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            curvature = hessian[index, index]
            new_weight = (
                _soft_threshold(
                    curvature * weights[index] - gradient[index], penalties[index]
                )
                / curvature
            )
            gradient += hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
    return weights
