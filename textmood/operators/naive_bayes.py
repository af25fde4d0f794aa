"""Bernoulli Naive Bayes (McCallum and Nigam, AAAI 1998) with the model stored as a DataFrame.

Fitting is one aggregation and predicting is one join, so model size is not limited by a single
machine, per-group models are fitted together, and counts can be updated incrementally. MLlib's
estimator offers none of this, and it smooths the priors, which changes predictions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from textmood.functions.numbers import exact_sum
from textmood.operators.features import (
    INTERCEPT,
    MAX_TERMS,
    get_class_columns,
    count_terms,
    is_intercept,
    limit_vocabulary,
)
from textmood.operators.frames import (
    lookup_join,
    estimate_row_bytes,
    stack_rows,
    unnest,
    join_group_totals,
    within_broadcast_limit,
)
from textmood.sources.scratch import materialize

# Scores within this tolerance are treated as tied, and the lowest class index is chosen.
TIE_TOLERANCE = 1e-9
MIN_PROBABILITY = 1e-12


def _likelihood(target: int, alpha: Column | float) -> Column:
    return (col(f"records_{target}") + alpha) / (col(f"rows_{target}") + 2 * alpha)


@dataclass(frozen=True)
class NaiveBayes:
    """Bernoulli Naive Bayes classifier with one model per combination of the ``by`` columns.

    ``table`` has a row per vocabulary term and one for the intercept. It contains the term counts,
    the smoothing parameter ``alpha`` and, for each class ``c``, the training row count ``rows_c``,
    ``prior_c`` and ``likelihood_c``. Without training rows it is empty, and nothing is predicted.
    """

    table: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        by: Sequence[str] = (),
        classes: int = 2,
        alpha: float = 1.0,
        max_terms: int = MAX_TERMS,
    ) -> "NaiveBayes":
        """Fit the vocabulary and model on ``(terms, target)`` rows in a single pass."""
        counts_df = materialize(count_terms(train_df, by, classes))
        return cls.from_counts(limit_vocabulary(counts_df, by, max_terms), by, alpha)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, by: Sequence[str] = (), alpha: float = 1.0
    ) -> "NaiveBayes":
        """Build a model from stored term counts without limiting the vocabulary."""
        if alpha <= 0:
            raise ValueError("alpha must be above 0")
        targets = range(len(get_class_columns(counts_df)))
        class_sizes = [
            col(f"records_{target}").alias(f"rows_{target}") for target in targets
        ]
        total_rows = sum(col(f"rows_{target}") for target in targets)
        parameters = {"alpha": lit(float(alpha))}
        for target in targets:
            parameters[f"prior_{target}"] = col(f"rows_{target}") / total_rows
            parameters[f"likelihood_{target}"] = _likelihood(target, alpha)
        model_df = join_group_totals(
            counts_df, counts_df.filter(is_intercept()).select(*by, *class_sizes), by
        )
        return cls(model_df.withColumns(parameters), tuple(by))

    @property
    def targets(self) -> range:
        """The class indices."""
        return range(len(get_class_columns(self.table)))

    @property
    def counts(self) -> DataFrame:
        """The term counts that the model was built from."""
        return self.table.select(*self.by, "term", "n", *get_class_columns(self.table))

    @property
    def vocabulary(self) -> DataFrame:
        """The model table without the intercept rows."""
        return self.table.filter(~is_intercept())

    @property
    def class_sizes(self) -> list[int]:
        """The number of training rows per class, summed over all groups."""
        return self._measures["class_sizes"]

    @property
    def is_trained(self) -> bool:
        """Whether there were any training rows."""
        return any(self.class_sizes)

    def likelihoods(self) -> DataFrame:
        """Return ``(*by, target, term, records, likelihood, prior)`` for the classes with training rows."""
        class_rows = stack_rows(
            {"target": target}
            | {
                name: col(f"{name}_{target}")
                for name in ("records", "likelihood", "prior")
            }
            for target in self.targets
        )
        stacked_df = self.vocabulary.select(*self.by, "term", class_rows).filter(
            col("prior") > 0
        )
        return stacked_df.select(
            *self.by, "target", "term", "records", "likelihood", "prior"
        )

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Classify each row by its ``terms`` using its group's model. ``keep`` must be a unique key.

        Returns ``keep``, the ``prediction``, the ``probability`` of the last class and the number of
        ``known_terms``. Rows in a group without a model are dropped.
        """
        scores_df = self._scores(df, keep, [col("alpha")])
        prediction_cols = [expr.alias(name) for name, expr in self._decision(0).items()]
        return scores_df.select(*keep, *prediction_cols, "known_terms")

    def predict_with_each(
        self, alphas: Sequence[float], df: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`predict`, but return one row per input row and ``alpha``, using a single join."""
        predictions = [
            {"alpha": float(alpha)} | self._decision(i)
            for i, alpha in enumerate(alphas)
        ]
        return self._scores(df, keep, alphas).select(*keep, stack_rows(predictions))

    @cached_property
    def _measures(self) -> Row:
        """The class sizes and the estimated byte size of ``counts``, which has the same rows and keys as the weights."""
        sizes = [
            zeroifnull(F.sum(when(is_intercept(), col(name))))
            for name in get_class_columns(self.table)
        ]
        total_bytes = zeroifnull(F.sum(estimate_row_bytes(self.counts)))
        return self.counts.agg(
            array(*sizes).alias("class_sizes"), total_bytes.alias("bytes")
        ).first()

    def _weights(self, alphas: Sequence[Column | float]) -> DataFrame:
        """Compute the log-odds that each term adds to a class's log score when present, for each ``alpha``.

        The intercept row contains the score of a row with no terms.
        """
        term_weights, intercept_weights = [], []
        for alpha_index, alpha in enumerate(alphas):
            for target in self.targets:
                name = f"score_{alpha_index}_{target}"
                likelihood = _likelihood(target, alpha)
                term_weights.append((log(likelihood) - log1p(-likelihood)).alias(name))
                log_prob_all_absent = exact_sum(
                    when(is_intercept(), 0.0).otherwise(log1p(-likelihood))
                )
                log_prior = coalesce(log(F.max(f"prior_{target}")), lit(float("-inf")))
                intercept_weights.append((log_prior + log_prob_all_absent).alias(name))
        intercepts_df = self.table.groupBy(*self.by, lit(INTERCEPT).alias("term")).agg(
            *intercept_weights
        )
        return self.vocabulary.select(*self.by, "term", *term_weights).unionByName(
            intercepts_df
        )

    def _scores(
        self, df: DataFrame, keep: Sequence[str], alphas: Sequence[Column | float]
    ) -> DataFrame:
        weights_df = self._weights(alphas)
        key_cols = list(dict.fromkeys([*keep, *self.by]))
        terms_df = unnest(
            df, key_cols, array_append(array_distinct("terms"), INTERCEPT), "term"
        )
        score_sums = [
            F.sum(name).alias(name)
            for name in weights_df.columns
            if name.startswith("score_")
        ]
        can_broadcast = within_broadcast_limit(
            self._measures["bytes"]
            * max(1, len(weights_df.columns) / len(self.counts.columns))
        )
        return (
            lookup_join(terms_df, weights_df, [*self.by, "term"], can_broadcast)
            .groupBy(*keep)
            .agg((count("*") - 1).alias("known_terms"), *score_sums)
        )

    def _decision(self, alpha_index: int) -> dict[str, Column]:
        scores = [col(f"score_{alpha_index}_{target}") for target in self.targets]
        max_score = greatest(*scores)
        winner_cases = [
            when(max_score - score <= TIE_TOLERANCE, target)
            for target, score in enumerate(scores)
        ]
        exp_scores = [exp(score - max_score) for score in scores]
        probability = exp_scores[-1] / sum(exp_scores)
        return {
            "prediction": coalesce(*winner_cases),
            "probability": when(probability < MIN_PROBABILITY, 0.0).otherwise(
                probability
            ),
        }
