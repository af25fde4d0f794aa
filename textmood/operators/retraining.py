"""Backtest weekly retraining of the classifier, fitting all weeks together in a few Spark jobs."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from textmood.functions.literals import nested_literal
from textmood.operators.evaluation import is_correct
from textmood.operators.features import (
    MAX_TERMS,
    TRAINING_ROW_THRESHOLD,
    sum_term_counts,
    count_terms,
    limit_vocabulary,
    vocabulary_size,
)
from textmood.operators.naive_bayes import NaiveBayes
from textmood.sources.scratch import materialize, materialize_by


class WeeklyModels:
    """One model per week, trained on all earlier weeks of materialized ``(post_id, week, terms, target)`` rows.

    Terms are counted once, by week, and each model sums the counts of the preceding weeks. ``weeks`` lists
    the weeks that have a model: those with more than ``gate`` earlier rows. Evaluation reads a few weeks
    at a time, so the input is best stored partitioned by week.
    """

    def __init__(self, df: DataFrame, gate: int = TRAINING_ROW_THRESHOLD) -> None:
        self._rows = df
        sizes = df.groupBy("week").agg(count("*").alias("records"))
        train_rows = F.sum("records").over(Window.orderBy("week")) - col("records")
        self._sizes = materialize(sizes.withColumn("train_rows", train_rows))
        self.weeks: list[date] = sorted(
            row["week"]
            for row in self._sizes.filter(col("train_rows") > gate).collect()
        )

        # Partition by term so that each term is aggregated in a single task. Set the partition count explicitly,
        # or Spark would coalesce partitions based on their size before the counts are exploded to all later weeks.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        weekly_counts = count_terms(df, ["week"]).repartition(num_partitions, "term")
        later_weeks = F.filter(
            nested_literal(list(map(str, self.weeks)), "array<date>"),
            lambda week: week > col("week"),
        )
        exploded_counts = weekly_counts.withColumn("week", explode(later_weeks))
        counts = limit_vocabulary(
            materialize_by(sum_term_counts(exploded_counts, ["week"]), "week"), ["week"]
        )
        self._words = materialize(vocabulary_size(counts, ["week"]))
        self._models = NaiveBayes.from_counts(counts, ["week"])

    def model_of(self, week: date | None) -> NaiveBayes:
        """Return the model for ``week``, or an untrained model if there is none."""
        return NaiveBayes(
            self._models.table.filter(col("week") == lit(week)).drop("week")
        )

    def comparison(self, terms_at_once: int = MAX_TERMS) -> DataFrame:
        """Count each week's correct predictions by its own model (``correct``) and the earliest (``stale_correct``).

        The combined models quickly become too large to broadcast, which would shuffle and sort every term of every
        record. They are therefore applied in batches of up to ``terms_at_once`` terms; a larger model gets its own batch.
        """
        batch_results = []
        for weeks in self._turns(terms_at_once):
            models = NaiveBayes(
                self._models.table.filter(col("week").isin(weeks)), self._models.by
            )
            batch_results.append(
                materialize(self._count_correct(models, weeks, "correct"))
            )
        stale_results = self._count_correct(
            self.model_of(min(self.weeks, default=None)), self.weeks, "stale_correct"
        )
        weekly_stats = self._sizes.join(self._words, "week", "left").fillna(
            0, "trained_words"
        )
        return weekly_stats.join(
            reduce(DataFrame.union, batch_results), "week", "left"
        ).join(stale_results, "week", "left")

    def _turns(self, terms_at_once: int) -> Iterator[list[date]]:
        """Yield batches of weeks to evaluate together, or a single empty batch if there are no models."""
        batch, term_count = [], 0
        for week, vocab_size in sorted(self._words.collect()):
            if batch and term_count + vocab_size > terms_at_once:
                yield batch
                batch, term_count = [], 0
            batch.append(week)
            term_count += vocab_size
        yield batch

    def _count_correct(
        self, model: NaiveBayes, weeks: Sequence[date], name: str
    ) -> DataFrame:
        predictions = model.predict(
            self._rows.filter(col("week").isin(*weeks)), ["post_id", "week", "target"]
        )
        return predictions.groupBy("week").agg(count_if(is_correct()).alias(name))
