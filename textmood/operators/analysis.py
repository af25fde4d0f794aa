"""End-to-end analysis of scored records: reports, top words, a classifier and a summary."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from textmood.functions.numbers import SPLIT_SEED, TEST_FRACTION
from textmood.functions.sentiment import NEUTRAL
from textmood.functions.stop_words import STOP_WORDS
from textmood.operators.clouds import CLOUD_SIZE, compute_weights_from_counts
from textmood.operators.evaluation import confusion_matrix, roc_auc, roc_curve
from textmood.operators.features import (
    MAX_TERMS,
    TRAINING_ROW_THRESHOLD,
    is_intercept,
    vocabulary_size,
)
from textmood.operators.frames import join_group_totals
from textmood.operators.lemmas import Lemmatizer
from textmood.operators.naive_bayes import NaiveBayes
from textmood.operators.shares import (
    class_distribution,
    score_points,
    count_by_sentiment,
    sentiment_shares,
)
from textmood.operators.training import examples, fit_eligible_groups, get_test_split
from textmood.operators.words import TOP_WORDS, count_words_and_tokens, top_words
from textmood.session import run_concurrently
from textmood.sources.results import REPORT_FORMATS
from textmood.sources.scratch import materialize


@dataclass(frozen=True)
class Settings:
    """Configuration for an analysis run.

    ``cleaning`` is a ``clean_text`` profile. If ``report_format`` is unset, corpus reports are written as
    Parquet and the small single-dataset reports as JSON Lines.
    """

    cleaning: str = "classic"
    stop_words: Sequence[str] = STOP_WORDS
    top_words: int = TOP_WORDS
    cloud_size: int = CLOUD_SIZE
    training_gate: int = TRAINING_ROW_THRESHOLD
    test_fraction: float = TEST_FRACTION
    seed: int = SPLIT_SEED
    max_terms: int = MAX_TERMS
    alpha: float = 1.0
    report_format: str | None = None

    def __post_init__(self) -> None:
        if self.report_format not in (None, *REPORT_FORMATS):
            raise ValueError(
                f"unknown report format {self.report_format!r}; choose from {REPORT_FORMATS}"
            )


class AnalysisResult(NamedTuple):
    """Output tables of an analysis. The model and its evaluation have no rows for groups too small to train."""

    reports: dict[str, DataFrame]
    model: NaiveBayes
    predictions: DataFrame
    evaluation: dict[str, DataFrame]
    summary: DataFrame


def analyze(
    scored: DataFrame,
    lemmatizer: Lemmatizer,
    id_column: str,
    by: Sequence[str] = (),
    settings: Settings = Settings(),
) -> AnalysisResult:
    """Run the analysis for each group. ``scored`` is scanned several times, so it should be materialized."""
    examples_df = examples(scored, settings.test_fraction, settings.seed)
    cloud_keys = [*by, "sentiment"]
    sentiment_counts = materialize(count_by_sentiment(scored, by))
    group_sizes = sentiment_counts.select(
        *by, (col("positive") + col("negative")).alias("count")
    )
    word_counts, model = run_concurrently(
        scored.sparkSession,
        [
            lambda: materialize(
                count_words_and_tokens(scored, cloud_keys, settings.stop_words)
            ),
            lambda: fit_eligible_groups(
                examples_df,
                by,
                settings.training_gate,
                settings.alpha,
                settings.max_terms,
                group_sizes,
            ),
        ],
    )
    lemma_counts = lemmatizer.merge_counts(word_counts.filter(col("n") > 0), by)
    non_neutral_tokens = word_counts.withColumn("n", col("as_token")).filter(
        (col("n") > 0) & (col("sentiment") != NEUTRAL)
    )
    reports = {
        "class_shares": class_distribution(sentiment_counts, by),
        "score_points": score_points(scored, by),
        "top_words": top_words(lemma_counts, by, settings.top_words),
        "cloud_terms": compute_weights_from_counts(
            non_neutral_tokens, cloud_keys, settings.cloud_size
        ),
    }
    predictions = materialize(
        model.predict(get_test_split(examples_df), [id_column, *by, "target"])
    )
    return AnalysisResult(
        reports,
        model,
        predictions,
        build_evaluation_tables(model, predictions),
        build_run_summary(sentiment_counts, model),
    )


def build_evaluation_tables(
    model: NaiveBayes, predictions: DataFrame
) -> dict[str, DataFrame]:
    """Build the confusion matrix, ROC curve and AUC tables for every fitted model."""
    by = model.by
    # Placeholders have a null target, so they affect no counts but give a model with no test rows all four cells.
    placeholders = model.table.filter(is_intercept()).select(*by)
    confusion_cells = confusion_matrix(
        predictions.unionByName(placeholders, allowMissingColumns=True), by
    )
    roc_points = materialize(roc_curve(predictions, by))
    return {
        "confusion_cells": (
            confusion_cells if model.is_trained else confusion_cells.limit(0)
        ),
        "roc_points": roc_points,
        "roc_auc": roc_auc(roc_points, by),
    }


def build_run_summary(sentiment_counts: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return ``total_rows``, ``positive_pct``, ``negative_pct`` and ``trained_words`` (0 if untrained) per group."""
    by = list(model.by)
    shares = sentiment_shares(sentiment_counts, by)
    vocab_sizes = vocabulary_size(model.table, by)
    summary = (
        shares.join(vocab_sizes, by, "left")
        if by
        else join_group_totals(shares, vocab_sizes, by)
    )
    return summary.withColumn("trained_words", zeroifnull("trained_words"))
