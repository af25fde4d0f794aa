"""Jobs that score records against the lexicon and explain the scores."""

from pyspark.sql import DataFrame, SparkSession

from textmood.operators.diagnostics import (
    compute_lexicon_coverage,
    find_negation_changes,
)
from textmood.operators.phrases import CONTRACTIONS
from textmood.operators.records import preview
from textmood.operators.scoring import SCORE_COLUMNS, drop_neutral, score_documents
from textmood.plans.corpus import Corpus
from textmood.sources.results import read_class_texts, write_class_texts
from textmood.sources.scratch import resolve_output_dir


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cleaned text, polarity, subjectivity and sentiment class."""
    corpus = Corpus(spark, data_dir)
    return corpus.lexicon.score(corpus.readable).select(
        "post_id", "dataset", "clean_text", *SCORE_COLUMNS
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw text, cleaned text and scores of the first five records before a full run."""
    corpus = Corpus(spark, data_dir)
    preview_df = preview(corpus.records.select("post_id", "dataset", "text"))
    return score_documents(preview_df, corpus.lexicon)


def sentiment_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's scored phrases, with modifiers and negation applied."""
    corpus = Corpus(spark, data_dir)
    return corpus.lexicon.explain(corpus.cleaned, ["post_id"])


def score_with_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose class changes when contractions such as "isn't" are treated as negations."""
    corpus = Corpus(spark, data_dir)
    return find_negation_changes(corpus.cleaned, corpus.lexicon, CONTRACTIONS)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lexicon coverage per dataset, splitting Neutral records into unmatched and net-zero polarity."""
    corpus = Corpus(spark, data_dir)
    return compute_lexicon_coverage(corpus.cleaned, corpus.lexicon)


def export_class_texts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export Positive and Negative cleaned texts as CSV, one folder per class, and read them back."""
    output = resolve_output_dir(spark, output)
    write_class_texts(drop_neutral(score_records(spark, data_dir)), output)
    return read_class_texts(spark, output)
