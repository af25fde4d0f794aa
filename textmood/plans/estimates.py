"""Approximate jobs that accept a bounded error to reduce compute cost."""

from pyspark.sql import DataFrame, SparkSession

from textmood.operators import estimates
from textmood.operators.records import with_clean_text, with_words
from textmood.operators.scoring import score_documents
from textmood.plans.corpus import Corpus


def approx_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text and term counts per dataset and for the whole corpus."""
    return estimates.estimate_distinct_counts(
        with_clean_text(Corpus(spark, data_dir).posts, "words")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lemmas that make up at least 0.1% of the corpus without counting every word."""
    corpus = Corpus(spark, data_dir)
    return estimates.estimate_frequent_lemmas(
        corpus.lemmatizer.lemmatize(with_words(corpus.cleaned), [])
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of polarity and subjectivity per dataset."""
    return estimates.estimate_score_quantiles(Corpus(spark, data_dir).scored)


def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class shares with margins of error by scoring a 10% random sample of the records."""
    corpus = Corpus(spark, data_dir)
    sample = estimates.sample_records(corpus.records)
    return estimates.estimate_class_shares(
        score_documents(sample, corpus.lexicon, "words")
    )
