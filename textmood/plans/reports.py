"""Jobs that report sentiment distributions, topics and trends."""

from pyspark.sql import DataFrame, SparkSession

from textmood.operators import highlights, shares, trends
from textmood.operators.records import dedup_records_with_counts, with_words
from textmood.operators.scoring import score_documents
from textmood.plans.corpus import Corpus
from textmood.sources.results import publish_reports
from textmood.sources.scratch import materialize, resolve_output_dir


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records in the corpus and the non-neutral records available for classifier training."""
    return shares.corpus_size(Corpus(spark, data_dir).scored)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of Positive, Neutral and Negative records across the corpus."""
    return shares.class_distribution(
        shares.count_by_sentiment(Corpus(spark, data_dir).scored)
    )


def sentiment_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each dataset's class counts and shares to its own folder, and return them."""
    counts_df = shares.count_by_sentiment(Corpus(spark, data_dir).scored, ["dataset"])
    report_df = materialize(shares.class_distribution(counts_df, ["dataset"]))
    publish_reports(
        {"class_shares": report_df},
        resolve_output_dir(spark, output),
        "sentiment_report",
    )
    return report_df


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20 by 20 histogram of records by polarity and subjectivity."""
    return shares.score_grid(Corpus(spark, data_dir).scored)


def repeat_weighted_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class shares by distinct text with shares by posting volume, which deduplication hides."""
    corpus = Corpus(spark, data_dir)
    records_df = dedup_records_with_counts(
        corpus.tables["posts"], corpus.tables["datasets"]
    )
    return shares.shares_by_volume(
        score_documents(records_df, corpus.lexicon, "words"), corpus.tables["datasets"]
    )


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by mentioned account and by hashtag."""
    return highlights.sentiment_by_tag(Corpus(spark, data_dir).scored)


def lemma_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by dataset and lemma, excluding opinion words."""
    corpus = Corpus(spark, data_dir)
    topic_words_df = highlights.remove_opinion_words(
        with_words(corpus.scored), corpus.lexicon
    )
    return highlights.sentiment_by_lemma(topic_words_df, corpus.lemmatizer)


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's top ten positive and top ten negative phrases by frequency."""
    corpus = Corpus(spark, data_dir)
    return highlights.get_top_phrases(corpus.cleaned, corpus.lexicon)


def extreme_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's five most positive and five most negative records for manual review."""
    return highlights.get_most_polarized_records(Corpus(spark, data_dir).scored)


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily class counts and mean polarity per dataset, with a seven-day trailing mean."""
    return trends.compute_daily_trend(Corpus(spark, data_dir).scored)


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a dataset's Negative share spikes relative to the preceding week."""
    return trends.detect_spikes(Corpus(spark, data_dir).scored)


def rising_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's twenty lemmas with the largest increase in usage in Negative records."""
    corpus = Corpus(spark, data_dir)
    return trends.find_trending_negative_words(corpus.scored, corpus.lemmatizer)
