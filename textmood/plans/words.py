"""Jobs that count words and build word clouds."""

from pyspark.sql import DataFrame, SparkSession

from textmood.operators import clouds, words
from textmood.operators.records import with_words
from textmood.plans.corpus import Corpus
from textmood.sources.results import publish_reports
from textmood.sources.scratch import (
    keeping_only_result,
    materialize,
    resolve_output_dir,
)

_BY_DATASET = ["dataset"]


def _count_lemmas_per_dataset(corpus: Corpus) -> DataFrame:
    return corpus.lemmatizer.merge_counts(
        words.word_counts(corpus.cleaned, _BY_DATASET), _BY_DATASET
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count, record count and rank of each lemma in the corpus."""
    corpus = Corpus(spark, data_dir)
    return words.rank_lemmas(
        corpus.lemmatizer.occurrences(with_words(corpus.cleaned), [])
    )


def stop_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each default stop word."""
    return words.count_stop_words(Corpus(spark, data_dir).cleaned)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent lemmas in the corpus."""
    corpus = Corpus(spark, data_dir)
    return words.top_words(
        corpus.lemmatizer.merge_counts(words.word_counts(corpus.cleaned))
    )


def top_words_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each dataset's ten most frequent lemmas to its own folder, and return them."""
    report_df = materialize(
        words.top_words(_count_lemmas_per_dataset(Corpus(spark, data_dir)), _BY_DATASET)
    )
    publish_reports(
        {"top_words": report_df}, resolve_output_dir(spark, output), "top_words_report"
    )
    return report_df


def top_words_custom_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's ten most frequent lemmas, excluding both default and custom stop words."""
    corpus = Corpus(spark, data_dir)
    counts_df = words.word_counts(corpus.cleaned, _BY_DATASET)
    filtered_df = words.drop_custom_stop_words(
        counts_df, corpus.tables["custom_stop_words"]
    )
    return words.top_words(
        corpus.lemmatizer.merge_counts(filtered_df, _BY_DATASET), _BY_DATASET
    )


def dataset_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lemmas that best distinguish each dataset from the rest of the corpus."""
    return words.extract_keywords(_count_lemmas_per_dataset(Corpus(spark, data_dir)))


def class_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram weights for the Positive and Negative word clouds."""
    return clouds.compute_class_term_weights(Corpus(spark, data_dir).scored)


@keeping_only_result
def class_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations for the Positive and Negative classes."""
    return clouds.find_collocations(Corpus(spark, data_dir).scored)


@keeping_only_result
def cloud_with_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each class's full word cloud, ranking collocations and unigrams together."""
    return clouds.build_phrase_cloud(Corpus(spark, data_dir).scored)
