"""Jobs that build TF-IDF features from the labelled records and fit the models that use them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from textmood.operators import clustering, features, logistic
from textmood.operators.frames import create_empty_df
from textmood.operators.highlights import remove_opinion_words
from textmood.operators.records import with_words
from textmood.operators.scoring import drop_neutral
from textmood.operators.topics import NUM_PASSES, TOPICS, discover_topics
from textmood.operators.training import (
    examples,
    materialize_if_trainable,
    get_test_split,
    get_train_split,
)
from textmood.operators.vectors import build_tfidf_vectors
from textmood.plans.corpus import Corpus
from textmood.sources.scratch import keeping_only_result, materialize

_KEY_COLUMNS = ["post_id", "target", "is_test"]


def _build_examples_and_vocabulary(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    labelled = materialize_if_trainable(corpus.examples.select(*_KEY_COLUMNS, "terms"))
    term_counts = materialize(features.count_terms(get_train_split(labelled)))
    return labelled, features.fit_idf(features.limit_vocabulary(term_counts))


def weak_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label non-neutral records by the sign of their polarity and assign a 95/5 train/test split."""
    corpus = Corpus(spark, data_dir)
    labelled = examples(corpus.lexicon.score(corpus.readable))
    return materialize_if_trainable(
        labelled.select("post_id", "clean_text", "target", "is_test")
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's vocabulary of at most 500,000 terms, with inverse document frequencies."""
    vocabulary = features.index_terms(
        features.fit_idf(Corpus(spark, data_dir).model.counts)
    )
    return vocabulary.select("term", "term_index", "n", "doc_freq", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for training and test records, one row per record and term."""
    labelled, vocabulary = _build_examples_and_vocabulary(Corpus(spark, data_dir))
    weights = features.tfidf(
        labelled, vocabulary.select("term", "idf"), ["post_id", "is_test"]
    )
    return weights.select("post_id", "term", "is_test", "tf", "weight")


@keeping_only_result
def logistic_classifier(
    spark: SparkSession, data_dir: str, max_iterations: int = logistic.MAX_ITERATIONS
) -> DataFrame:
    """Classify the test set with logistic regression, which, unlike Naive Bayes, uses the TF-IDF weights."""
    labelled, vocabulary = _build_examples_and_vocabulary(Corpus(spark, data_dir))
    if get_train_split(labelled).select("target").distinct().count() < 2:
        return create_empty_df(
            spark, "post_id bigint, target int, prediction int, probability double"
        )
    vectors = build_tfidf_vectors(labelled, vocabulary, _KEY_COLUMNS)
    coefficients = logistic.fit_logistic(
        get_train_split(vectors), vocabulary.count(), max_iterations=max_iterations
    )
    return logistic.predict_logistic(get_test_split(vectors), coefficients)


@keeping_only_result
def cluster_negative_records(
    spark: SparkSession, data_dir: str, max_iterations: int = clustering.MAX_ITERATIONS
) -> DataFrame:
    """Group Negative records into ten clusters by TF-IDF similarity to find complaint themes."""
    labelled, vocabulary = _build_examples_and_vocabulary(Corpus(spark, data_dir))
    vectors = build_tfidf_vectors(
        labelled.filter(col("target") == 0), vocabulary, ["post_id"]
    )
    return clustering.cluster_vectors(
        vectors, vocabulary.count(), max_iterations=max_iterations
    )


@keeping_only_result
def opinion_topics(
    spark: SparkSession, data_dir: str, topics: int = TOPICS, passes: int = NUM_PASSES
) -> DataFrame:
    """Discover topics in the Positive and Negative records and return their share per dataset and class.

    Records containing only opinion words and stop words are counted under a null topic.
    """
    corpus = Corpus(spark, data_dir)
    key_cols = ["post_id", "dataset", "sentiment"]
    non_neutral = with_words(drop_neutral(corpus.scored))
    content_words = materialize(
        remove_opinion_words(non_neutral, corpus.lexicon).select(*key_cols, "words")
    )
    empty_records = content_words.filter(size("words") == 0).select(*key_cols)
    lemmas = corpus.lemmatizer.lemmatize(content_words, key_cols)
    return discover_topics(
        lemmas.unionByName(empty_records, allowMissingColumns=True), topics, passes
    )
