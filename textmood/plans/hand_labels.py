"""Jobs that process hand-labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from textmood.functions.sentiment import SENTIMENTS
from textmood.operators.features import number_labels, split_train_test, with_terms
from textmood.operators.hand_labels import (
    compute_label_agreement,
    get_labelled_posts,
    compute_majority_labels,
)
from textmood.operators.naive_bayes import NaiveBayes
from textmood.operators.records import with_clean_text
from textmood.operators.training import get_test_split, get_train_split
from textmood.plans.corpus import Corpus
from textmood.sources.scratch import materialize
from textmood.sources.tables import Tables


def _clean_labelled_posts(tables: Tables) -> DataFrame:
    return with_clean_text(
        get_labelled_posts(tables["posts"], tables["post_labels"]), "words"
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its normalized label and class index."""
    return number_labels(
        Tables(spark, data_dir)["post_labels"].select("label_id", "label")
    )


def resolve_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one hand label per post by majority vote over each rater's latest valid rating."""
    return compute_majority_labels(Tables(spark, data_dir)["post_labels"])


def lexicon_vs_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon's classes with the hand labels for all nine class pairs."""
    corpus = Corpus(spark, data_dir)
    return compute_label_agreement(
        corpus.lexicon.score(_clean_labelled_posts(corpus.tables))
    )


def hand_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-class Naive Bayes model on the hand labels and predict on the test set."""
    classes = lit(sorted(SENTIMENTS))
    target = (array_position(classes, col("hand_label")) - 1).alias("target")
    posts = with_terms(split_train_test(_clean_labelled_posts(Tables(spark, data_dir))))
    labelled = materialize(
        posts.select("post_id", "hand_label", "terms", "is_test", target)
    )
    model = NaiveBayes.fit(get_train_split(labelled), classes=len(SENTIMENTS))
    predictions = model.predict(get_test_split(labelled), ["post_id", "hand_label"])
    return predictions.select(
        "post_id", "hand_label", classes[col("prediction")].alias("prediction")
    )
