"""Resolve human ratings of posts by majority vote and compare the labels with lexicon sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    max_by,
    struct,
    try_divide,
    when,
)

from textmood.functions.sentiment import SENTIMENTS, class_counts, class_total
from textmood.functions.tokens import normalize_user_input
from textmood.operators.frames import stack_rows
from textmood.operators.records import drop_null_text


def get_latest_votes(ratings_df: DataFrame) -> DataFrame:
    """Return the latest valid rating per post and rater as ``(post_id, rater_id, sentiment)``."""
    normalized_label = normalize_user_input(col("label"))
    sentiment = coalesce(
        *[when(normalized_label == label.lower(), label) for label in SENTIMENTS]
    )
    return (
        ratings_df.withColumn("sentiment", sentiment)
        .dropna(subset=["sentiment"])
        .groupBy("post_id", "rater_id")
        .agg(max_by("sentiment", struct("labelled_at", "label_id")).alias("sentiment"))
    )


def compute_majority_labels(ratings_df: DataFrame) -> DataFrame:
    """Return the class with the most votes for each rated post as ``hand_label``, or null on a tie."""
    vote_counts = {label: col(label.lower()) for label in SENTIMENTS}
    winner_cases = [
        when(
            votes
            > greatest(
                *[vote_counts[other] for other in vote_counts if other != label]
            ),
            label,
        )
        for label, votes in vote_counts.items()
    ]
    counts_df = get_latest_votes(ratings_df).groupBy("post_id").agg(*class_counts())
    return counts_df.select(
        "post_id",
        coalesce(*winner_cases).alias("hand_label"),
        class_total().alias("votes"),
        greatest(*vote_counts.values()).alias("top_votes"),
    )


def get_labelled_posts(posts_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return distinct ``(post_id, text, hand_label)`` rows, excluding posts with null text or a tied vote."""
    labels_df = compute_majority_labels(ratings_df).dropna(subset=["hand_label"])
    joined_df = drop_null_text(posts_df).join(labels_df, "post_id")
    return joined_df.select("post_id", "text", "hand_label").distinct()


def compute_label_agreement(scored_df: DataFrame) -> DataFrame:
    """Compute the 3x3 confusion matrix of ``hand_label`` against ``sentiment``.

    Each row holds one pair's count and its share of the records with that hand label.
    """

    def build_cell(hand_label: str, sentiment: str) -> dict:
        has_label = col("hand_label") == hand_label
        n = count_if(has_label & (col("sentiment") == sentiment))
        share = try_divide(n, count_if(has_label))
        return {
            "hand_label": hand_label,
            "sentiment": sentiment,
            "n": n,
            "share": share,
        }

    return scored_df.select(
        stack_rows(
            build_cell(actual, pred) for actual in SENTIMENTS for pred in SENTIMENTS
        )
    )
