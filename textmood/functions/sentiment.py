"""Labels and aggregations for the three sentiment classes."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count_if, when

from textmood.functions.numbers import snap_to_zero

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("Positive", "Neutral", "Negative")


def sentiment_label(polarity: Column) -> Column:
    """Map a polarity score to a sentiment label by its sign, preserving nulls."""
    return (
        when(polarity > 0, POSITIVE)
        .when(polarity == 0, NEUTRAL)
        .when(polarity < 0, NEGATIVE)
    )


def class_counts() -> list[Column]:
    """Return the ``positive``, ``neutral`` and ``negative`` aggregates, which count rows by ``sentiment``."""
    return [
        count_if(col("sentiment") == label).alias(label.lower()) for label in SENTIMENTS
    ]


def class_total() -> Column:
    """Sum the three columns produced by :func:`class_counts`."""
    return col("positive") + col("neutral") + col("negative")


def mean_polarity() -> Column:
    """Return the ``mean_polarity`` aggregate, which is exactly 0 when polarities cancel out."""
    return snap_to_zero(avg("polarity")).alias("mean_polarity")
