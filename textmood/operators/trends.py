"""Sentiment trends over time, in UTC. Window functions run over daily aggregates, never individual records."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    date_add,
    desc,
    sqrt,
    unix_date,
    zeroifnull,
)

from textmood.functions.numbers import snap_to_zero
from textmood.functions.sentiment import NEGATIVE, class_counts, class_total
from textmood.functions.utc import utc_day, utc_week
from textmood.operators.frames import join_group_totals
from textmood.operators.lemmas import Lemmatizer
from textmood.operators.ranking import top_k
from textmood.operators.records import with_words
from textmood.operators.scoring import filter_sentiment
from textmood.sources.scratch import materialize

WEEK_DAYS = 7
SPIKE_Z_THRESHOLD = 3.0

# Sentinel added to every record so that weeks without words still appear. Whitespace cannot collide with a word.
_MARKER = "\n"


def _drop_null_timestamps(scored: DataFrame) -> DataFrame:
    return scored.filter(col("posted_at").isNotNull())


def _aggregate_daily(scored: DataFrame) -> DataFrame:
    return (
        _drop_null_timestamps(scored)
        .groupBy("dataset", utc_day(col("posted_at")).alias("day"))
        .agg(*class_counts(), F.sum("polarity").alias("polarity_sum"))
        .withColumn("records", class_total())
    )


def _day_range_window(first: int, last: int) -> WindowSpec:
    return (
        Window.partitionBy("dataset")
        .orderBy(unix_date("day"))
        .rangeBetween(first, last)
    )


def compute_daily_trend(scored: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Compute class counts, mean polarity and rolling ``days``-day mean polarity per dataset and day."""
    trailing_window = _day_range_window(1 - days, 0)
    trailing_mean = F.sum("polarity_sum").over(trailing_window) / F.sum("records").over(
        trailing_window
    )
    return _aggregate_daily(scored).select(
        "dataset",
        "day",
        "positive",
        "neutral",
        "negative",
        snap_to_zero(col("polarity_sum") / col("records")).alias("mean_polarity"),
        snap_to_zero(trailing_mean).alias("trailing_polarity"),
    )


def detect_spikes(
    scored: DataFrame, days: int = WEEK_DAYS, threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Flag spikes in daily negative counts by z-score against the dataset's smoothed rate over the prior ``days`` days."""
    baseline_window = _day_range_window(-days, -1)
    totals = _aggregate_daily(scored).select(
        "dataset",
        "day",
        "records",
        "negative",
        F.sum("records").over(baseline_window).alias("base_records"),
        F.sum("negative").over(baseline_window).alias("base_negative"),
    )
    rate = (col("base_negative") + 1) / (col("base_records") + 2)
    expected = col("records") * rate
    return (
        totals.filter(col("base_records") > 0)
        .withColumn(
            "z",
            snap_to_zero((col("negative") - expected) / sqrt(expected * (1 - rate))),
        )
        .withColumn("is_spike", F.round("z", 6) >= threshold)
    )


def find_trending_negative_words(
    scored: DataFrame, lemmatizer: Lemmatizer, k: int = 20
) -> DataFrame:
    """Return each week's top ``k`` lemmas by week-over-week growth in negative record count."""
    negative = filter_sentiment(_drop_null_timestamps(scored), NEGATIVE)
    weekly_columns = {
        "week": utc_week(col("posted_at")),
        "words": array_append("words", _MARKER),
    }
    first_occurrences = lemmatizer.occurrences(
        with_words(negative).withColumns(weekly_columns), ["week"]
    ).filter("is_first")
    counts = materialize(
        first_occurrences.groupBy("week", "lemma").agg(count("*").alias("records"))
    )
    is_marker = col("lemma") == _MARKER
    comparable_weeks = counts.filter(is_marker).select(
        date_add("week", WEEK_DAYS).alias("week")
    )

    lemma_window = Window.partitionBy("lemma").orderBy(unix_date("week"))
    previous = zeroifnull(
        F.sum("records").over(lemma_window.rangeBetween(-WEEK_DAYS, -WEEK_DAYS))
    )
    trending = (
        counts.filter(~is_marker)
        .withColumn("previous", previous)
        .filter(col("records") > col("previous"))
        .withColumn("growth", (col("records") + 1) / (col("previous") + 1))
    )
    order = [desc("growth"), desc("records"), "lemma"]
    ranked = join_group_totals(
        top_k(trending, ["week"], order, k), comparable_weeks, ["week"]
    )
    return ranked.select("week", "place", "lemma", "records", "previous", "growth")
