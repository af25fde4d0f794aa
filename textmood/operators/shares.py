"""Sentiment class and score distributions of scored records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from textmood.functions.numbers import equal_width_bin, percentage
from textmood.functions.sentiment import SENTIMENTS, class_counts, class_total
from textmood.operators.frames import stack_rows

DENSITY_BINS = 20


def stack_per_class(build_columns: Callable[[str], Mapping[str, Column]]) -> Column:
    """Return a generator column with one row per class. ``build_columns`` receives the lowercase class name."""
    return stack_rows(
        {"sentiment": label, **build_columns(label.lower())} for label in SENTIMENTS
    )


def count_by_sentiment(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``(*by, positive, neutral, negative)`` row of counts per group."""
    return scored.groupBy(*by).agg(*class_counts())


def corpus_size(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each group's ``total_rows`` and non-neutral ``trainable_rows``."""
    trainable = count_if(col("polarity") != 0)
    return scored.groupBy(*by).agg(
        count("*").alias("total_rows"), trainable.alias("trainable_rows")
    )


def sentiment_shares(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert class counts to ``(*by, total_rows, positive_pct, negative_pct)``. A zero total gives null percentages."""
    total = class_total()
    shares = [
        percentage(col(name), total).alias(f"{name}_pct")
        for name in ("positive", "negative")
    ]
    return counts.select(*by, total.alias("total_rows"), *shares)


def class_distribution(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot class counts to three ``(*by, sentiment, n, pct, place)`` rows per group, ranking ties alphabetically."""

    def build_class_stats(name: str) -> dict[str, Column]:
        n = col(name)
        other_classes = [label.lower() for label in SENTIMENTS if label.lower() != name]
        ranks_higher = [
            (col(other) >= n if other < name else col(other) > n).cast("int")
            for other in other_classes
        ]
        return {
            "n": n,
            "pct": percentage(n, class_total()),
            "place": 1 + sum(ranks_higher),
        }

    return counts.select(*by, stack_per_class(build_class_stats))


def score_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count records (``n``) per ``(polarity, subjectivity)`` scatter plot point, rounded to six decimals."""
    point = [F.round(name, 6).alias(name) for name in ("polarity", "subjectivity")]
    return scored.groupBy(*by, *point).agg(count("*").alias("n"))


def score_grid(
    scored: DataFrame, by: Sequence[str] = (), bins: int = DENSITY_BINS
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` histogram of polarity and subjectivity, omitting empty cells."""
    return scored.groupBy(
        *by,
        equal_width_bin(col("polarity"), -1, 1, bins).alias("polarity_bin"),
        equal_width_bin(col("subjectivity"), 0, 1, bins).alias("subjectivity_bin"),
    ).agg(count("*").alias("n"))


def shares_by_volume(scored: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compute class shares by distinct text and weighted by ``copies``, per dataset, per channel and overall."""
    per_dataset = scored.groupBy("dataset", "sentiment").agg(
        count("*").alias("records"), F.sum("copies").alias("posts")
    )
    levels = [
        {"level": "dataset", "name": col("dataset")},
        {"level": "channel", "name": coalesce("channel", lit("unknown"))},
        {"level": "all", "name": "all"},
    ]
    sums = []
    for measure in ("records", "posts"):
        sums.append(F.sum(measure).alias(f"all_{measure}"))
        for label in SENTIMENTS:
            class_count = when(col("sentiment") == label, col(measure)).otherwise(0)
            sums.append(F.sum(class_count).alias(f"{label.lower()}_{measure}"))

    def build_class_shares(name: str) -> dict[str, Column]:
        records = col(f"{name}_records")
        posts = col(f"{name}_posts")
        return {
            "records": records,
            "posts": posts,
            "record_pct": 100 * records / col("all_records"),
            "post_pct": 100 * posts / col("all_posts"),
        }

    return (
        per_dataset.join(datasets, "dataset", "left")
        .select("sentiment", "records", "posts", stack_rows(levels))
        .groupBy("level", "name")
        .agg(*sums)
        .select("level", "name", stack_per_class(build_class_shares))
    )
