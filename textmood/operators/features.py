"""Feature engineering: labels, train/test split, vocabulary and TF-IDF weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    nullif,
    sqrt,
)

from textmood.functions.numbers import SPLIT_SEED, TEST_FRACTION, is_held_out
from textmood.functions.tokens import normalize_user_input, tally, terms
from textmood.operators.frames import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    unnest,
    unnest_occurrences,
    join_group_totals,
)
from textmood.operators.ranking import with_row_number
from textmood.operators.records import get_tokens_column
from textmood.operators.scoring import drop_neutral
from textmood.sources.scratch import materialize

# Training a classifier requires more than this many labelled records.
TRAINING_ROW_THRESHOLD = 200
MAX_TERMS = 500_000

# Sentinel term added to every row. Its counts are the class sizes, and its weight is the model's bias.
INTERCEPT = ""


def is_intercept() -> Column:
    """Return whether a term count row is the intercept row."""
    return col("term") == INTERCEPT


def assign_weak_labels(scored: DataFrame) -> DataFrame:
    """Drop Neutral rows and add ``target``: 1 for Positive and 0 for Negative."""
    return drop_neutral(scored).withColumn("target", (col("polarity") > 0).cast("int"))


def split_train_test(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``, derived only from the raw ``text`` column.

    Filters on it are therefore pushed down to the scan, so reading one split does not score the other.
    """
    return df.withColumn("is_test", is_held_out(col("text"), test_fraction, seed))


def with_terms(cleaned: DataFrame) -> DataFrame:
    """Add ``terms``, the classifier features extracted from ``clean_text``."""
    return cleaned.withColumn(
        "terms", terms(col("clean_text"), get_tokens_column(cleaned))
    )


def number_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Normalise user-entered labels and add ``code``, each label's index in code point order."""
    normalized = df.withColumn(
        label_col, nullif(normalize_user_input(col(label_col)), lit(""))
    )
    codes = with_row_number(
        normalized.select(label_col).dropna().distinct(), [label_col], "code"
    )
    encoded = normalized.join(broadcast_if_small(codes), label_col, "left")
    return encoded.select(*df.columns, col("code").cast("int"))


def count_terms(
    df: DataFrame, by: Sequence[str] = (), num_classes: int = 2
) -> DataFrame:
    """Aggregate ``(terms, target)`` rows into ``(*by, term, n, records_0, records_1, ...)``.

    ``n`` counts occurrences and ``records_c`` is the term's document frequency in class ``c``. Counts
    from disjoint sets of rows can be combined with :func:`sum_term_counts`.
    """
    occurrences = unnest_occurrences(
        df, [*by, "target"], array_append("terms", INTERCEPT), "term"
    )
    class_doc_freqs = [
        count_if(col("is_first") & (col("target") == target)).alias(f"records_{target}")
        for target in range(num_classes)
    ]
    return occurrences.groupBy(*by, "term").agg(count("*").alias("n"), *class_doc_freqs)


def get_class_columns(counts: DataFrame) -> list[str]:
    """Return the names of the per-class count columns, in class order."""
    return [name for name in counts.columns if name.startswith("records_")]


def sum_term_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum term counts for each ``(*by, term)`` group."""
    sums = [F.sum(name).alias(name) for name in ("n", *get_class_columns(counts))]
    return counts.groupBy(*by, "term").agg(*sums)


def limit_vocabulary(
    counts: DataFrame, by: Sequence[str] = (), max_terms: int = MAX_TERMS
) -> DataFrame:
    """Keep the intercept and the most frequent terms of materialized counts, breaking ties in code point order.

    Ranking within groups requires a join, so that result is materialized to avoid repeating the join on each use.
    """
    if vocabulary_size(counts, by).filter(col("trained_words") > max_terms).isEmpty():
        return counts
    ranked = with_row_number(
        counts, [is_intercept().desc(), desc("n"), "term"], "rank", by
    )
    top_terms = ranked.filter(col("rank") <= max_terms).drop("rank")
    return materialize(top_terms) if by else top_terms


def vocabulary_size(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the terms in each group as ``trained_words``, excluding the intercept."""
    return counts.groupBy(*by).agg(count_if(~is_intercept()).alias("trained_words"))


def fit_idf(counts: DataFrame) -> DataFrame:
    """Compute smoothed inverse document frequencies from term counts, as ``(term, n, doc_freq, idf)``."""
    doc_freqs = counts.withColumn(
        "doc_freq", sum(col(name) for name in get_class_columns(counts))
    )
    doc_count = doc_freqs.filter(is_intercept()).select(col("doc_freq").alias("rows"))
    idf = log((1 + col("rows")) / (1 + col("doc_freq"))) + 1
    term_stats = join_group_totals(doc_freqs.filter(~is_intercept()), doc_count, ())
    return term_stats.select("term", "n", "doc_freq", idf.alias("idf"))


def index_terms(vocabulary: DataFrame) -> DataFrame:
    """Add ``term_index``, each term's zero-based index in code point order."""
    indexed = with_row_number(vocabulary, ["term"], "term_index")
    return indexed.withColumn("term_index", col("term_index").cast("int"))


def tfidf(df: DataFrame, vocabulary: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors in long format: ``id_cols``, vocabulary columns, ``tf`` and ``weight``.

    ``id_cols`` must uniquely identify a row. Rows are repartitioned before exploding to keep the shuffle small.
    """
    term_freqs = unnest(
        df.repartition(*id_cols), id_cols, tally(col("terms")), "found"
    ).select(
        *id_cols,
        col("found.value").alias("term"),
        col("found.n").cast("long").alias("tf"),
    )
    matched_terms = lookup_join(
        term_freqs, vocabulary, ["term"], fits_broadcast(vocabulary)
    )
    raw_weight = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(*id_cols)))
    return matched_terms.withColumn("weight", raw_weight / l2_norm)
