"""Term weights for the Positive and Negative word clouds."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    desc,
    inline_outer,
    left,
    length,
    lit,
    log,
    size,
    when,
)

from textmood.functions.stop_words import STOP_WORDS
from textmood.functions.tokens import is_stop_word
from textmood.operators.frames import (
    fits_broadcast,
    lookup_join,
    stack_rows,
    unnest,
    join_group_totals,
)
from textmood.operators.ranking import top_k
from textmood.operators.records import with_tokens
from textmood.operators.scoring import drop_neutral
from textmood.sources.scratch import materialize

CLOUD_SIZE = 200
COLLOCATION_THRESHOLD = 30.0


def compute_class_term_weights(
    scored: DataFrame,
    by: Sequence[str] = (),
    k: int = CLOUD_SIZE,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the ``k`` most frequent words per class as ``(*by, sentiment, term, n, weight)``.

    Stop words are excluded, and a plural ending in ``s`` is merged into its singular if both occur.
    """
    group_cols = [*by, "sentiment"]
    words = unnest(with_tokens(drop_neutral(scored)), group_cols, col("tokens"), "word")
    content_words = words.filter(~is_stop_word(col("word"), stop_words))
    return compute_weights_from_counts(
        content_words.groupBy(*group_cols, "word").agg(F.count("*").alias("n")),
        group_cols,
        k,
    )


def compute_weights_from_counts(
    counts: DataFrame, group_cols: Sequence[str], k: int = CLOUD_SIZE
) -> DataFrame:
    """Compute the output of :func:`compute_class_term_weights` from precomputed ``(*group_cols, word, n)`` counts."""
    return _compute_top_term_weights(
        _with_canonical_term(counts, group_cols), group_cols, ["term"], k
    )


def find_collocations(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = COLLOCATION_THRESHOLD
) -> DataFrame:
    """Return the collocations of each class as ``(*by, sentiment, bigram, n, llr)``.

    A collocation is a pair of adjacent content words whose log-likelihood ratio against independence
    exceeds the threshold (Dunning, Computational Linguistics 1993).
    """
    group_cols = [*by, "sentiment"]
    _, collocations = _count_words_and_collocations(scored, group_cols, threshold)
    return collocations.select(*group_cols, "bigram", "n", "llr")


def build_phrase_cloud(
    scored: DataFrame,
    by: Sequence[str] = (),
    k: int = CLOUD_SIZE,
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Build a cloud of unigrams and collocations, subtracting each collocation's count from its two words."""
    group_cols = [*by, "sentiment"]
    word_counts, collocations = _count_words_and_collocations(
        scored, group_cols, threshold
    )
    n = col("n")
    count_adjustments = [
        {"term": col("bigram"), "is_phrase": True, "n": n},
        {"term": col("word_term"), "is_phrase": False, "n": -n},
        {"term": col("next_term"), "is_phrase": False, "n": -n},
    ]
    unigrams = word_counts.select(
        *group_cols, "term", lit(False).alias("is_phrase"), "n"
    )
    term_counts = unigrams.unionByName(
        collocations.select(*group_cols, stack_rows(count_adjustments))
    )
    return _compute_top_term_weights(term_counts, group_cols, ["term", "is_phrase"], k)


def log_likelihood_ratio(
    joint: Column, first: Column, second: Column, total: Column
) -> Column:
    """Compute the G statistic of a 2x2 contingency table from joint and marginal counts; null if inconsistent."""
    joint, first, second, total = (
        count.cast("double") for count in (joint, first, second, total)
    )
    neither = total - first - second + joint
    cells = [
        (joint, first, second),
        (first - joint, first, total - second),
        (second - joint, total - first, second),
        (neither, total - first, total - second),
    ]
    contributions = [
        when(
            observed > 0, observed * log(observed * total / (row_total * column_total))
        ).otherwise(0.0)
        for observed, row_total, column_total in cells
    ]
    return when(neither >= 0, 2 * reduce(add, contributions))


def _with_canonical_term(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each word's canonical ``term``. A window partition contains one word and at most one plural."""
    word = col("word")
    is_plural = word.endswith("s") & ~word.endswith("ss")
    singular = when(is_plural, left(word, length(word) - 1)).otherwise(word)
    return counts.withColumn(
        "term", F.min(word).over(Window.partitionBy(*group_cols, singular))
    )


def _compute_top_term_weights(
    counts: DataFrame, group_cols: Sequence[str], term_cols: Sequence[str], k: int
) -> DataFrame:
    totals = (
        counts.groupBy(*group_cols, *term_cols)
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > 0)
    )
    weight = col("n") / F.max("n").over(Window.partitionBy(*group_cols))
    top_terms = top_k(totals, group_cols, [desc("n"), "term"], k)
    return top_terms.select(*group_cols, *term_cols, "n", weight.alias("weight"))


def _count_words_and_collocations(
    scored: DataFrame, group_cols: Sequence[str], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Count words and bigrams in one pass; a word not followed by a content word is paired with null."""
    tokenized = with_tokens(drop_neutral(scored)).select(
        *group_cols, col("tokens").alias("word")
    )
    bigrams = arrays_zip("word", F.slice("word", 2, size("word")).alias("next"))
    next_content_word = when(~is_stop_word(col("next")), col("next"))
    bigram_counts = materialize(
        tokenized.select(*group_cols, inline_outer(bigrams))
        .filter(~is_stop_word(col("word")))
        .groupBy(*group_cols, "word", next_content_word.alias("next"))
        .agg(F.count("*").alias("n"))
    )
    word_counts = materialize(
        _with_canonical_term(
            bigram_counts.groupBy(*group_cols, "word").agg(F.sum("n").alias("n")),
            group_cols,
        )
    )

    can_broadcast = fits_broadcast(word_counts)
    bigram_stats = bigram_counts
    for word_col in ("word", "next"):
        marginals = word_counts.withColumnsRenamed(
            {"word": word_col, "n": f"{word_col}_n", "term": f"{word_col}_term"}
        )
        bigram_stats = lookup_join(
            bigram_stats, marginals, [*group_cols, word_col], can_broadcast
        )
    bigram_stats = join_group_totals(
        bigram_stats,
        word_counts.groupBy(*group_cols).agg(F.sum("n").alias("total")),
        group_cols,
    )

    llr = log_likelihood_ratio(col("n"), col("word_n"), col("next_n"), col("total"))
    candidates = bigram_stats.withColumns(
        {"bigram": concat_ws(" ", "word", "next"), "llr": llr}
    )
    return word_counts, candidates.filter(col("llr") > threshold)
