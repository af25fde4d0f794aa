"""Word counts and rankings. Partial aggregation before each shuffle avoids skew from frequent words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    log,
    size,
    split,
    when,
)

from textmood.functions.stop_words import STOP_WORDS
from textmood.functions.tokens import is_stop_word, normalize_user_input, plain_tokens
from textmood.operators.frames import unnest, join_group_totals
from textmood.operators.ranking import with_row_number, top_k
from textmood.operators.records import get_tokens_column, with_tokens
from textmood.sources.scratch import materialize

TOP_WORDS = 10


def _count_tokens(cleaned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    tokens = unnest(
        cleaned,
        group_cols,
        plain_tokens(col("clean_text"), get_tokens_column(cleaned)),
        "word",
    )
    return tokens.groupBy(*group_cols, "word").agg(count("*").alias("n"))


def word_counts(
    cleaned: DataFrame,
    group_cols: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return word counts as ``(*group_cols, word, n)``, excluding stop words."""
    return _count_tokens(cleaned, group_cols).filter(
        ~is_stop_word(col("word"), stop_words)
    )


def count_words_and_tokens(
    cleaned: DataFrame,
    group_cols: Sequence[str],
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute word counts ``n`` (as in :func:`word_counts`) and token counts ``as_token`` in one pass.

    The counts differ only for texts containing underscores, which are kept in tokens but not in words.
    """
    text = col("clean_text")
    has_underscore = col("differs")
    tokenized = with_tokens(cleaned).withColumns(
        {"differs": text.contains("_"), "token_count": size("tokens")}
    )
    tokens_and_words = when(
        has_underscore, concat("tokens", plain_tokens(text))
    ).otherwise(col("tokens"))
    is_token = col("pos") < col("token_count")
    return (
        unnest(
            tokenized, [*group_cols, "differs", "token_count"], tokens_and_words, "word"
        )
        .groupBy(*group_cols, "word")
        .agg(
            count_if(is_token != has_underscore).alias("n"),
            count_if(is_token).alias("as_token"),
        )
        .filter(~is_stop_word(col("word"), stop_words))
    )


def count_stop_words(
    cleaned: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return ``(term, n)`` counts for every stop word, with 0 for those that never occur."""
    observed_counts = _count_tokens(cleaned, ()).filter(
        is_stop_word(col("word"), stop_words)
    )
    all_stop_words = cleaned.sparkSession.tvf.explode(
        split(lit(" ".join(stop_words)), " ")
    )
    counts = observed_counts.union(all_stop_words.withColumn("n", lit(0)))
    return counts.groupBy(col("word").alias("term")).agg(F.sum("n").alias("n"))


def drop_custom_stop_words(
    counts: DataFrame, custom_stop_words: DataFrame
) -> DataFrame:
    """Normalize each dataset's custom stop words and drop the matching ``(dataset, word)`` rows."""
    normalized_stop_words = custom_stop_words.select(
        "dataset", normalize_user_input(col("word")).alias("word")
    )
    return counts.join(normalized_stop_words, ["dataset", "word"], "left_anti")


def top_words(
    lemma_counts: DataFrame, group_cols: Sequence[str] = (), k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent lemmas as ``(*group_cols, place, lemma, n)``, with ties in code point order."""
    return top_k(lemma_counts, group_cols, [desc("n"), "lemma"], k).select(
        *group_cols, "place", "lemma", "n"
    )


def rank_lemmas(occurrences: DataFrame) -> DataFrame:
    """Aggregate ``(lemma, is_first)`` rows into count ``n``, record count ``records`` and 1-based rank ``place``."""
    counts = occurrences.groupBy("lemma").agg(
        count("*").alias("n"), count_if("is_first").alias("records")
    )
    return with_row_number(counts, [desc("n"), "lemma"], "place").withColumn(
        "place", col("place") + 1
    )


def extract_keywords(lemma_counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return each dataset's ``k`` most overrepresented lemmas, given ``(dataset, lemma, n)`` counts.

    The score ``n * ln(n / expected)`` measures the lemma's contribution to the KL divergence of the
    dataset's word distribution from that of the whole corpus.
    """
    counts = materialize(lemma_counts)
    with_totals = counts
    for group_cols, name in (
        (["lemma"], "lemma_n"),
        (["dataset"], "dataset_n"),
        ([], "corpus_n"),
    ):
        with_totals = join_group_totals(
            with_totals,
            counts.groupBy(*group_cols).agg(F.sum("n").alias(name)),
            group_cols,
        )

    # Cast to decimal because the product of two counts can overflow 64 bits.
    observed = col("n").cast("decimal(18,0)") * col("corpus_n")
    expected = col("dataset_n").cast("decimal(18,0)") * col("lemma_n")
    score = col("n") * log(observed.cast("double") / expected.cast("double"))
    candidates = with_totals.filter(observed > expected).withColumn("score", score)
    ranked = top_k(candidates, ["dataset"], [F.round("score", 6).desc(), "lemma"], k)
    return ranked.select("dataset", "place", "lemma", "n", "score")
