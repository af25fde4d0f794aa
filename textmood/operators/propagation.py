"""Label propagation between records and their words, to infer polarities for unknown words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    col,
    count,
    lit,
    nullifzero,
    size,
    zeroifnull,
)

from textmood.functions.numbers import snap_to_zero
from textmood.operators.dictionary import filter_keys_by_match
from textmood.operators.frames import fits_broadcast, lookup_join, unnest
from textmood.operators.records import with_words
from textmood.operators.scoring import Lexicon
from textmood.sources.scratch import materialize

ITERATIONS = 10


def propagate_polarity(
    cleaned_df: DataFrame, lexicon: Lexicon, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(word, records, polarity)`` for every content word that is not in the lexicon.

    Lexicon words keep their polarity and unknown words start at 0. Each iteration sets every record's
    polarity to the mean of its distinct words, and then every unknown word's to the mean of its records.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    staged_df = materialize(_build_record_word_links(cleaned_df, lexicon))
    # Cache partitioned and sorted by post_id, so iterations shuffle only word totals if the words can be broadcast.
    # Otherwise, adaptive query execution splits the skewed join on frequent words. Lost cache blocks are recomputed.
    links_df = (
        staged_df.repartition(staged_df.rdd.getNumPartitions(), "post_id")
        .sortWithinPartitions("post_id")
        .persist()
    )
    try:
        polarities_df = _compute_word_polarities(
            links_df.withColumn("unknown_sum", lit(0.0))
        )
        can_broadcast = fits_broadcast(polarities_df)
        edges_df = unnest(links_df, ["post_id"], col("unknown"), "word")
        for _ in range(iterations - 1):
            scored_edges_df = lookup_join(
                edges_df, polarities_df, ["word"], can_broadcast
            )
            sums_df = scored_edges_df.groupBy("post_id").agg(
                F.sum("polarity").alias("unknown_sum")
            )
            polarities_df = _compute_word_polarities(
                links_df.join(sums_df.hint("merge"), "post_id")
            )
    finally:
        links_df.unpersist()
    return polarities_df.withColumn("polarity", snap_to_zero(col("polarity")))


def _build_record_word_links(cleaned_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each record's ``unknown`` words, distinct word count (``size``) and lexicon polarity sum (``known_sum``)."""
    words_df = with_words(cleaned_df).withColumn("words", array_distinct("words"))
    known_sum = aggregate(
        "entries.polarity", lit(0.0), lambda acc, x: acc + zeroifnull(x)
    )
    return lexicon.dictionary.look_up(words_df, col("words"), "entries").select(
        "post_id",
        filter_keys_by_match("words", "entries", found=False).alias("unknown"),
        size("words").alias("size"),
        known_sum.alias("known_sum"),
    )


def _compute_word_polarities(records: DataFrame) -> DataFrame:
    scored_df = records.withColumn(
        "value", (col("known_sum") + col("unknown_sum")) / nullifzero("size")
    )
    return materialize(
        unnest(scored_df, ["value"], col("unknown"), "word")
        .groupBy("word")
        .agg(count("*").alias("records"), avg("value").alias("polarity"))
    )
