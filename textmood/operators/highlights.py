"""Sentiment breakdowns by tag and lemma, plus the top phrases and most polarised records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    struct,
    transform,
    when,
)

from textmood.functions.sentiment import class_counts, mean_polarity
from textmood.functions.tokens import hashtags, mentions
from textmood.operators.dictionary import filter_keys_by_match
from textmood.operators.frames import unnest, unnest_occurrences
from textmood.operators.lemmas import Lemmatizer
from textmood.operators.phrases import with_phrases
from textmood.operators.ranking import top_k
from textmood.operators.scoring import Lexicon, drop_neutral


def sentiment_by_tag(scored_df: DataFrame) -> DataFrame:
    """Compute class counts and mean polarity of the records containing each mention and hashtag."""
    text = col("text")

    def to_tag_structs(kind: str, tags: Column) -> Column:
        return transform(
            tags, lambda tag: struct(lit(kind).alias("kind"), tag.alias("tag"))
        )

    # This filter is pushed down to the scan, so texts without tags are neither shuffled nor scored.
    tagged_df = scored_df.filter(text.contains("@") | text.contains("#"))
    tags = concat(
        to_tag_structs("mention", mentions(text)),
        to_tag_structs("hashtag", hashtags(text)),
    )
    return (
        unnest(tagged_df, ["sentiment", "polarity"], tags, "found")
        .groupBy("found.kind", "found.tag")
        .agg(*class_counts(), mean_polarity())
    )


def remove_opinion_words(words_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Remove lexicon words from ``words``, leaving only the topic words."""
    annotated_df = lexicon.dictionary.look_up(words_df, col("words"), "entries")
    return annotated_df.withColumn(
        "words", filter_keys_by_match("words", "entries", found=False)
    ).drop("entries")


def sentiment_by_lemma(words_df: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Compute class counts and mean polarity per dataset and lemma, counting each record once per lemma."""
    lemmas_df = lemmatizer.occurrences(
        words_df, ["dataset", "sentiment", "polarity"]
    ).filter("is_first")
    return lemmas_df.groupBy("dataset", "lemma").agg(*class_counts(), mean_polarity())


def get_top_phrases(cleaned_df: DataFrame, lexicon: Lexicon, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent positive and ``k`` most frequent negative phrases per dataset."""

    def to_phrase_key(phrase: Column) -> Column:
        direction = (
            when(phrase["polarity"] > 0, "up").otherwise("down").alias("direction")
        )
        return struct(
            direction,
            phrase["words"].alias("words"),
            phrase["negated"].alias("negated"),
        )

    phrase_keys = transform(
        F.filter("phrases", lambda phrase: phrase["polarity"] != 0), to_phrase_key
    )
    counts_df = (
        unnest_occurrences(
            with_phrases(lexicon.annotate(cleaned_df)),
            ["dataset"],
            phrase_keys,
            "phrase",
        )
        .groupBy("dataset", "phrase.direction", "phrase.words", "phrase.negated")
        .agg(count("*").alias("n"), count_if("is_first").alias("records"))
    )
    ranked_df = top_k(
        counts_df, ["dataset", "direction"], [desc("n"), "words", "negated"], k
    )
    return ranked_df.select(
        "dataset", "direction", "place", "words", "negated", "n", "records"
    )


def get_most_polarized_records(scored_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most positive and ``k`` most negative records per dataset.

    Ties are broken by descending subjectivity, then by ``post_id``.
    """
    order_by = [
        F.round(F.abs("polarity"), 6).desc(),
        F.round("subjectivity", 6).desc(),
        "post_id",
    ]
    ranked_df = top_k(drop_neutral(scored_df), ["dataset", "sentiment"], order_by, k)
    return ranked_df.select(
        "dataset", "sentiment", "place", "post_id", "text", "polarity", "subjectivity"
    )
