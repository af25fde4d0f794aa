"""Score DataFrames of text against a sentiment lexicon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from textmood.functions.tokens import lower_tokens
from textmood.operators.dictionary import TokenDictionary
from textmood.operators.frames import unnest
from textmood.operators.phrases import NEGATIONS, with_phrases, with_scores
from textmood.operators.records import with_clean_text, with_tokens

ENTRY_COLUMNS = ("polarity", "subjectivity", "intensity", "is_modifier")
SCORE_COLUMNS = ("polarity", "subjectivity", "sentiment")
SCORED_SCHEMA = (
    "post_id bigint, dataset string, clean_text string, "
    "polarity double, subjectivity double, sentiment string"
)


class Lexicon:
    """Sentiment lexicon backed by a ``(word, polarity, subjectivity, intensity, is_modifier)`` table."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self.dictionary = TokenDictionary(table, col("word"), struct(*ENTRY_COLUMNS))

    def annotate(self, cleaned: DataFrame) -> DataFrame:
        """Add the ``tokens`` of ``clean_text`` and their lexicon ``entries`` (null for unknown tokens)."""
        return self.dictionary.look_up(with_tokens(cleaned), col("tokens"), "entries")

    def score(
        self, cleaned: DataFrame, negations: Sequence[str] = NEGATIONS
    ) -> DataFrame:
        """Add ``polarity``, ``subjectivity`` and ``sentiment`` for ``clean_text``. They are null only for null text."""
        return with_scores(self.annotate(cleaned), negations).select(
            *cleaned.columns, *SCORE_COLUMNS
        )

    def score_text(self, df: DataFrame, text: Column, prefix: str = "") -> DataFrame:
        """Score any text column like :meth:`score`, prepending ``prefix`` to the new column names."""
        scored = with_scores(
            self.annotate(df.withColumn("tokens", lower_tokens(text))), prefix=prefix
        )
        return scored.drop("tokens", "entries")

    def explain(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one ``(*keep, pos, words, negated, polarity, subjectivity)`` row per scored phrase."""
        phrases = unnest(
            with_phrases(self.annotate(df)), keep, col("phrases"), "phrase"
        )
        return phrases.select(*keep, "phrase.*")


def score_documents(
    df: DataFrame, lexicon: Lexicon, profile: str = "classic"
) -> DataFrame:
    """Clean and score the ``text`` of every row. Other columns pass through."""
    return lexicon.score(with_clean_text(df, profile))


def filter_sentiment(scored: DataFrame, label: str) -> DataFrame:
    """Keep rows with the given sentiment label."""
    return scored.filter(col("sentiment") == label)


def drop_neutral(scored: DataFrame) -> DataFrame:
    """Keep rows with nonzero polarity."""
    return scored.filter(col("polarity") != 0)
