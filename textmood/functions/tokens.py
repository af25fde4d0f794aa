"""Tokenize cleaned text and extract content words, classifier terms and tags."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from textmood.functions.binding import let
from textmood.functions.characters import SIMPLE_SPACING_PATTERN, SPACE, WORD
from textmood.functions.stop_words import STOP_WORDS


def _extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


@lru_cache(maxsize=16)
def _literals(words: tuple[str, ...]) -> list[Column]:
    return [lit(word) for word in words]


def strip_punctuation(text: Column) -> Column:
    """Remove ASCII punctuation. In cleaned text, this only affects underscores."""
    return regexp_replace(text, r"\p{Punct}", "")


def lowercase(text: Column) -> Column:
    """Lowercase text using full Unicode case mapping, preserving accents."""
    return lower(text)


def normalize_user_input(value: Column) -> Column:
    """Trim and lowercase a user-entered word or label."""
    return lowercase(trim(value))


def tokenize(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order."""

    def normalize_separators(col: Column) -> Column:
        normalized = regexp_replace(col, f"[{SPACE}]", " ")
        return when(col.rlike(SIMPLE_SPACING_PATTERN), col).otherwise(normalized)

    # Java bypasses the regex engine when splitting on a single literal character.
    return array_remove(split(let(text, normalize_separators), " "), "")


def is_stop_word(token: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return whether a lowercase token is a stop word."""
    return token.isin(*_literals(tuple(stop_words)))


def remove_stopwords(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Remove stop words, preserving order and duplicates in the remaining tokens."""
    return F.filter(tokens, lambda token: ~is_stop_word(token, stop_words))


def lower_tokens(text: Column) -> Column:
    """Lowercase and tokenize text."""
    return tokenize(lowercase(text))


def plain_tokens(clean_text: Column, tokens: Column | None = None) -> Column:
    """Return the lowercase tokens of cleaned text, with underscores removed.

    Pass precomputed :func:`lower_tokens` as ``tokens`` to avoid retokenizing most rows.
    """
    retokenized = lower_tokens(replace(clean_text, lit("_")))
    return (
        retokenized
        if tokens is None
        else when(clean_text.contains("_"), retokenized).otherwise(tokens)
    )


def format_text(clean_text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Remove stop words from the :func:`plain_tokens` of cleaned text and join the rest with spaces."""
    return array_join(remove_stopwords(plain_tokens(clean_text), stop_words), " ")


def terms(clean_text: Column, tokens: Column | None = None) -> Column:
    """Extract classifier features: lowercase sequences of two or more word characters.

    Pass precomputed :func:`lower_tokens` as ``tokens`` to avoid retokenizing most rows.
    """
    retokenized = _extract_matches(lowercase(clean_text), f"[{WORD}]{{2,}}")
    if tokens is None:
        return retokenized
    # Dotted capital I is the only word character whose lowercase form includes a non-word character (a combining mark).
    return when(clean_text.contains("İ"), retokenized).otherwise(
        F.filter(tokens, lambda token: length(token) > 1)
    )


def tally(values: Column) -> Column:
    """Count each distinct string in an array, returning ``(value, n)`` structs sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        def mark_run_end(value: Column, index: Column) -> Column:
            return when(value == get(sorted_values, index + 1), -1).otherwise(index)

        def build_value_counts(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, run_index: struct(
                    get(sorted_values, end).alias("value"),
                    (end - coalesce(get(run_ends, run_index - 1), lit(-1))).alias("n"),
                ),
            )

        return let(
            array_remove(transform(sorted_values, mark_run_end), -1), build_value_counts
        )

    return let(sort_array(values), run_length_encode)


def mentions(text: Column) -> Column:
    """Extract distinct lowercase mentions from raw text, without the leading ``@``."""
    return array_distinct(transform(_extract_matches(text, r"@(\w+)", 1), lowercase))


def hashtags(text: Column) -> Column:
    """Extract distinct lowercase hashtags from raw text, without the leading ``#``."""
    return array_distinct(
        transform(_extract_matches(text, f"#([{WORD}]+)", 1), lowercase)
    )
