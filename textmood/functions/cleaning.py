"""Text cleaning rules that remove social media noise, and the two rule sequences that apply them.

Cleaning is the most expensive step in most jobs, so rules use literal replacement where possible,
skip the regex when a required substring is absent, and put the cheapest regex condition first.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, replace, trim, when

from textmood.functions.binding import let
from textmood.functions.characters import (
    SIMPLE_SPACING_PATTERN,
    SPACE,
    SPACE_CHARACTERS,
    WORD,
)

Rule = Callable[[Column], Column]

# Matches anything except word characters and whitespace. Java compiles explicitly listed characters
# into a bitmap, which rejects most characters before any Unicode category lookup.
SYMBOL = f"[[^{ascii_letters} ]&&[^{WORD}{SPACE}]]"
DIGIT_OR_SYMBOL = f"[[^{ascii_letters} ]&&[0-9[^{WORD}{SPACE}]]]"


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of the substrings, without using a regex."""
    return reduce(or_, [text.contains(substring) for substring in substrings])


def _replace(text: Column, search: str, replacement: str = "") -> Column:
    return replace(text, lit(search), lit(replacement))


def _replace_if_contains(
    text: Column, substrings: Sequence[str], pattern: str, replacement: str = ""
) -> Column:
    """Run a regex replacement only if the text contains one of the substrings required for a match."""

    def replace_matches(col: Column) -> Column:
        replaced = regexp_replace(col, pattern, replacement)
        return when(contains_any(col, substrings), replaced).otherwise(col)

    return let(text, replace_matches)


def strip_mentions(text: Column) -> Column:
    """Remove ``@`` and the ASCII handle that follows it, even inside an email address."""
    return _replace_if_contains(text, ["@"], r"@\w+")


def strip_digits(text: Column) -> Column:
    """Remove ASCII digits."""
    return regexp_replace(text, f"[{digits}]", "")


def strip_quotes(text: Column) -> Column:
    """Remove straight double quotes and apostrophes."""
    return _replace(_replace(text, '"'), "'")


def split_joined_words(text: Column) -> Column:
    """Add spaces around a slash or underscore between ASCII letters."""
    return _replace_if_contains(
        text, ["/", "_"], r"[/_](?<=\p{Alpha}.)(?=\p{Alpha})", " $0 "
    )


def squeeze_repeats(text: Column, keep: int = 2) -> Column:
    """Truncate each run of a repeated character to at most ``keep`` characters."""
    return regexp_replace(text, rf"(?s)(.)(?:\1){{{keep},}}+", "$1" * keep)


def strip_hash_marks(text: Column) -> Column:
    """Remove ``#``, keeping the hashtag text."""
    return _replace(text, "#")


def strip_retweet_marks(text: Column) -> Column:
    """Remove ``RT`` and the whitespace that follows it, even at the end of a longer word."""
    return _replace_if_contains(text, ["RT"], f"RT[{SPACE}]+")


def strip_separate_retweet_marks(text: Column) -> Column:
    """Remove a standalone ``RT`` and the whitespace that follows it."""
    # The lookbehind spans two UTF-16 code units so that it also matches letters above U+FFFF.
    return _replace_if_contains(text, ["RT"], f"(?<![{WORD}]{{1,2}})RT[{SPACE}]+")


def strip_urls(text: Column) -> Column:
    """Remove HTTP and HTTPS URLs up to the next whitespace."""
    return _replace_if_contains(text, ["://"], f"https?://[^{SPACE}]+")


def flatten_newlines(text: Column) -> Column:
    """Replace line feeds with spaces."""
    return _replace(text, "\n", " ")


def strip_symbols(text: Column) -> Column:
    """Remove everything except letters, numbers, underscores and whitespace."""
    return regexp_replace(text, SYMBOL, "")


def blank_symbols(text: Column) -> Column:
    """Replace symbols with spaces so that adjacent words are not merged."""
    return regexp_replace(text, SYMBOL, " ")


def normalize_whitespace(text: Column) -> Column:
    """Collapse two or more whitespace characters into one space, remove isolated tabs and trim."""

    def normalize(col: Column) -> Column:
        collapsed = regexp_replace(col, f"[{SPACE}][{SPACE}]+", " ")
        trimmed = btrim(_replace(collapsed, "\t"), lit(SPACE_CHARACTERS))
        is_single_spaced = ~col.contains("  ") & col.rlike(SIMPLE_SPACING_PATTERN)
        return when(is_single_spaced, trim(col)).otherwise(trimmed)

    return let(text, normalize)


def single_space(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim."""
    return trim(regexp_replace(text, f"[{SPACE}]+", " "))


CLASSIC_RULES: tuple[Rule, ...] = (
    strip_mentions,
    strip_digits,
    strip_quotes,
    split_joined_words,
    strip_hash_marks,
    strip_retweet_marks,
    strip_urls,
    flatten_newlines,
    strip_symbols,
    normalize_whitespace,
)

TIDY_RULES: tuple[Rule, ...] = (
    strip_urls,
    strip_mentions,
    strip_digits,
    strip_quotes,
    split_joined_words,
    squeeze_repeats,
    strip_hash_marks,
    strip_separate_retweet_marks,
    blank_symbols,
    single_space,
)


def apply_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Apply cleaning rules in sequence. The result depends on their order."""
    for rule in rules:
        text = rule(text)
    return text


def _words(text: Column) -> Column:
    """Produce the same words as the classic rules, using a single regex pass for most texts.

    Only the rules for joined words, retweet markers and URLs depend on earlier removals. When none
    of them can match, digits, quotes and hash marks are removed in the same pass as the symbols.
    """
    order_sensitive_rules = CLASSIC_RULES[1 : CLASSIC_RULES.index(flatten_newlines)]

    def apply_order_sensitive_rules(col: Column) -> Column:
        may_match = contains_any(col, ["/", "_"]) | (
            col.contains("R") & col.contains("T")
        )
        return when(may_match, apply_rules(col, order_sensitive_rules)).otherwise(col)

    def normalize_if_has_tabs(col: Column) -> Column:
        return when(col.contains("\t"), normalize_whitespace(col)).otherwise(col)

    stripped = regexp_replace(
        let(strip_mentions(text), apply_order_sensitive_rules), DIGIT_OR_SYMBOL, ""
    )
    return let(stripped, normalize_if_has_tabs)


PROFILES: dict[str, tuple[Rule, ...]] = {
    "classic": (_words, flatten_newlines, normalize_whitespace),
    "words": (_words,),
    "tidy": TIDY_RULES,
}


def clean_text(text: Column, profile: str = "classic") -> Column:
    """Clean text using the given profile, preserving case and nulls.

    ``classic``
        Equivalent to ``CLASSIC_RULES``. Known quirks are preserved to keep metrics comparable: URL
        paths remain as words, ``START now`` becomes ``STAnow``, and ``good,really``
        becomes one word.
    ``words``
        Produces the same words as ``classic`` but skips the final whitespace normalization.
        Cheaper for jobs that only tokenize the text.
    ``tidy``
        Applies ``TIDY_RULES``, which fix those quirks and shorten elongated words such as ``soooo``.
    """
    if profile not in PROFILES:
        raise ValueError(
            f"unknown cleaning profile {profile!r}; choose from {sorted(PROFILES)}"
        )
    return apply_rules(text, PROFILES[profile])
