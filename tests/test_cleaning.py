"""Tests for the cleaning rules and profiles. All handles, addresses and noisy texts are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, regexp_replace

from tests.odd_tables import NOISE_TOKENS, SPACES, WORDS
from tests.support import evaluate
from textmood.functions import cleaning
from textmood.functions.characters import SPACE, SPACE_CHARACTERS
from textmood.functions.cleaning import CLASSIC_RULES, apply_rules, clean_text

CLASSIC = {
    "RT @fan_1: Great #movie!!": "Great movie",
    'It\'s "fine" 24x7': "Its fine x",
    "good/bad snake_case": "good bad snake _ case",
    "a/b/c/d": "a b c d",
    "see https://example.com now": "see now",
    "see https://example.com/good/news": "see good news",
    "START now": "STAnow",
    "R2T x": "x",
    "R.T x": "RT x",
    "one\ttwo,three": "onetwothree",
    " one \t two\nthree\r": "one two three",
    "soooo goood": "soooo goood",
    "café über niño 😀": "café über niño",
    "x²\xa0y": "x²\xa0y",
    "user@example.com": "usercom",
    "123 !!!": "",
    None: None,
}

TIDY = {
    "START now": "START now",
    "RT RT x": "x",
    "𝒜RT x": "𝒜RT x",
    "😀RT x": "x",
    "soooo good,really": "soo good really",
    "𝒜𝒜𝒜𝒜": "𝒜𝒜",
    "see https://example.com/good/news": "see",
    "one\ttwo\xa0three": "one two three",
    "": "",
}

SINGLE_RULES = [
    (cleaning.strip_mentions, "hi @fan_1é @ x", "hi é @ x"),
    (cleaning.strip_digits, "a1٣²", "a٣²"),
    (cleaning.strip_quotes, '"it\'s" ’', "its ’"),
    (cleaning.split_joined_words, "a/b_c é/d 1/2", "a / b _ c é/d 1/2"),
    (cleaning.squeeze_repeats, "aabbb\n\n\n", "aabb\n\n"),
    (cleaning.strip_hash_marks, "#a#", "a"),
    (cleaning.strip_retweet_marks, "RT\xa0 x rt y RT", "x rt y RT"),
    (cleaning.strip_urls, "http://a\xa0b https:// HTTP://c", "\xa0b https:// HTTP://c"),
    (cleaning.flatten_newlines, "a\r\nb", "a\r b"),
    (cleaning.strip_symbols, "a-b_é\u0301!", "ab_é"),
    (cleaning.normalize_whitespace, "\x1f a\tb \u3000c\x85", "ab c"),
]


@pytest.mark.parametrize(("profile", "cases"), [("classic", CLASSIC), ("tidy", TIDY)])
def test_profiles(spark, profile, cases):
    assert evaluate(spark, lambda text: clean_text(text, profile), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(("rule", "text", "expected"), SINGLE_RULES)
def test_single_rules(spark, rule, text, expected):
    assert evaluate(spark, rule, [text, None]) == [expected, None]


def assert_fast_paths_match_rules(spark, texts):
    def apply_cleaning_variants(text):
        return array(
            apply_rules(text, CLASSIC_RULES),
            clean_text(text),
            clean_text(text, "words"),
        )

    for expected, classic, words in evaluate(spark, apply_cleaning_variants, texts):
        assert classic == expected
        assert words.split() == expected.split()


def test_fast_paths_match_rules_on_dense_noise(spark):
    rng = random.Random(1)
    fragments = NOISE_TOKENS + SPACES[20:] + WORDS[:5] + list("RT1#'/_:")
    assert_fast_paths_match_rules(
        spark,
        ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(20_000)],
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(max_size=30), min_size=30, max_size=60))
def test_fast_paths_match_rules_on_arbitrary_text(shared_spark, texts):
    assert_fast_paths_match_rules(shared_spark, texts)


def test_whitespace_regex_class_matches_character_list(spark):
    all_chars = "".join(map(chr, range(0xD800)))
    assert evaluate(
        spark, lambda text: regexp_replace(text, f"[^{SPACE}]", ""), [all_chars]
    ) == [SPACE_CHARACTERS]


def test_very_long_runs_do_not_overflow_the_stack(spark):
    text = "a" * 300_000 + " " * 300_000 + "!" * 300_000 + "b"
    assert evaluate(spark, clean_text, [text]) == ["a" * 300_000 + " b"]
    assert evaluate(spark, lambda value: clean_text(value, "tidy"), [text]) == ["aa b"]


def test_unknown_profile_raises(spark):
    with pytest.raises(ValueError, match="unknown cleaning profile"):
        clean_text(col("text"), "spotless")
