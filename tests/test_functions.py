"""Tests for the tokenization, numeric and date/time column expressions."""

from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, struct

from tests.support import evaluate
from textmood.functions import numbers, tokens, utc
from textmood.functions.binding import let
from textmood.functions.cleaning import clean_text
from textmood.functions.sentiment import sentiment_label
from textmood.functions.stop_words import STOP_WORDS


def test_tokenize_splits_like_python(spark):
    texts = ["", " ", "a", " a  b ", "a\xa0b\x1fc d", "é b\u200bc", "é, b\tc", "a\n"]
    assert evaluate(spark, tokens.tokenize, [*texts, None]) == [
        *map(str.split, texts),
        None,
    ]


def test_lowercase_uses_full_unicode_mapping(spark):
    texts = ["İ", "ΟΔΟΣ ΟΔΟΣ", "ẞÉ", "Ⅳ"]
    assert evaluate(spark, tokens.lowercase, texts) == [text.lower() for text in texts]


def test_format_text_preserves_order_and_duplicates(spark):
    texts = ["The Cats are not in boxes", "cat _ mi_ce cat dont", "but no"]
    assert evaluate(spark, tokens.format_text, texts) == [
        "cats boxes",
        "cat mice cat dont",
        "",
    ]
    assert evaluate(
        spark, lambda text: tokens.format_text(text, ["cats"]), ["The Cats"]
    ) == ["the"]


def test_stop_list_has_143_distinct_words():
    assert len(set(STOP_WORDS)) == len(STOP_WORDS) == 143


def test_strip_punctuation_is_limited_to_ascii(spark):
    assert evaluate(spark, tokens.strip_punctuation, ["a_b, c! ¿d’"]) == ["ab c ¿d’"]


def test_terms_are_runs_of_two_or_more_word_characters(spark):
    assert evaluate(spark, tokens.terms, ["A b2 __ é Éé İst", ""]) == [
        ["b2", "__", "éé", "st"],
        [],
    ]


@pytest.mark.parametrize("split", [tokens.terms, tokens.plain_tokens])
def test_precomputed_tokens_give_same_result_for_any_character(spark, split):
    def split_with_and_without_reuse(text):
        return let(
            clean_text(text),
            lambda cleaned: array(
                split(cleaned), split(cleaned, tokens.lower_tokens(cleaned))
            ),
        )

    characters = [chr(code) for code in range(0x1F000) if not 0xD800 <= code < 0xE000]
    for recomputed, reused in evaluate(
        spark,
        split_with_and_without_reuse,
        [f"{character} ΑΣ{character}b" for character in characters],
    ):
        assert recomputed == reused


def test_tally_counts_each_value(spark):
    actual = evaluate(spark, tokens.tally, [["b", "a", "b"], []], "array<string>")
    assert actual == [[{"value": "a", "n": 1}, {"value": "b", "n": 2}], []]


def test_percentage_rounds_half_to_even(spark):
    pairs = [
        [part, total]
        for total in (1, 3, 16, 2000, 20_000)
        for part in range(min(total, 400) + 1)
    ]
    for decimals in (1, 2):
        actual = evaluate(
            spark,
            lambda pair: numbers.percentage(pair[0], pair[1], decimals),
            pairs,
            "array<int>",
        )
        assert actual == [
            float(round(Fraction(100 * part, total), decimals)) for part, total in pairs
        ]
    assert evaluate(
        spark, lambda zero: numbers.percentage(zero, zero), [0], "bigint"
    ) == [None]


def test_bins_include_lower_bound_and_range_maximum(spark):
    values = [-1.0, -1e-9, 0.0, 0.1 + 0.2, 0.29999999, 0.299999, 1.0]
    actual = evaluate(
        spark, lambda value: numbers.equal_width_bin(value, -1, 1, 20), values, "double"
    )
    assert actual == [1, 11, 11, 14, 14, 13, 20]


def test_text_draw_is_prefix_of_seeded_hash(spark):
    assert evaluate(spark, numbers.text_draw, ["7"]) == [2425851240]


def test_fingerprint_distinguishes_similar_rows(spark):
    rows = [
        ["a", "b"],
        ["ab"],
        ["a,b"],
        ["a", None],
        ["a", ""],
        ["a"],
        [None, "a"],
        ["a", "null"],
        [],
        None,
    ]
    assert len(set(evaluate(spark, numbers.fingerprint, rows, "array<string>"))) == len(
        rows
    )


def test_sentiment_label_matches_polarity_sign(spark):
    values = [1e-6, 1e-9, -0.1, None]
    actual = evaluate(
        spark,
        lambda value: sentiment_label(numbers.snap_to_zero(value)),
        values,
        "double",
    )
    assert actual == ["Positive", "Neutral", "Negative", None]


def test_utc_fields_ignore_session_time_zone(spark):
    def utc_fields(timestamp):
        return struct(
            utc.utc_hour(timestamp), utc.utc_day(timestamp), utc.utc_week(timestamp)
        )

    (actual,) = evaluate(
        spark,
        utc_fields,
        [datetime(1969, 12, 28, 23, 59, 59, 999_999, tzinfo=UTC)],
        "timestamp",
    )
    assert list(actual.values()) == [
        datetime(1969, 12, 28, 23, tzinfo=UTC),
        date(1969, 12, 28),
        date(1969, 12, 22),
    ]
