"""Tests for lexicon scoring and the underlying dictionary lookup."""

import random

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.odd_tables import LEXICON, WORDS
from tests.support import SMALL_LEXICON, assert_same_rows, create_df, to_tuples
from textmood.operators import dictionary
from textmood.operators.dictionary import TokenDictionary
from textmood.operators.scoring import Lexicon
from textmood.operators.shares import (
    class_distribution,
    corpus_size,
    count_by_sentiment,
    sentiment_shares,
)

SCORES = [
    ("Good film", 0.5, 0.5, "Positive"),
    ("very bad", -1.0, 1.0, "Negative"),
    ("not a good film", -0.25, 0.5, "Negative"),
    ("not very good", -0.125, 0.25, "Negative"),
    ("not that good", 0.5, 0.5, "Positive"),
    ("isnt good", 0.5, 0.5, "Positive"),
    ("good and bad", 0.0, 0.625, "Neutral"),
    ("", 0.0, 0.0, "Neutral"),
]


@pytest.fixture(params=["inline", "joined"])
def either_lookup(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(dictionary, "INLINE_LIMIT_ROWS", 1)


def scored(spark, texts, **options):
    lexicon = Lexicon(create_df(spark, SMALL_LEXICON, "sentiment_lexicon"))
    return lexicon.score(
        create_df(spark, [(text,) for text in texts], "clean_text string"), **options
    )


def test_modifiers_and_negation(spark, either_lookup):
    expected = [*SCORES, SCORES[0], (None, None, None, None)]
    assert_same_rows(scored(spark, [text for text, *_ in expected]), expected)


def test_custom_negations_override_defaults(spark):
    scored_df = scored(
        spark, ["isnt good", "n x good", "not good"], negations=["isnt", "n"]
    )
    assert [row["polarity"] for row in scored_df.orderBy("clean_text").collect()] == [
        -0.25,
        -0.25,
        0.5,
    ]


def test_sentiment_shares_and_class_distribution(spark):
    scored_df = scored(spark, [text for text, *_ in SCORES])
    counts_df = count_by_sentiment(scored_df)
    assert to_tuples(corpus_size(scored_df)) == [(8, 6)]
    assert to_tuples(sentiment_shares(counts_df)) == [(8, 37.5, 37.5)]
    expected = [
        ("Negative", 3, 37.5, 1),
        ("Positive", 3, 37.5, 2),
        ("Neutral", 2, 25.0, 3),
    ]
    assert_same_rows(class_distribution(counts_df), expected)


def test_phrases_match_brute_force_reference(spark, either_lookup):
    rng = random.Random(2)
    texts = [
        (i, " ".join(rng.choices(WORDS[:27], k=rng.randint(0, 10))))
        for i in range(4000)
    ]
    lexicon = Lexicon(create_df(spark, LEXICON, "sentiment_lexicon"))
    result_df = lexicon.explain(
        create_df(spark, texts, "id int, clean_text string"), ["id"]
    )
    assert_same_rows(
        result_df,
        [
            (i, *phrase)
            for i, text in texts
            for phrase in brute_force.extract_sentiment_phrases(text, LEXICON)
        ],
    )


def test_very_long_texts_are_scored_without_truncation(spark):
    """Any step with quadratic complexity in the number of tokens would not finish."""
    texts = [
        "good bad " * 150_000 + "good",
        "very " * 300_000 + "bad",
        "not " + "a " * 300_000 + "good",
    ]
    polarities = sorted(
        row["polarity"] for row in scored(spark, texts).select("polarity").collect()
    )
    assert polarities == pytest.approx([-1.0, -0.25, 0.5 / 300_001])


def test_lookup_preserves_order_duplicates_and_nulls(spark, either_lookup):
    lookup_df = create_df(
        spark, [("a", 1), ('"\\é😀', 2), ("", 3)], "word string, number int"
    )
    keys = [["b", "a", None, '"\\é😀', "a", ""], [], None]
    keys_df = create_df(spark, list(enumerate(keys)), "id int, keys array<string>")
    result_df = TokenDictionary(lookup_df, col("word"), col("number")).look_up(
        keys_df, col("keys"), "found"
    )
    assert_same_rows(
        result_df.select("id", "found"),
        [(0, [None, 1, None, 2, 1, 3]), (1, []), (2, None)],
    )


def test_duplicate_lexicon_word_raises(spark, either_lookup):
    lexicon = Lexicon(
        create_df(spark, SMALL_LEXICON + SMALL_LEXICON[:1], "sentiment_lexicon")
    )
    with pytest.raises(ValueError, match="'good' more than once"):
        lexicon.score(create_df(spark, [("good",)], "clean_text string"))
