"""Tests for lemmatization, word counts and ranking."""

import random

from pyspark.sql.functions import col, desc

from tests.support import assert_same_rows, create_df, to_tuples
from textmood.operators.language import explode_trigrams
from textmood.operators.lemmas import Lemmatizer
from textmood.operators.ranking import with_row_number
from textmood.operators.records import with_words
from textmood.operators.words import top_words, word_counts
from textmood.session import session_settings


def lemmatizer(spark, nouns, exceptions):
    lemmas_df = create_df(spark, [(noun,) for noun in nouns], "noun_lemmas")
    return Lemmatizer(lemmas_df, create_df(spark, exceptions, "lemma_exceptions"))


def test_top_words_counts_lemmas_and_excludes_stop_words(spark):
    noun_lemmatizer = lemmatizer(
        spark, ["cat", "box", "city", "mouse"], [("mice", "mouse")]
    )
    texts = [
        ("The Cats are not in boxes",),
        ("cat _ mice running cities cats",),
        ("but no",),
    ]
    counts_df = noun_lemmatizer.merge_counts(
        word_counts(create_df(spark, texts, "clean_text string"))
    )
    assert_same_rows(
        top_words(counts_df, k=3), [(1, "cat", 3), (2, "box", 1), (3, "city", 1)]
    )


def test_selects_shortest_known_lemma_and_exceptions_override_suffix_rules(spark):
    exceptions = [
        ("axes", "axis"),
        ("axes", "axle"),
        ("axes", "axle"),
        ("news", "missing"),
    ]
    noun_lemmatizer = lemmatizer(
        spark,
        ["glass", "glasses", "ax", "axis", "axle", "new", "die", "dy", "wolf"],
        exceptions,
    )
    text_df = create_df(
        spark, [("glasses axes news dies wolves unknowns",)], "clean_text string"
    )
    lemmas = [
        lemma
        for _, _, lemma in sorted(
            to_tuples(noun_lemmatizer.lemmatize(with_words(text_df), []))
        )
    ]
    assert lemmas == ["glass", "axis", "news", "dy", "wolf", "unknowns"]


def test_is_first_flags_each_lemma_once_per_row_across_inflections(spark):
    exceptions = [("kine", "cow"), ("kyne", "cow"), ("specs", "glasses")]
    noun_lemmatizer = lemmatizer(spark, ["cow", "glass", "glasses"], exceptions)
    lemma_by_word = dict.fromkeys(["cow", "cows", "kine", "kyne"], "cow") | {
        "glasses": "glass",
        "specs": "glasses",
        "x": "x",
    }
    rng = random.Random(11)
    rows = [
        (i, rng.choices(list(lemma_by_word), k=rng.randint(0, 5))) for i in range(300)
    ]
    result_df = noun_lemmatizer.occurrences(
        create_df(spark, rows, "id int, words array<string>"), ["id"]
    )
    expected = [(i, lemma_by_word[word]) for i, words in rows for word in words]
    assert_same_rows(result_df.drop("is_first"), expected)
    assert_same_rows(result_df.filter("is_first").drop("is_first"), list(set(expected)))


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).select("id", (col("id") % 3).alias("group"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        global_df = with_row_number(df, [desc("id")], "number")
        per_group_df = with_row_number(df, ["id"], "number", by=["group"])
    assert_same_rows(global_df, [(i, i % 3, 4999 - i) for i in range(5000)])
    assert_same_rows(per_group_df, [(i, i % 3, i // 3) for i in range(5000)])


def test_extracts_all_trigrams_for_any_token_length(spark):
    rng = random.Random(5)
    sizes = [1, 2, 130, *range(253, 261), *range(509, 516), 3000]
    tokens = {size: "".join(rng.choices("abé𝒜", k=size)) for size in sizes}
    result_df = explode_trigrams(
        create_df(spark, list(tokens.items()), "size int, token string"), ["size"]
    )
    assert_same_rows(
        result_df,
        [
            (size, f" {token} "[i : i + 3])
            for size, token in tokens.items()
            for i in range(size)
        ],
    )
