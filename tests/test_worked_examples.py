"""Tests of jobs on small inputs with hand-computed expected results. All texts and ratings are synthetic."""

import hashlib
from collections import Counter
from datetime import date, timedelta
from math import log, sqrt

import pytest

from tests.support import (
    BASE_TIMESTAMP,
    SMALL_LEXICON,
    assert_same_rows,
    make_post,
    spelled,
    write_tables,
)
from textmood.cli import discover_jobs


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, sentiment_lexicon=SMALL_LEXICON, **tables)
    )


def make_posts(texts):
    return [make_post(i, text) for i, text in enumerate(texts)]


def make_posts_by_day(texts_by_day):
    """Build late-evening posts for the given days of March 2025. A numeric suffix prevents deduplication."""
    dated_texts = [(day, text) for day, texts in texts_by_day.items() for text in texts]
    return [
        make_post(
            i,
            f"{text} {i}",
            posted_at=day and BASE_TIMESTAMP + timedelta(days=day - 3, hours=23),
        )
        for i, (day, text) in enumerate(dated_texts)
    ]


def split_hash(text):
    return int(hashlib.md5(f"26105111:{text}".encode()).hexdigest()[:8], 16)


def training_texts(text, count, fold=None):
    """Return variants of a text that are identical after cleaning and all fall in the training split."""
    variants = (f"{text} {i}" for i in range(100 * count))
    return [
        variant
        for variant in variants
        if split_hash(variant) >= 0.05 * 2**32
        and fold in (None, split_hash(variant) % 5)
    ][:count]


def test_trailing_mean_spans_seven_calendar_days(run):
    posts = make_posts_by_day(
        {3: ["good", "good", "plain"], 9: ["bad"], 10: ["good"], None: ["bad"]}
    )
    expected = [
        ("shop", date(2025, 3, 3), 2, 1, 0, 1 / 3, 1 / 3),
        ("shop", date(2025, 3, 9), 0, 0, 1, -0.5, 0.125),
        ("shop", date(2025, 3, 10), 1, 0, 0, 0.5, 0.0),
    ]
    assert_same_rows(run("daily_sentiment_trend", posts=posts), expected)


def test_spike_threshold_is_inclusive_and_requires_prior_week_baseline(run):
    posts = make_posts_by_day(
        {3: ["good", "bad"], 10: ["bad"] * 9, 11: ["good"], 19: ["bad"]}
    )
    expected = [
        ("shop", date(2025, 3, 10), 9, 9, 2, 1, 3.0, True),
        ("shop", date(2025, 3, 11), 1, 0, 9, 9, -sqrt(10), False),
    ]
    assert_same_rows(run("negative_spikes", posts=posts), expected)


def test_rising_words_break_ties_and_skip_week_after_gap(run):
    second_week = ["bad tea tea cup", "bad tea bag", "bad tea", "good milk"]
    posts = make_posts_by_day(
        {9: ["bad tea", "bad", "bad"], 10: second_week, 24: ["bad spoon"]}
    )
    expected = [(1, "tea", 3, 1, 2.0), (2, "bag", 1, 0, 2.0), (3, "cup", 1, 0, 2.0)]
    assert_same_rows(
        run("rising_complaint_words", posts=posts),
        [(date(2025, 3, 10), *row) for row in expected],
    )


def test_keywords_exceed_their_expected_count(run):
    posts = [
        make_post(1, "tea tea milk", "cafe"),
        make_post(2, "nail bolt milk", "shop"),
    ]
    expected = [
        ("cafe", 1, "tea", 2, 2 * log(2)),
        ("shop", 1, "bolt", 1, log(2)),
        ("shop", 2, "nail", 1, log(2)),
    ]
    assert_same_rows(run("dataset_keywords", posts=posts), expected)


def test_record_is_counted_once_per_tag(run):
    posts = make_posts(
        ["good #Thé #thé @Ann_1", "bad #THÉ", "write to jo@ann_1.example"]
    )
    expected = [("hashtag", "thé", 1, 0, 1, 0.0), ("mention", "ann_1", 1, 1, 0, 0.25)]
    assert_same_rows(run("tag_sentiment", posts=posts), expected)


def test_collocation_count_is_subtracted_from_unigram_counts(run):
    posts = make_posts(
        [f"good and green tea {i}" for i in range(10)] + ["good the tea"]
    )
    # The contingency table is [[10, 0], [1, 21]], with row totals 10 and 22 and column totals 11 and 21.
    llr = 2 * (
        10 * log(10 * 32 / (10 * 11))
        + log(32 / (22 * 11))
        + 21 * log(21 * 32 / (22 * 21))
    )
    assert_same_rows(
        run("class_collocations", posts=posts), [("Positive", "green tea", 10, llr)]
    )
    expected_cloud = [
        ("good", False, 11, 1.0),
        ("green tea", True, 10, 10 / 11),
        ("tea", False, 1, 1 / 11),
    ]
    assert_same_rows(
        run("cloud_with_phrases", posts=posts),
        [("Positive", *row) for row in expected_cloud],
    )


def test_cross_validation_holds_out_each_fold_and_breaks_ties_by_largest_alpha(run):
    # All Negative records are in fold 0, so the model evaluated on that fold has no Negative training examples.
    positive_texts = training_texts("good", 200)
    posts = make_posts(positive_texts + training_texts("bad", 5, fold=0))
    positives_by_fold = Counter(split_hash(text) % 5 for text in positive_texts)
    folds = [
        (fold, num_correct + 5 * (fold == 0), num_correct)
        for fold, num_correct in positives_by_fold.items()
    ]
    expected = [
        (alpha, *row, row[2] / row[1], alpha == 10)
        for alpha in (0.01, 0.1, 1.0, 10.0)
        for row in folds
    ]
    assert_same_rows(run("cross_validate_smoothing", posts=posts), expected)


def test_informative_terms_are_ranked_by_likelihood_ratio(run):
    posts = make_posts(training_texts("good tea", 198) + training_texts("bad", 8))
    pos_llr = log((199 / 200) / (1 / 10))
    neg_llr = log((9 / 10) / (1 / 200))
    expected = [
        *[
            (1, 1, "good", 198, pos_llr, True),
            (1, 2, "tea", 198, pos_llr, False),
            (1, 3, "bad", 0, -neg_llr, True),
        ],
        *[
            (0, 1, "bad", 8, neg_llr, True),
            (0, 2, "good", 0, -pos_llr, True),
            (0, 3, "tea", 0, -pos_llr, False),
        ],
    ]
    assert_same_rows(run("informative_terms", posts=posts), expected)


def test_counts_only_latest_valid_vote_per_rater(run):
    next_hour = BASE_TIMESTAMP + timedelta(hours=1)
    ratings = [
        *[
            (1, 7, 1, " POSITIVE ", next_hour),
            (2, 7, 1, "negative", BASE_TIMESTAMP),
            (3, 7, 1, "unsure", next_hour),
        ],
        *[
            (4, 7, 2, "neutral", BASE_TIMESTAMP),
            (5, 7, 2, "positive", BASE_TIMESTAMP),
            (6, 7, 3, "neutral", BASE_TIMESTAMP),
        ],
        *[
            (7, 8, 1, "positive", BASE_TIMESTAMP),
            (8, 8, 2, "negative", BASE_TIMESTAMP),
            (9, 9, 1, None, BASE_TIMESTAMP),
        ],
    ]
    assert_same_rows(
        run("resolve_hand_labels", post_labels=ratings),
        [(7, "Positive", 3, 2), (8, None, 2, 1)],
    )


def test_language_detection_breaks_ties_by_code_and_ignores_unknown_trigrams(run):
    samples = [(1, "qab", "aa"), (2, "qaa", "bb")]
    result_df = run(
        "detect_language",
        posts=make_posts(["AA zz", "aa bb", "aa aa bb", "zz"]),
        language_samples=samples,
    )
    assert_same_rows(
        result_df, [(0, "qab", 2), (1, "qaa", 4), (2, "qab", 6), (3, "und", 0)]
    )


def test_translation_uses_first_valid_sense_and_is_not_recursive(run):
    glossary = [
        (1, "en", "ab", None),
        (2, "en", "ab", "Very cd"),
        (3, "en", "ab", "late"),
    ]
    glossary += [(4, "en", "cd", "x"), (5, "qaa", "ef", "y")]
    result_df = run(
        "translate_records", posts=make_posts(["AB  cd, Ef", "!"]), glossary=glossary
    )
    assert_same_rows(result_df, [(0, "Very cd x Ef", 3, 2), (1, "", 0, 0)])


def test_translation_reclassifies_neutral_records(run):
    tables = {
        "language_samples": [(1, "qaa", "zuzu"), (2, "en", "bad")],
        "glossary": [(1, "qaa", "zuzu", "Good")],
    }
    result_df = run(
        "multilingual_sentiment",
        posts=make_posts(["zuzu", "zuz", "bad", spelled(9)]),
        **tables,
    )
    counts = {
        "qaa": [(0, 1), (2, 1), (0, 0)],
        "en": [(0, 0), (0, 0), (1, 1)],
        "und": [(0, 0), (1, 1), (0, 0)],
    }
    classes = ("Positive", "Neutral", "Negative")
    assert_same_rows(
        result_df,
        [
            (lang, label, *pair)
            for lang, lang_counts in counts.items()
            for label, pair in zip(classes, lang_counts)
        ],
    )
