"""Tests for text statistics, the decision list and the rule ensemble."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    check_passthrough_and_select,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, to_tuples
from textmood.llm.quality_classifier import RuleEnsemble, lasso_logistic
from textmood.llm.quality_rules import REPORTED_COUNTS, DecisionList
from textmood.llm.text_statistics import (
    FEATURES,
    ThresholdCondition,
    Rule,
    collect_labelled_features,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def labelled_corpus(spark):
    """Return rows and labels, with every fourth text corrupted in one of two ways that pass the base rules."""
    rng = random.Random(7)
    corruptions = {0: str.upper, 4: lambda text: text.replace(" ", " | ")}
    rows = [
        (i, corruptions.get(i % 8, str)(random_text(rng, rng.randint(15, 80))))
        for i in range(400)
    ]
    return rows, create_df(
        spark, [(i, int(i % 4 > 0)) for i in range(200)], LABEL_SCHEMA
    )


def synthetic_examples(count, seed):
    """Return random features, their true labels and the same labels with 3% flipped.

    An example is bad if two features are both high or a third is low.
    """
    rng = np.random.default_rng(seed)
    features = rng.random((count, len(FEATURES)))
    is_bad = (features[:, 1] > 0.6) & (features[:, 2] > 0.5) | (features[:, 3] < 0.1)
    return features, is_bad, is_bad ^ (rng.random(count) < 0.03)


def test_statistics_and_base_rules_match_brute_force(spark):
    rng = random.Random(8)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\n", "é", "😀", "#|", "\r", " ", "\x0b"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(60)))) for i in range(500)
    ] + edge_case_rows()
    rows += [
        (-10 - extra, f"p q r s t {random_text(rng, 39 + extra)} p q r s t")
        for extra in (0, 1)
    ]
    result_df = DecisionList().judge(
        with_conflicting_columns(spark, rows, "kept", "n_words")
    )
    expected = [
        (doc_id, *base_statistics(text), not base_statistics(text)[-1])
        for doc_id, text in rows
    ]
    assert_same_rows(
        check_passthrough_and_select(
            result_df, "doc_id", *REPORTED_COUNTS, "base_failed", "kept"
        ),
        expected,
    )


def test_learned_rules_generalize_to_unlabelled_documents(spark):
    rows, labels_df = labelled_corpus(spark)
    docs_df = with_conflicting_columns(spark, rows, "quality")
    actual = check_passthrough_and_select(
        DecisionList.fit(docs_df, labels_df).keep(docs_df), "doc_id", "text"
    )
    assert_same_rows(actual, [row for row in rows if row[0] % 4])


def test_first_matching_rule_sets_rejection_reason(spark):
    rules = DecisionList(
        tuple(
            Rule((ThresholdCondition("n_words", True, threshold),))
            for threshold in (12, 10)
        )
    )
    rows = [
        (n_words, random_text(random.Random(9), n_words)) for n_words in (9, 10, 11, 13)
    ]
    reasons_df = rules.judge(create_documents_df(spark, rows)).select(
        "doc_id", "rejected_by"
    )
    assert_same_rows(
        reasons_df,
        [(9, "too short"), (10, None), (11, "n_words > 10"), (13, "n_words > 12")],
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    features, _, noisy_labels = synthetic_examples(4000, seed=1)
    rules = DecisionList.from_examples(
        features, noisy_labels, min_precision=0.8, min_covered=3
    ).rules
    test_features, is_bad, _ = synthetic_examples(4000, seed=2)
    assert (
        np.mean(
            np.any([rule.covers(test_features) for rule in rules], axis=0) == is_bad
        )
        > 0.98
    )
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_collected_examples_are_bounded_deterministic_and_exclude_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, [(i, "word " * i) for i in range(50)] * 2 + [(None, "word")]
    )
    invalid_labels = [(1, None), (2, 0), (2, 1), (3, 7), (None, 1), (99, 1)]
    labels_df = create_df(
        spark, invalid_labels + [(i, i % 2) for i in range(10, 50)] * 2, LABEL_SCHEMA
    )
    features, is_good = collect_labelled_features(docs_df, labels_df, 1000)
    assert sorted(zip(features[:, 0], is_good)) == [
        (i, i % 2 == 1) for i in range(10, 50)
    ]
    assert np.array_equal(
        collect_labelled_features(docs_df.repartition(5), labels_df, 7)[0], features[:7]
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    design = np.column_stack([np.ones(2000), rng.random((2000, 20)) < 0.3])
    target = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * design[:, 1] + 2 * design[:, 2])
    )
    weights = lasso_logistic(design, target, 0.015)
    gradient = design.T @ (1 / (1 + np.exp(-design @ weights)) - target) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx([0, -0.015, 0.015], abs=1e-4)
    assert np.abs(gradient[3:]).max() <= 0.015


def test_ensemble_is_sparse_and_accurate_despite_label_noise():
    features, _, noisy_labels = synthetic_examples(4000, seed=1)
    model = RuleEnsemble.from_examples(
        features, ~noisy_labels, trees=30, depth=3, penalty=0.002
    )
    test_features, is_bad, _ = synthetic_examples(4000, seed=2)
    margins = model.intercept + sum(
        weight * rule.covers(test_features) for rule, weight in model.weights
    )
    assert np.mean((margins < 0) == is_bad) > 0.98
    assert len(model.weights) < 30


def test_compiled_ensemble_scores_unseen_and_edge_case_rows(spark):
    rows, labels_df = labelled_corpus(spark)
    docs_df = with_conflicting_columns(
        spark, rows + edge_case_rows(), "score", "quality"
    )
    actual = check_passthrough_and_select(
        RuleEnsemble.fit(docs_df, labels_df).score(docs_df),
        "doc_id",
        "score",
        "predicted",
    )
    assert len(actual) == len(rows + edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in actual
    )
    assert all(
        predicted == (doc_id % 4 > 0)
        for doc_id, _, predicted in actual
        if doc_id in range(400)
    )


@pytest.mark.parametrize(
    ("qualities", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)]
)
def test_learns_no_rules_without_both_classes(spark, qualities, score):
    docs_df = create_documents_df(spark, [(0, "text"), (1, None)])
    labels_df = create_df(spark, list(enumerate(qualities)), LABEL_SCHEMA)
    assert DecisionList.fit(docs_df, labels_df).rules == ()
    assert (
        to_tuples(RuleEnsemble.fit(docs_df, labels_df).score(docs_df).select("score"))
        == [(pytest.approx(score),)] * 2
    )
