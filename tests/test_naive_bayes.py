"""Tests for feature extraction, the Naive Bayes model and evaluation metrics."""

import math
import random
import re
from collections import Counter
from hashlib import md5

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes as MLlibNaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel

from tests import brute_force
from tests.odd_tables import build_edge_case_tables
from tests.support import assert_same_rows, evaluate, create_df, run_job_sql, to_tuples
from textmood.functions.cleaning import clean_text
from textmood.operators import evaluation
from textmood.operators.features import fit_idf, tfidf
from textmood.operators.naive_bayes import NaiveBayes
from textmood.operators.training import self_train
from textmood.plans.classifier import self_train_classifier
from textmood.plans.hand_labels import hand_label_classifier

TRAINING = [("good film", 1), ("good good plot", 1), ("fine film", 1), ("bad film", 0)]
PREDICTIONS = [(1, 1, 0.9), (1, 1, 0.8), (0, 1, 0.6), (1, 0, 0.4), (0, 0, 0.2)]


def examples(spark, rows):
    indexed_rows = [(i, text.split(), target) for i, (text, target) in enumerate(rows)]
    return create_df(
        spark, indexed_rows, "post_id bigint, terms array<string>, target int"
    )


def predict_texts(spark, model, texts):
    predictions_df = model.predict(
        examples(spark, [(text, None) for text in texts]), ["post_id"]
    )
    return [
        (prediction, probability)
        for _, prediction, probability, _ in sorted(to_tuples(predictions_df))
    ]


def predictions(spark, rows):
    return create_df(spark, rows, "target int, prediction int, probability double")


def terms_of(text):
    return re.findall(r"\w\w+", text.lower())


def test_idf_and_tfidf_weights(spark):
    train_df = examples(spark, TRAINING)
    vocabulary = fit_idf(NaiveBayes.fit(train_df).counts)
    idf = dict(to_tuples(vocabulary.select("term", "idf")))
    expected = {
        "bad": 1.916291,
        "film": 1.223144,
        "fine": 1.916291,
        "good": 1.510826,
        "plot": 1.916291,
    }
    assert idf == pytest.approx(expected)
    weights_df = (
        tfidf(train_df, vocabulary, ["post_id"])
        .filter("post_id = 1")
        .select("term", "weight")
    )
    assert dict(to_tuples(weights_df)) == pytest.approx(
        {"good": 0.844493, "plot": 0.535566}
    )


def test_predictions_use_unsmoothed_priors(spark):
    actual = predict_texts(
        spark,
        NaiveBayes.fit(examples(spark, TRAINING)),
        ["good", "bad film", "unseen", "bad good film"],
    )
    assert [prediction for prediction, _ in actual] == [1, 0, 1, 1]
    assert [prob for _, prob in actual] == pytest.approx(
        [0.926455, 0.282465, 0.807657, 0.541491], abs=1e-6
    )


def test_likelihoods_match_mllib(spark):
    train_df = examples(spark, TRAINING)
    terms = ["bad", "film", "fine", "good", "plot"]
    vectors_df = CountVectorizerModel.from_vocabulary(
        terms, "terms", "features", binary=True
    ).transform(train_df)
    mllib_likelihoods = np.exp(
        MLlibNaiveBayes(modelType="bernoulli", labelCol="target")
        .fit(vectors_df)
        .theta.toArray()
    )
    expected = [
        (target, term, float(mllib_likelihoods[target, i]))
        for target in (0, 1)
        for i, term in enumerate(terms)
    ]
    assert_same_rows(
        NaiveBayes.fit(train_df).likelihoods().select("target", "term", "likelihood"),
        expected,
    )


@pytest.mark.parametrize("target", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, target):
    model = NaiveBayes.fit(examples(spark, [("good", target)]))
    assert predict_texts(spark, model, ["good", ""]) == [(target, float(target))] * 2
    assert to_tuples(model.likelihoods().select("target")) == [(target,)]


def test_ties_resolve_to_class_zero(spark):
    model = NaiveBayes.fit(examples(spark, [("good", 1), ("bad", 0)]))
    assert predict_texts(spark, model, ["good bad", "other"]) == [(0, 0.5)] * 2


def test_empty_vocabulary_uses_prior_and_empty_training_set_returns_no_predictions(
    spark,
):
    assert_same_rows(
        predict_texts(
            spark, NaiveBayes.fit(examples(spark, [("", 1)] * 3 + [("", 0)])), ["x"]
        ),
        [(1, 0.75)],
    )
    assert predict_texts(spark, NaiveBayes.fit(examples(spark, [])), ["x"]) == []


def test_extreme_log_odds_do_not_overflow(spark):
    positive_text, negative_text = (
        " ".join(f"{prefix}{i}" for i in range(3000)) for prefix in "pb"
    )
    model = NaiveBayes.fit(examples(spark, [(positive_text, 1), (negative_text, 0)]))
    assert predict_texts(spark, model, [positive_text, negative_text]) == [
        (1, 1.0),
        (0, 0.0),
    ]


@pytest.mark.parametrize("by", [[], ["group"]])
def test_models_with_max_terms_match_brute_force(spark, by):
    rng = random.Random(6)
    rows = [
        (
            i,
            rng.choice("gh"),
            rng.choices("abcdefghijklmné", k=rng.randint(0, 5)),
            i % 2,
        )
        for i in range(60)
    ]
    df = create_df(
        spark, rows, "post_id bigint, group string, terms array<string>, target int"
    )

    expected = []
    for post_id, group, terms, _ in rows:
        train_rows = [row[2:] for row in rows if not by or row[1] == group]
        counts = Counter(term for doc_terms, _ in train_rows for term in doc_terms)
        vocabulary = sorted(counts, key=lambda term: (-counts[term], term))[:6]
        scores = brute_force.fit_naive_bayes(train_rows, vocabulary, alpha=0.5)(terms)
        expected.append((post_id, 1 / (1 + math.exp(scores[0] - scores[1]))))

    actual = NaiveBayes.fit(df, by, alpha=0.5, max_terms=6).predict(df, ["post_id"])
    assert_same_rows(actual.select("post_id", "probability"), expected)


def test_self_training_matches_brute_force(spark, odd_dir):
    split = to_tuples(run_job_sql("weak_label_split", odd_dir))
    train_rows = [
        (terms_of(text), target) for _, text, target, is_test in split if not is_test
    ]
    vocabulary = {term for terms, _ in train_rows for term in terms}
    unlabeled = {
        row[0]: terms_of(row[2])
        for row in to_tuples(run_job_sql("score_records", odd_dir))
        if row[-1] == "Neutral"
    }

    expected = []
    for iteration in (1, 2, 3):
        score = brute_force.fit_naive_bayes(list(train_rows), vocabulary)
        for post_id, terms in list(unlabeled.items()):
            scores = score(terms)
            prob = 1 / (1 + math.exp(scores[0] - scores[1]))
            if vocabulary & set(terms) and not 0.3 < prob < 0.7:
                expected.append((post_id, iteration, int(prob > 0.5), prob))
                train_rows.append((unlabeled.pop(post_id), int(prob > 0.5)))

    neutral_rows = [
        (row[0], terms_of(row[2]))
        for row in to_tuples(run_job_sql("score_records", odd_dir))
        if row[-1] == "Neutral"
    ]
    model = NaiveBayes.fit(
        examples(
            spark, [(" ".join(terms_of(row[1])), row[2]) for row in split if not row[3]]
        )
    )
    actual = self_train(
        model,
        create_df(spark, neutral_rows, "post_id bigint, terms array<string>"),
        low=0.3,
        high=0.7,
    )
    assert {iteration for _, iteration, *_ in expected} == {1, 2, 3}
    assert_same_rows(actual, expected)


def test_self_training_first_iteration_matches_reference_sql(
    spark, sample_dir, empty_dir
):
    pseudo_labeled = to_tuples(self_train_classifier(spark, sample_dir))
    neutral_rows = to_tuples(run_job_sql("classify_neutral_records", sample_dir))
    confident_rows = [
        (post_id, 1, target, prob)
        for post_id, _, target, prob in neutral_rows
        if not 0.05 < prob < 0.95
    ]
    assert_same_rows([row for row in pseudo_labeled if row[1] == 1], confident_rows)
    assert (
        len({row[0] for row in pseudo_labeled})
        == len(pseudo_labeled)
        > len(confident_rows)
    )
    assert self_train_classifier(spark, empty_dir).isEmpty()


def test_hand_label_classifier_matches_brute_force(spark, odd_dir, empty_dir):
    texts = {
        post_id: text
        for post_id, _, text, *_ in build_edge_case_tables()["posts"]
        if text is not None
    }
    labels = {
        row[0]: row[1]
        for row in to_tuples(run_job_sql("resolve_hand_labels", odd_dir))
        if row[1] and row[0] in texts
    }
    terms = dict(
        zip(
            labels,
            map(
                terms_of,
                evaluate(spark, clean_text, [texts[post_id] for post_id in labels]),
            ),
        )
    )
    test_ids = {
        doc_id
        for doc_id in labels
        if int(md5(f"26105111:{texts[doc_id]}".encode()).hexdigest()[:8], 16)
        < 0.05 * 2**32
    }

    train_rows = [
        (terms[post_id], label)
        for post_id, label in labels.items()
        if post_id not in test_ids
    ]
    score = brute_force.fit_naive_bayes(
        train_rows, {term for doc_terms, _ in train_rows for term in doc_terms}
    )
    expected = [
        (
            doc_id,
            labels[doc_id],
            max(score(terms[doc_id]).items(), key=lambda pair: pair[1])[0],
        )
        for doc_id in test_ids
    ]
    assert len(expected) > 5
    assert_same_rows(hand_label_classifier(spark, odd_dir), expected)
    assert hand_label_classifier(spark, empty_dir).isEmpty()


def test_confusion_matrix_and_classification_report(spark):
    df = predictions(spark, PREDICTIONS)
    expected_cells = [
        ("True Neg", 1, 20.0),
        ("False Pos", 1, 20.0),
        ("False Neg", 1, 20.0),
        ("True Pos", 2, 40.0),
    ]
    assert_same_rows(
        evaluation.confusion_matrix(df).select("cell", "n", "pct"), expected_cells
    )
    expected_report = [(0, 2, 2, 1, 0.5, 0.5, 0.5), (1, 3, 3, 2, 2 / 3, 2 / 3, 2 / 3)]
    assert_same_rows(evaluation.classification_report(df), expected_report)


def test_roc_auc_for_predictions_and_probabilities(spark):
    auc_df = evaluation.roc_auc(evaluation.roc_curve(predictions(spark, PREDICTIONS)))
    assert_same_rows(auc_df, [("prediction", 7 / 12), ("probability", 5 / 6)])


def test_roc_auc_matches_mllib_with_tied_scores(spark):
    rng = random.Random(8)
    probabilities = [round(rng.random(), 2) for _ in range(500)]
    df = predictions(
        spark,
        [(int(rng.random() < prob), int(prob > 0.5), prob) for prob in probabilities],
    )
    mllib_auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="target", numBins=0
    ).evaluate(df)
    assert dict(to_tuples(evaluation.roc_auc(evaluation.roc_curve(df))))[
        "probability"
    ] == pytest.approx(mllib_auc)


def test_single_class_holdout_has_full_confusion_matrix_and_no_roc_curve(spark):
    df = predictions(spark, [(1, 1, 0.9), (1, 0, 0.1)])
    assert_same_rows(
        evaluation.confusion_matrix(df).select("actual", "n"),
        [(0, 0), (0, 0), (1, 1), (1, 1)],
    )
    assert evaluation.roc_curve(df).isEmpty()
