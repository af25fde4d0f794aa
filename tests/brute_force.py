"""Brute-force reference implementations used to verify the Spark algorithms."""

import math
from collections import Counter

import numpy as np


def extract_sentiment_phrases(text, lexicon, negations=("no", "not", "never")):
    """Return ``(pos, words, negated, polarity, subjectivity)`` per phrase, in a single pass over the tokens."""
    entries = {word: values for word, *values in lexicon}
    groups = []
    negation_active = False
    modifier_active = False
    for pos, token in enumerate(text.lower().split()):
        if token in entries:
            if not modifier_active:
                groups.append([])
            groups[-1].append((pos, token, negation_active))
            modifier_active = entries[token][3]
        elif len(token) > 2:
            modifier_active = False
        if token in entries or len(token) > 1:
            negation_active = token in negations

    phrases = []
    for group in groups:
        positions, words, negated = zip(*group)
        factor = (
            entries[words[-2]][2] ** (-1 if negated[-2] else 1) if len(group) > 1 else 1
        )
        polarity, subjectivity = (
            max(-1.0, min(1.0, value * factor)) for value in entries[words[-1]][:2]
        )
        negation_factor = -0.5 if any(negated) else 1
        phrases.append(
            (
                positions[0],
                " ".join(words),
                any(negated),
                polarity * negation_factor,
                subjectivity,
            )
        )
    return phrases


def parse_csv_records(content):
    """Parse CSV character by character into a list of fields per record. Return ``None`` for malformed quoting."""
    records = []
    fields = []
    field = ""
    state = "start"
    for char in content.removeprefix("\ufeff").replace("\r\n", "\n") + "\n":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state != "bare":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char in ",\n":
            if char == "," or fields or state != "start":
                fields.append(field or None)
            if char == "\n" and fields:
                records.append(fields)
                fields = []
            state, field = "start", ""
        elif char == '"' or state == "closed":
            return None
        else:
            state, field = "bare", field + char
    return None if state == "quoted" else records


def fit_naive_bayes(samples, vocabulary, alpha=1.0):
    """Fit Bernoulli naive Bayes on ``(terms, label)`` pairs. Return a function mapping terms to per-label log scores."""
    class_counts = Counter(label for _, label in samples)
    doc_freqs = Counter(
        (label, term) for terms, label in samples for term in set(terms)
    )

    def log_score(terms, label):
        probs = {
            term: (doc_freqs[label, term] + alpha) / (class_counts[label] + 2 * alpha)
            for term in vocabulary
        }
        log_likelihood = sum(
            math.log(prob if term in terms else 1 - prob)
            for term, prob in probs.items()
        )
        return math.log(class_counts[label] / len(samples)) + log_likelihood

    return lambda terms: {label: log_score(set(terms), label) for label in class_counts}


def propagate_polarity(records, seed_polarities, iterations):
    """Return the propagated polarity of each non-seed word. Each record is a set of words."""
    polarities = {
        word: seed_polarities.get(word, 0.0) for words in records for word in words
    }
    for _ in range(iterations):
        record_means = [
            (words, np.mean([polarities[word] for word in words]))
            for words in records
            if words
        ]
        for word in polarities.keys() - seed_polarities.keys():
            polarities[word] = float(
                np.mean([mean for words, mean in record_means if word in words])
            )
    return {
        word: polarity
        for word, polarity in polarities.items()
        if word not in seed_polarities
    }


def dense_vectors(ids, weights):
    """Build a dense matrix with one row per id from ``(post_id, term, is_test, tf, weight)`` rows."""
    row_index = {post_id: i for i, post_id in enumerate(ids)}
    column_index = {term: i for i, term in enumerate({term for _, term, *_ in weights})}
    matrix = np.zeros((len(row_index), len(column_index)))
    for post_id, term, *_, weight in weights:
        if post_id in row_index:
            matrix[row_index[post_id], column_index[term]] = weight
    return matrix


def logistic_probabilities(x_train, y_train, x_test):
    """Fit logistic regression with a unit L2 penalty to its optimum by Newton's method. Return test probabilities."""
    x_train, x_test = (
        np.column_stack([matrix, np.ones(len(matrix))]) for matrix in (x_train, x_test)
    )
    penalty = np.diag([1.0] * (x_train.shape[1] - 1) + [0.0])
    weights = np.zeros(x_train.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probs - y_train) + penalty @ weights
        )
    return 1 / (1 + np.exp(-x_test @ weights))
