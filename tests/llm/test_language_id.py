"""Tests for language identification over all segmentations of a text. The languages are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    check_passthrough_and_select,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from textmood.llm.language_id import fit_languages, identify_languages
from textmood.llm.lattice import Lattice, PieceTrie

TRIE = PieceTrie([b"ab", b"ba", b"aba", b"abab", b"bbb", b" a", "é".encode()])
WORDS = ["ababa", "", "b", "abbbbabé", " abab"]
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(word):
    """Return every segmentation of a word as a list of piece ids."""
    if not word:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TRIE.pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@pytest.fixture
def chances():
    return np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)), 2).T


def test_forward_algorithm_sums_over_all_segmentations(chances):
    likelihoods = [
        sum(
            chances[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(word.encode())
        )
        for word in WORDS
    ]
    assert Lattice(pa.array(WORDS), TRIE).log_likelihoods(
        np.log(chances)
    ) == pytest.approx(np.log(likelihoods))


def test_expected_piece_counts_are_weighted_over_all_segmentations(chances):
    model_ids = np.arange(len(WORDS)) % 2
    expected = np.zeros(len(TRIE.pieces))
    for word, model_id in zip(WORDS, model_ids):
        weights = [
            chances[piece_ids, model_id].prod()
            for piece_ids in enumerate_segmentations(word.encode())
        ]
        for piece_ids, weight in zip(enumerate_segmentations(word.encode()), weights):
            np.add.at(expected, piece_ids, weight / sum(weights))
    lattice = Lattice(pa.array(WORDS), TRIE)
    assert np.bincount(
        lattice.piece, lattice.edge_shares(np.log(chances), model_ids)
    ) == pytest.approx(expected)


def test_distinguishes_languages_with_same_alphabet(spark):
    rng = random.Random(10)
    syllables = {"qaa": ["ab", "abab"], "qab": ["bbb", "aaa"]}
    samples = [
        (" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(6)), lang)
        for lang in list(syllables) * 60
    ]
    model = fit_languages(
        create_df(
            spark, [*samples[:60], ("abab", None), (None, "qaa")], LABELLED_SCHEMA
        ),
        TRIE,
    )
    rows = (
        [(i, text.upper()) for i, (text, _) in enumerate(samples)][60:]
        + [(200, "12 ½ !")]
        + edge_case_rows()
    )
    result_df = identify_languages(
        with_conflicting_columns(spark, rows, "score", "lang"), model
    )
    predictions = check_passthrough_and_select(
        result_df, "doc_id", "text", "lang_pred", "score"
    )
    assert Counter(row[:2] for row in predictions) == Counter(rows)
    for doc_id, text, lang, score in predictions:
        assert (
            0.5 <= score <= 1
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
        assert doc_id not in range(120) or lang == samples[doc_id][1]


@pytest.mark.parametrize(
    ("samples", "guess"),
    [([("ab", "y"), ("ab", "x")], ("x", 0.5)), ([("ab", None)], ("und", 0.0))],
)
def test_handles_tied_scores_and_empty_model(spark, samples, guess):
    model = fit_languages(create_df(spark, samples, LABELLED_SCHEMA), TRIE, passes=1)
    assert_same_rows(
        identify_languages(create_documents_df(spark, [(1, "ab")]), model),
        [(1, "ab", *guess)],
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(
            create_df(spark, [("ab", lang) for lang in "xyz"], LABELLED_SCHEMA),
            TRIE,
            max_languages=2,
        )
