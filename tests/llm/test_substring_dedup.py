"""Tests for substring deduplication, which removes spans that appear in an earlier document."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    check_passthrough_and_select,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, to_tuples
from textmood.llm import shuffles, substring_dedup
from textmood.llm.substring_dedup import drop_repeated_spans
from textmood.llm.suffix_automaton import SuffixAutomaton
from textmood.session import session_settings

STRINGS = st.text("abc", max_size=14).map(str.encode)


def brute_force(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else []:
            first_doc_ids[ngram] = min(first_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + i for start in starts for i in range(window)}
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def repetitive_corpus():
    """Return rows with heavily duplicated text.

    Includes a passage shared by hundreds of documents, overlapping excerpts of other passages,
    and texts with a vocabulary so small that they match by chance.
    """
    rng = random.Random(3)
    shared_passage = random_text(rng, 60)
    sources = [split_words(random_text(rng, 80)) for _ in range(30)]
    texts = [
        f"{random_text(rng, 6, 3)} {shared_passage} {random_text(rng, 6, 3)}"
        for _ in range(400)
    ]
    texts += [
        " ".join(rng.choice(sources)[rng.randrange(40) :][: rng.randint(10, 40)])
        for _ in range(150)
    ]
    texts += [random_text(rng, 50, 2) for _ in range(100)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@settings(deadline=None, max_examples=300)
@given(st.lists(STRINGS, max_size=4), STRINGS)
def test_matching_statistics_match_naive_search(references, query):
    automaton = SuffixAutomaton()
    for reference in references:
        automaton.add(reference)
    expected_lengths = [
        max(
            (
                end - start
                for start in range(end)
                if any(query[start:end] in ref for ref in references)
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert automaton.matching_statistics(query) == expected_lengths


def test_removes_duplicate_spans_and_preserves_remaining_whitespace(spark):
    rows = [(2, "x\ta b\nc d  y\nb c d"), (1, "a b c d a b c"), (3, "A b c, d y b")]
    expected = [
        (1, "a b c d a b c", 7, 0, []),
        (2, "x\ty\n", 9, 7, [{"first": 1, "end": 5}, {"first": 6, "end": 9}]),
        (3, "A b c, ", 6, 3, [{"first": 3, "end": 6}]),
    ]
    assert_same_rows(
        drop_repeated_spans(create_documents_df(spark, rows), window=3), expected
    )


def test_new_window_after_overlapping_matches_is_indexed(spark):
    """In each group of four, the third text matches both excerpts, and only its last window is new."""
    rng, rows = random.Random(4), []
    for group_start in range(0, 80, 4):
        words = split_words(random_text(rng, 31))
        rows += enumerate(
            map(" ".join, [words[:29] + ["x"], ["y"] + words[1:30], words, words]),
            group_start,
        )
    actual = to_tuples(
        drop_repeated_spans(create_documents_df(spark, rows)).select(
            "doc_id", "n_removed"
        )
    )
    assert sorted(actual) == [
        (doc_id, [0, 28, 30, 31][doc_id % 4]) for doc_id in range(80)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1500, 2**20])
def test_matches_brute_force_for_any_broadcast_limit(spark, broadcast_bytes):
    rows = repetitive_corpus()
    result_df = drop_repeated_spans(
        with_conflicting_columns(spark, rows, "spans"), broadcast_bytes=broadcast_bytes
    )
    actual = check_passthrough_and_select(
        result_df, "doc_id", "text", "n_words", "n_removed"
    )
    assert_same_rows(
        [(row[0], split_words(row[1]), *row[2:]) for row in actual],
        list(brute_force(rows, 13)),
    )
    assert [row[1] for row in actual].count(None) == 2


def test_intermediate_row_count_scales_with_passages_not_anchors(spark, monkeypatch):
    stored_dfs = []

    def store_spy(df):
        stored_dfs.append(shuffles.store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(substring_dedup, "store", store_spy)
    rng = random.Random(5)
    rows = list(enumerate([random_text(rng, 1000) for _ in range(10)] * 4))
    actual = to_tuples(
        drop_repeated_spans(create_documents_df(spark, rows)).select(
            "doc_id", "n_removed"
        )
    )
    assert sorted(actual) == [
        (doc_id, 0 if doc_id < 10 else 1000) for doc_id in range(40)
    ]
    assert max(stored_df.count() for stored_df in stored_dfs) == len(rows)


def test_matches_brute_force_with_small_arrow_batches_and_multiple_shuffles(
    spark, monkeypatch
):
    monkeypatch.setattr(shuffles, "MAX_FAN_OUT", 5)
    rows = repetitive_corpus()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = to_tuples(
            drop_repeated_spans(create_documents_df(spark, rows)).select(
                "doc_id", "text", "n_words", "n_removed"
            )
        )
    assert_same_rows(
        [(row[0], split_words(row[1]), *row[2:]) for row in actual],
        list(brute_force(rows, 13)),
    )
