"""Tests for benchmark item retrieval and leak verification. All items are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    check_passthrough_and_select,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from textmood.llm import decontamination
from textmood.llm.decontamination import (
    ItemIndex,
    drop_contaminated,
    find_leaks,
    split_items,
)
from textmood.llm.wand import BlockMaxIndex
from textmood.llm.words import Words

ITEM_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = "If a baker sells nine loaves each morning and four each evening, how many does she sell in a week?"
ANSWER = "She sells ninety one loaves."


def build_item_index(texts):
    return ItemIndex(
        pa.table(
            {
                "item_id": range(len(texts)),
                "question": texts,
                "answer": [""] * len(texts),
            }
        ),
        13,
        0.5,
    )


@pytest.mark.parametrize("threshold", [0.3, 1.5, 3.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(5)
    weights = rng.random((81, 300)) ** 3 * (
        rng.random((81, 300)) < 6 / np.arange(1, 82)[:, None]
    )
    weights[0] = 0
    queries = rng.integers(0, 81, (400, 24))
    expected_scores = np.array(
        [weights[np.unique(query)].sum(axis=0) for query in queries]
    )
    query_ids, item_ids, scores = BlockMaxIndex(
        *np.nonzero(weights), weights[weights > 0]
    ).search(queries, threshold)
    assert (
        sorted(zip(query_ids, item_ids))
        == list(zip(*np.nonzero(expected_scores >= threshold)))
        != []
    )
    assert scores == pytest.approx(expected_scores[query_ids, item_ids])


def test_retrieval_score_matches_bm25():
    saturated_tf = [tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * 3 / 2)) for tf in (2, 1)]
    expected = (
        math.log(1 + 1.5 / 1.5) * saturated_tf[0]
        + math.log(1 + 0.5 / 2.5) * saturated_tf[1]
    )
    assert build_item_index(["a a b", "b"]).retrieve(
        Words.terms_of(pa.array(["x B, a"]))
    )[0, 0] == pytest.approx(expected)


def test_retrieves_13_word_quotes_at_any_offset():
    rng = random.Random(14)
    items = [random_text(rng, rng.randint(13, 200), 400) for _ in range(120)]
    quotes = [
        item.split()[rng.randint(0, len(item.split()) - 13) :][:13] for item in items
    ]
    texts = [
        " ".join(["filler"] * i + quote + ["filler"] * (i % 3))
        for i, quote in enumerate(quotes)
    ]
    retrieved = set(
        build_item_index(items).retrieve(Words.terms_of(pa.array(texts))).index
    )
    assert retrieved >= {(i, i) for i in range(120)}


@pytest.mark.parametrize("index_bytes", [150, 10_000])
def test_leaks_are_verified_by_question_and_answer(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", index_bytes)
    items = [
        (7, QUESTION, ANSWER),
        (7, QUESTION, ANSWER),
        (8, "Name the größte moon", None),
        (9, None, "?"),
    ]
    leaks_by_text = {
        f"{random_text(random.Random(15), 20_000)} {QUESTION}\n{ANSWER}": [
            (7, 1.0, 1.0)
        ],
        f"“{QUESTION.upper()}”": [(7, 1.0, 0.0)],
        f"{QUESTION.replace('four', 'five')} {ANSWER} NAME THE GRÖßTE MOON!": [
            (7, 0.95, 1.0),
            (8, 1.0, None),
        ],
    }
    clean_texts = [
        " ".join(sorted(QUESTION.split())),
        " ".join(QUESTION.split()[:12]),
        ANSWER,
        "name the moon",
    ]
    rows = [*enumerate([*leaks_by_text, *clean_texts]), *edge_case_rows()]
    docs, items = with_conflicting_columns(spark, rows, "leaks"), create_df(
        spark, items, ITEM_SCHEMA
    )

    actual = [
        (
            doc_id,
            contaminated,
            [
                (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
                for leak in leaks
            ],
        )
        for doc_id, contaminated, leaks in check_passthrough_and_select(
            find_leaks(docs, items), "doc_id", "contaminated", "leaks"
        )
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, text in leaks_by_text, leaks_by_text.get(text, []))
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        check_passthrough_and_select(drop_contaminated(docs, items), "doc_id", "text"),
        rows[len(leaks_by_text) :],
    )


def test_non_contiguous_word_matches_are_not_leaks():
    interleaved_text = " also ".join(QUESTION.split())
    assert build_item_index([QUESTION]).leaks(
        pa.array([interleaved_text])
    ).to_pylist() == [[]]


def test_split_items_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree."), (2, "Just 3.5 one. "), (3, None)]
    benchmark_df = create_df(spark, rows, "item_id bigint, text string")
    assert_same_rows(
        split_items(benchmark_df),
        [(1, "One. Two?", "\nThree."), (2, "Just 3.5 one. ", ""), (3, "", "")],
    )


def test_accepts_empty_benchmark_and_rejects_oversized_item(spark, monkeypatch):
    docs = create_documents_df(spark, [(1, QUESTION)])
    assert_same_rows(
        find_leaks(docs, create_df(spark, [], ITEM_SCHEMA)), [(1, QUESTION, False, [])]
    )
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 50)
    with pytest.raises(ValueError, match="at most 50"):
        find_leaks(docs, create_df(spark, [(1, QUESTION, ANSWER)], ITEM_SCHEMA))
