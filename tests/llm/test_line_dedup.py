"""Tests for line-level deduplication across documents."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    edge_case_rows,
    check_passthrough_and_select,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from textmood.llm.line_dedup import drop_common_lines
from textmood.llm.rows import SPACES


def brute_force(rows, min_documents, min_length):
    def normalize(line):
        return lower_ascii(line.strip(SPACES))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, text if kept_lines == lines else "\n".join(kept_lines), len(
            lines
        ), len(lines) - len(kept_lines)


def test_default_threshold_is_ten_distinct_documents(spark):
    rows = [(i, f"menu\nnine\nown {i}") for i in range(9)] + [
        (9, " MENU\r\n\nmenu"),
        (0, "nine\nnine"),
    ]
    expected = [(i, f"nine\nown {i}", 3, 1) for i in range(9)] + [
        (9, "", 3, 2),
        (0, "nine\nnine", 2, 0),
    ]
    assert_same_rows(drop_common_lines(create_documents_df(spark, rows)), expected)


@pytest.mark.parametrize(("min_documents", "min_length"), [(10, 1), (2, 3)])
def test_matches_brute_force_with_skewed_line_frequencies(
    spark, min_documents, min_length
):
    rng = random.Random(2)
    lines = [
        "Home",
        "\x0bhome\t",
        "HOME\r",
        "Éa",
        "éA",
        " home",
        "",
        " ",
        *[f"line {i}" for i in range(150)],
    ]
    rows = [
        (i, "\n".join(rng.choices(lines, [30] * 8 + [1] * 150, k=5)))
        for i in range(700)
    ] + edge_case_rows()
    result_df = drop_common_lines(
        with_conflicting_columns(spark, rows, "n_lines"), min_documents, min_length
    )
    expected = list(brute_force(rows, min_documents, min_length))
    assert_same_rows(
        check_passthrough_and_select(
            result_df, "doc_id", "text", "n_lines", "n_dropped"
        ),
        expected,
    )
