"""Tests for near-duplicate grouping by Jaccard similarity."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    edge_case_rows,
    check_passthrough_and_select,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, to_tuples
from textmood.llm.components import connected_components
from textmood.llm.jaccard_join import (
    adaptive_prefixes,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
    spanning_links,
)

SHINGLE_SET_SCHEMA = "doc_id long, size long, shingles array<long>"


def reference_components(nodes, edges):
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def brute_force(rows, length, threshold_pct):
    shingles = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in reference_components(shingles, edges).items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, rng.randint(0, 2))
    return " ".join(words)


def test_matches_brute_force_with_large_groups_near_threshold(spark):
    rng = random.Random(4)
    template = random_text(rng, 120)
    dup_text = random_text(rng, 30)
    boilerplate = random_text(rng, 40)
    texts = [
        apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(400)
    ] + [dup_text] * 300
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 12))}" for _ in range(60)
    ]
    for base in (random_text(rng, rng.randint(1, 150)) for _ in range(60)):
        texts += [
            base,
            base.upper(),
            *[apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(2)],
        ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_same_rows(
        near_duplicate_groups(with_conflicting_columns(spark, rows)),
        brute_force(rows, 5, 80),
    )


def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(5)
    rows = [(doc_id, random_text(rng, rng.randint(1, 25), 40)) for doc_id in range(400)]
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows), 1, 0.55),
        brute_force(rows, 1, 55),
    )


def test_matches_brute_force_for_variants_without_original(spark):
    rng = random.Random(7)
    templates = [split_words(random_text(rng, length)) for length in (55, 100)]
    rows = []
    for i in range(700):
        edit_positions = rng.sample(range(len(templates[i % 2])), rng.randint(1, 2))
        rows.append(
            (
                i,
                " ".join(
                    f"own{i}" if pos in edit_positions else w
                    for pos, w in enumerate(templates[i % 2])
                ),
            )
        )
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows)),
        brute_force(rows, 5, 80),
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(6)
    rows = [(doc_id, random_text(rng, rng.randint(1, 20), 15)) for doc_id in range(300)]
    min_id_by_set = {frozenset(text.split()): doc_id for doc_id, text in reversed(rows)}
    sorted_sets = sorted(
        min_id_by_set, key=lambda shingles: (len(shingles), min_id_by_set[shingles])
    )
    pairs = [
        (min_id_by_set[a], min_id_by_set[b], len(a & b) / len(a | b))
        for a, b in combinations(sorted_sets, 2)
    ]
    result = similar_pairs(create_documents_df(spark, rows), 1, 0.75)
    assert_same_rows(result.links, [pair for pair in pairs if pair[2] >= 0.75])
    expected_members = [
        (doc_id, min_id_by_set[frozenset(text.split())]) for doc_id, text in rows
    ]
    assert_same_rows(result.members.select("doc_id", "class_id"), expected_members)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    base_text = "a b c d e f g h"
    rows = [
        (5, base_text + " i"),
        (3, base_text),
        (3, base_text),
        (4, "a b c d e f g"),
        (6, ""),
        (7, None),
        (None, base_text),
    ]
    actual = check_passthrough_and_select(
        drop_near_duplicates(with_conflicting_columns(spark, rows)), "doc_id", "text"
    )
    assert_same_rows(actual, rows[2:])


def test_connects_large_group_without_enumerating_all_pairs(spark):
    shingles_df = spark.createDataFrame(
        [(i, 101, [*range(100), -1 - i]) for i in range(600)], SHINGLE_SET_SCHEMA
    )
    edges = to_tuples(spanning_links(shingles_df, Fraction(4, 5)))
    assert len(edges) < 2 * 600
    assert set(reference_components(range(600), edges).values()) == {0}


def test_prefix_extends_only_while_next_posting_lists_are_short(spark):
    common = list(range(1000, 1070))
    all_rare = list(range(100))
    mostly_common = [*range(200, 210), *common]
    shingle_sets = [all_rare] * 2 + [mostly_common] * 2 + [common] * 200
    shingles_df = spark.createDataFrame(
        [(i, len(shingles), shingles) for i, shingles in enumerate(shingle_sets)],
        SHINGLE_SET_SCHEMA,
    )
    matches = dict(
        to_tuples(
            adaptive_prefixes(shingles_df, Fraction(4, 5)).select("doc_id", "matches")
        )
    )
    assert (matches[0], matches[2]) == (8, 2)


@pytest.mark.parametrize("links_per_task", [200, 10_000])
def test_connected_components_on_long_chain_and_large_star(spark, links_per_task):
    chain = random.Random(6).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *[(5000, leaf) for leaf in range(1000, 2000)],
        (7000, 7000),
    ]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), links_per_task
    )
    assert_same_rows(
        result_df,
        [(node, root) for node, root in component_ids.items() if node != root],
    )
