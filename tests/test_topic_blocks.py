"""Tests that topics are fitted on blocks of records and do not depend on how the records are split into blocks."""

import random

from tests.support import create_df, spelled, to_tuples
from textmood.operators import topics
from textmood.operators.topics import discover_topics

SCHEMA = "post_id bigint, dataset string, sentiment string, lemma string"


def test_each_pass_joins_lemmas_per_block_not_per_record(spark, monkeypatch):
    rows = [
        (i, "shop", "Negative", spelled((i + offset) % 20))
        for i in range(3000)
        for offset in range(8)
    ]
    lemmas_df = create_df(spark, rows, SCHEMA)
    join_row_counts = []
    original_join = type(lemmas_df).join

    def join_spy(left_df, *args):
        join_row_counts.append(left_df.count())
        return original_join(left_df, *args)

    monkeypatch.setattr(type(lemmas_df), "join", join_spy)
    assert (
        sum(
            row["records"]
            for row in discover_topics(lemmas_df, k=2, passes=1).collect()
        )
        == 3000
    )
    assert max(join_row_counts) <= 21 * spark.sparkContext.defaultParallelism


def test_block_size_does_not_affect_results_with_duplicate_and_null_ids(
    spark, monkeypatch
):
    rng = random.Random(4)
    ids = [None, *range(100)]
    lemmas = [None, *map(spelled, range(40))]
    rows = [
        (
            rng.choice(ids),
            rng.choice(["shop", "rail", "air"]),
            "Negative",
            rng.choice(lemmas),
        )
        for _ in range(900)
    ]
    expected = to_tuples(discover_topics(create_df(spark, rows, SCHEMA), k=3, passes=2))
    assert sum(row[4] for row in expected) == len({row[:3] for row in rows})
    monkeypatch.setattr(topics, "BLOCK_ENTRIES", 15)
    assert set(
        to_tuples(discover_topics(create_df(spark, rows, SCHEMA), k=3, passes=2))
    ) == set(expected)
