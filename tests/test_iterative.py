"""Tests for the iterative algorithms."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import LEXICON
from tests.support import (
    SMALL_LEXICON,
    assert_same_rows,
    create_df,
    make_post,
    spelled,
    run_job_sql,
    to_tuples,
    write_tables,
)
from textmood.operators.clustering import cluster_vectors
from textmood.operators.topics import discover_topics
from textmood.plans.features import (
    cluster_negative_records,
    logistic_classifier,
    opinion_topics,
)
from textmood.plans.lexicon import propagate_word_polarity
from textmood.session import session_settings

VECTOR_SCHEMA = "post_id bigint, indices array<int>, weights array<double>"
LEMMA_SCHEMA = "post_id bigint, dataset string, sentiment string, lemma string"
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_propagation_matches_brute_force(spark, odd_dir):
    records = [
        set(text.split())
        for _, _, text in to_tuples(run_job_sql("format_records", odd_dir))
    ]
    doc_freq = Counter(word for words in records for word in words)
    polarities = brute_force.propagate_polarity(
        records, {word: polarity for word, polarity, *_ in LEXICON}, 10
    )
    expected = [
        (word, doc_freq[word], value if abs(value) >= 5e-7 else 0.0)
        for word, value in polarities.items()
    ]
    assert_same_rows(propagate_word_polarity(spark, odd_dir), expected)


def test_logistic_regression_converges_to_optimum(spark, odd_dir):
    split, weights = (
        to_tuples(run_job_sql(name, odd_dir))
        for name in ("weak_label_split", "tfidf_weights")
    )
    train_labels, test_labels = (
        {row[0]: row[2] for row in sorted(split) if row[3] == is_test}
        for is_test in (False, True)
    )
    matrix = brute_force.dense_vectors([*train_labels, *test_labels], weights)
    train_features, test_features = np.split(matrix, [len(train_labels)])
    expected = brute_force.logistic_probabilities(
        train_features, list(train_labels.values()), test_features
    )

    actual = sorted(to_tuples(logistic_classifier(spark, odd_dir)))
    assert [row[:2] for row in actual] == list(test_labels.items())
    assert [row[3] for row in actual] == pytest.approx(expected, abs=0.005)
    assert all(
        prediction == (probability > 0.5) for _, _, prediction, probability in actual
    )


def test_logistic_regression_requires_both_classes(spark, tmp_path):
    posts = [make_post(i, f"good {spelled(i)}") for i in range(300)]
    assert logistic_classifier(
        spark, write_tables(tmp_path, posts=posts, sentiment_lexicon=SMALL_LEXICON)
    ).isEmpty()


def get_validated_clusters(spark, data_dir):
    """Return the cluster assignments and feature matrix after asserting convergence to ten clusters."""
    split, weights = (
        to_tuples(run_job_sql(name, data_dir))
        for name in ("weak_label_split", "tfidf_weights")
    )
    ids = sorted({row[0] for row in split if row[2] == 0} & {row[0] for row in weights})
    assignments = sorted(to_tuples(cluster_negative_records(spark, data_dir)))
    assert [row[0] for row in assignments] == ids

    matrix = brute_force.dense_vectors(ids, weights)
    clusters = np.array([row[1] for row in assignments])
    assert set(clusters) == set(range(10))
    centroids = np.array(
        [matrix[clusters == cluster].mean(axis=0) for cluster in range(10)]
    )
    distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[2] for row in assignments] == pytest.approx(
        distances[range(len(ids)), clusters], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    return assignments, matrix


def test_clustering_reaches_local_optimum_regardless_of_partitioning(spark, odd_dir):
    assignments, _ = get_validated_clusters(spark, odd_dir)
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(cluster_negative_records(spark, odd_dir), assignments)


def test_templated_complaints_do_not_collapse_into_one_cluster(spark, tmp_path):
    template = " ".join(["bad", *map(spelled, range(30))])
    texts = [
        f"{template} {a} {b}" for a, b in combinations(map(spelled, range(100, 150)), 2)
    ]
    texts += [
        f"bad {spelled(word_index)} {copy_index}"
        for word_index in range(200, 260)
        for copy_index in range(100)
    ]
    posts = [make_post(i, text) for i, text in enumerate(texts)]
    assignments, matrix = get_validated_clusters(
        spark, write_tables(tmp_path, posts=posts, sentiment_lexicon=SMALL_LEXICON)
    )
    distinct = {
        (vector.round(9).tobytes(), cluster)
        for vector, (_, cluster, _) in zip(matrix, assignments)
    }
    assert len(distinct) == 1285
    assert max(Counter(cluster for _, cluster in distinct).values()) <= 0.8 * 1285


@pytest.mark.parametrize("job", [logistic_classifier, cluster_negative_records])
def test_fit_raises_when_not_converged(spark, odd_dir, job):
    with pytest.raises(RuntimeError, match="within 1 iterations"):
        job(spark, odd_dir, max_iterations=1)


@pytest.mark.parametrize("distinct", [1, 4, 10, 13])
def test_cluster_count_is_capped_by_distinct_vector_count(spark, distinct):
    rows = [(i, [i % distinct], [1.0]) for i in range(3 * distinct)] + [(-1, [], [])]
    assignments = to_tuples(
        cluster_vectors(create_df(spark, rows, VECTOR_SCHEMA), distinct)
    )
    assert len(assignments) == 3 * distinct
    assert {cluster for _, cluster, _ in assignments} == set(range(min(distinct, 10)))
    assert (
        len({(post_id % distinct, cluster) for post_id, cluster, _ in assignments})
        == distinct
    )


def test_recovers_synthetic_topics(spark):
    rng = random.Random(9)
    topic_lemmas = {
        name: [f"{name}{letter}" for letter in "abcdefghij"]
        for name in ("rail", "food")
    }
    records = enumerate(["rail", "food"] * 150)
    rows = [
        (i, name, "Negative", lemma)
        for i, name in records
        for lemma in rng.choices(topic_lemmas[name], k=8)
    ]
    df = create_df(spark, rows, LEMMA_SCHEMA)
    dominant_topics = {
        row["dataset"]: row["lemmas"]
        for row in discover_topics(df, k=2).collect()
        if row["share"] > 0.8
    }
    assert {
        name: sorted(lemmas.split()) for name, lemmas in dominant_topics.items()
    } == topic_lemmas


def test_finds_rare_word_topic_regardless_of_partitioning(spark):
    rare_lemmas = [f"rare{letter}" for letter in "abcdefghij"]
    rows = [
        (i, "long", "Negative", spelled(word_index))
        for i in range(12)
        for word_index in range(5100)
    ]
    rows += [
        (i, "short", "Negative", lemma) for i in range(20, 30) for lemma in rare_lemmas
    ]
    rows += [(30, "short", "Negative", None)]
    topics_df = discover_topics(create_df(spark, rows, LEMMA_SCHEMA), k=2, passes=3)
    short_df = topics_df.filter("dataset = 'short'").select(
        "lemmas", "records", "share"
    )
    assert_same_rows(short_df, [(" ".join(rare_lemmas), 10, 10 / 11), ("", 1, 1 / 11)])
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(
            discover_topics(create_df(spark, rows[::-1], LEMMA_SCHEMA), k=2, passes=3),
            topics_df,
        )


def test_topic_shares_sum_to_one_and_topics_exclude_lexicon_words(spark, odd_dir):
    totals = defaultdict(float)
    rows = opinion_topics(spark, odd_dir).collect()
    assert (
        sum(row["records"] for row in rows)
        == run_job_sql("corpus_size", odd_dir)["trainable_rows"][0].as_py()
    )
    for row in rows:
        totals[row["dataset"], row["sentiment"]] += row["share"]
        assert not set(row["lemmas"].split()) & {word for word, *_ in LEXICON}
    assert {sentiment for _, sentiment in totals} == {"Positive", "Negative"}
    assert list(totals.values()) == pytest.approx([1.0] * len(totals))


@pytest.mark.parametrize(
    "job",
    [
        propagate_word_polarity,
        logistic_classifier,
        cluster_negative_records,
        opinion_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
