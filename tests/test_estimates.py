"""Tests that the approximate jobs stay within their error bounds of the exact results."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, run_job_sql, to_tuples
from textmood.operators.estimates import estimate_frequent_lemmas
from textmood.plans import estimates


@pytest.fixture(params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_corpus_size(spark, data_dir):
    exact = defaultdict(lambda: (set(), set()), {("all", "all"): (set(), set())})
    for record in run_job_sql("cleaned_records", data_dir).to_pylist():
        for texts, terms in (exact["dataset", record["dataset"]], exact["all", "all"]):
            texts.add(record["text"])
            terms.update(re.findall(r"\w\w+", record["clean_text"].lower()))

    actual = {
        (level, name): sizes
        for level, name, *sizes in to_tuples(
            estimates.approx_corpus_size(spark, data_dir)
        )
    }
    assert actual == {
        group: pytest.approx(list(map(len, sets)), rel=0.05, abs=2)
        for group, sets in exact.items()
    }


def assert_frequent(actual, exact):
    total = sum(exact.values())
    assert {lemma for lemma, n in exact.items() if n >= total / 1000} <= {
        lemma for lemma, *_ in actual
    }
    for lemma, n, reported_total in actual:
        assert reported_total == total
        assert exact[lemma] >= total / 2000 >= abs(n - exact[lemma])


def test_frequent_words(spark, data_dir):
    exact = {
        lemma: n
        for lemma, n, *_ in to_tuples(run_job_sql("word_frequencies", data_dir))
    }
    assert_frequent(to_tuples(estimates.approx_frequent_words(spark, data_dir)), exact)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    lemma = (
        when(id_col % 1000 == 0, "edge")
        .when(id_col % 7 == 0, "hot")
        .otherwise(id_col.cast("string"))
    )
    lemmas_df = spark.range(400_000).select(lemma.alias("lemma"))
    exact = Counter(
        "edge" if i % 1000 == 0 else "hot" if i % 7 == 0 else str(i)
        for i in range(400_000)
    )
    assert_frequent(to_tuples(estimate_frequent_lemmas(lemmas_df)), exact)


def test_score_quantiles(spark, data_dir):
    scores = defaultdict(list)
    for record in run_job_sql("score_records", data_dir).to_pylist():
        for measure in ("polarity", "subjectivity"):
            scores[record["dataset"], measure].append(record[measure])

    actual = to_tuples(estimates.approx_score_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(scores)
    for dataset, measure, percentile, value in actual:
        sorted_scores = sorted(scores[dataset, measure])
        min_rank = max(math.floor((percentile - 1) / 100 * len(sorted_scores)), 1)
        max_rank = math.ceil((percentile + 1) / 100 * len(sorted_scores))
        assert any(
            abs(value - score) <= 1e-6
            for score in sorted_scores[min_rank - 1 : max_rank]
        )


def test_sampled_shares(spark, data_dir):
    exact = Counter(run_job_sql("score_records", data_dir)["sentiment"].to_pylist())
    actual = to_tuples(estimates.sampled_sentiment_shares(spark, data_dir))
    assert len(actual) == (3 if exact else 0)
    assert_same_rows(estimates.sampled_sentiment_shares(spark, data_dir), actual)
    for sentiment, n, sample_size, pct, margin in actual:
        assert sample_size == sum(row[1] for row in actual)
        assert (
            abs(sample_size - exact.total() / 10) <= 1.5 * math.sqrt(exact.total()) + 1
        )
        assert abs(pct - 100 * exact[sentiment] / exact.total()) <= 250 / math.sqrt(
            sample_size
        )
        assert (pct, margin) == pytest.approx(
            (100 * n / sample_size, 1.96 * math.sqrt(pct * (100 - pct) / sample_size))
        )
