"""Tests that query plans scale to large inputs and that large-dictionary code paths return the same rows."""

import re
import threading
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_df,
    make_post,
    spelled,
    run_job_sql,
    to_tuples,
    write_tables,
)
from textmood.cli import discover_jobs
from textmood.operators import dictionary, frames, propagation
from textmood.operators.clouds import build_phrase_cloud
from textmood.operators.propagation import propagate_polarity
from textmood.operators.training import get_test_split
from textmood.plans.corpus import Corpus
from textmood.session import session_settings
from textmood.sources.scratch import materialize


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["score_records", "sentiment_phrases", "lemmatize_words", "translate_records"],
)
def test_text_is_shuffled_only_for_deduplication(spark, odd_dir, plan, name):
    plan_text = plan(discover_jobs()[name](spark, odd_dir))
    assert (
        len(re.findall(r"\) Exchange\nInput[^\n]*(text|post_id|min)#", plan_text)) == 1
    )
    assert not any(
        "Python" in operator or "Arrow" in operator
        for operator in parse_plan_operators(plan_text)
    )


@pytest.mark.parametrize("name", ["distinct_records", "repeat_weighted_shares"])
def test_counting_duplicates_does_not_reshuffle_text(spark, odd_dir, plan, name):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput([^\n]*)", plan(discover_jobs()[name](spark, odd_dir))
    )
    assert (
        sum(bool(re.search("(text|first)#", columns)) for columns in exchange_inputs)
        == 1
    )


@pytest.mark.parametrize("usual", [None, [], ["good"]])
def test_dictionary_join_avoids_skew_on_identical_token_lists(
    spark, monkeypatch, usual
):
    monkeypatch.setattr(dictionary, "INLINE_LIMIT_ROWS", 0)
    token_dict = dictionary.TokenDictionary(
        create_df(spark, [("good",)], "word string"), col("word"), lit(1)
    )
    tokens_df = create_df(
        spark, [(usual,)] * 2000 + [(["bad", "good"],)], "tokens array<string>"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rows = to_tuples(
            token_dict.look_up(tokens_df, col("tokens"), "entries").select(
                spark_partition_id(), "entries"
            )
        )
    assert max(Counter(partition for partition, _ in rows).values()) < 2001 / 4
    assert len(rows) == 2001 and [None, 1] in [entries for _, entries in rows]


@pytest.mark.parametrize(
    "name",
    ["extreme_records", "class_cloud_terms", "tag_sentiment", "sentiment_drivers"],
)
def test_score_filters_do_not_recompute_text_cleaning(spark, odd_dir, plan, name):
    assert plan(discover_jobs()[name](spark, odd_dir)).count("https?://") == 1


@pytest.mark.parametrize(
    "name",
    [
        "extreme_records",
        "sentiment_drivers",
        "top_words_custom_stops",
        "translation_trial",
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, odd_dir, plan, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan(discover_jobs()[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "dataset_keywords",
        "predict_test_records",
        "repeat_weighted_shares",
        "detect_language",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, odd_dir, plan, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_plan_operators(plan(discover_jobs()[name](spark, odd_dir)))
    )


def test_report_prunes_posts_scan_to_two_columns(spark, odd_dir, plan):
    assert "ReadSchema: struct<dataset:string,text:string>" in plan(
        discover_jobs()["sentiment_distribution"](spark, odd_dir)
    )


def test_holdout_filter_runs_before_deduplication(spark, odd_dir, plan):
    plan_text = plan(
        get_test_split(Corpus(spark, odd_dir).examples).select("post_id", "target")
    )
    assert plan_text.index("md5(") < plan_text.index(") Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "lemma_sentiment",
        "lexicon_coverage",
        "sentiment_drivers",
        "class_collocations",
        "translate_records",
    ],
)
def test_very_long_text_is_processed_in_linear_time(spark, tmp_path, name):
    """Any step that reprocessed the text for every token would take many minutes."""
    posts = [make_post(1, "Not very good cats, a cat and some mice. " * 20_000)]
    data_dir = write_tables(tmp_path, **build_edge_case_tables() | {"posts": posts})
    watchdog = threading.Timer(90, spark.sparkContext.cancelAllJobs)
    watchdog.start()
    try:
        assert_same_rows(
            discover_jobs()[name](spark, data_dir), run_job_sql(name, data_dir)
        )
    finally:
        watchdog.cancel()


@pytest.mark.parametrize(
    ("operator", "keys"),
    [
        pytest.param(
            lambda corpus: build_phrase_cloud(corpus.scored),
            {"word", "next"},
            id="phrases",
        ),
        pytest.param(
            lambda corpus: propagate_polarity(corpus.cleaned, corpus.lexicon, 2),
            {"word"},
            id="propagation",
        ),
    ],
)
def test_skew_join_splits_hot_key_across_tasks(
    spark, tmp_path, monkeypatch, capsys, operator, keys
):
    def execute_and_explain(df):
        df.collect()
        df.explain()
        return df

    posts = [make_post(i, f"good hot {spelled(i)} hot") for i in range(4000)]
    data_dir = write_tables(tmp_path, **build_edge_case_tables() | {"posts": posts})
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(
        propagation, "materialize", lambda df: materialize(execute_and_explain(df))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_join_conf):
        execute_and_explain(operator(Corpus(spark, data_dir)))
    assert keys <= set(
        re.findall(r"Join\(skew=true\) \[[^]]*?(\w+)#\d+\]", capsys.readouterr().out)
    )


def test_fits_broadcast_uses_measured_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 1000)
    assert frames.fits_broadcast(
        create_df(spark, [("x" * 900,), (None,)], "word string")
    )
    assert not frames.fits_broadcast(create_df(spark, [("é" * 900,)], "word string"))
    assert not frames.fits_broadcast(
        create_df(spark, [(["x" * 2000],)], "words array<string>")
    )


@pytest.mark.parametrize(
    "name",
    [
        "cloud_with_phrases",
        "dataset_keywords",
        "encode_labels",
        "lemma_sentiment",
        "merge_new_posts",
        "multilingual_sentiment",
        "per_dataset_models",
        "rescore_after_edits",
        "stream_word_counts",
        "tfidf_weights",
        "word_frequencies",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(dictionary, "INLINE_LIMIT_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            discover_jobs()[name](spark, odd_dir), run_job_sql(name, odd_dir)
        )
