"""Tests that streaming jobs match the batch results for any arrival order and across restarts."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import build_edge_case_tables
from tests.support import (
    SMALL_LEXICON,
    arrow_table,
    assert_same_rows,
    make_post,
    spelled,
    run_job_sql,
    to_tuples,
    write_tables,
)
from textmood.plans.corpus import Corpus
from textmood.sources.csv_files import watch_upload_folder
from textmood.streaming.posts import (
    HourlySentimentAggregator,
    ModelUpdater,
    PostClassifier,
    PostScorer,
    WordCounter,
    watch_posts,
)
from textmood.streaming.runs import stream_classify_posts, stream_score_posts
from textmood.streaming.uploads import UploadSummarizer

JOBS = {
    "stream_score_posts": PostScorer,
    "stream_hourly_sentiment": HourlySentimentAggregator,
    "stream_word_counts": WordCounter,
    "stream_update_model": ModelUpdater,
    "stream_classify_posts": lambda corpus, output: PostClassifier(
        corpus, output, corpus.model
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def small_corpus(spark, tmp_path):
    return Corpus(
        spark, write_tables(tmp_path / "tables", sentiment_lexicon=SMALL_LEXICON)
    )


def write_input_batch(input_dir, posts):
    pq.write_table(
        arrow_table(posts, "posts"), input_dir / f"{len(os.listdir(input_dir))}.parquet"
    )


def inject_failure_before_commit(job):
    """Make a job fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_apply_batch = job.apply_batch

    def apply_and_fail(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    job.apply_batch = apply_and_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_with_restart_matches_batch_result(
    spark, odd_dir, inbox, output, name
):
    corpus = Corpus(spark, odd_dir)
    posts = build_edge_case_tables()["posts"]
    random.Random(10).shuffle(posts)
    stream_df = watch_posts(spark, str(inbox), maxFilesPerTrigger=1)

    write_input_batch(inbox, posts[:100])
    JOBS[name](corpus, output).catch_up(stream_df)
    write_input_batch(inbox, posts[50:1500])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        inject_failure_before_commit(JOBS[name](corpus, output)).catch_up(stream_df)
    write_input_batch(inbox, posts[1000:] + posts[:100])

    restarted_job = JOBS[name](corpus, output)
    restarted_job.catch_up(stream_df)
    assert_same_rows(restarted_job.result(), run_job_sql(name, odd_dir))


def test_model_is_trained_once_threshold_is_exceeded_and_includes_earlier_posts(
    spark, small_corpus, inbox, output
):
    posts = [
        make_post(i, f"{'good' if i % 2 else 'bad'} {spelled(i)}") for i in range(201)
    ]
    job = ModelUpdater(small_corpus, output)
    write_input_batch(inbox, posts[:200])
    job.catch_up(watch_posts(spark, str(inbox)))
    assert job.model() is None and job.result().isEmpty()

    write_input_batch(inbox, posts[200:])
    job.catch_up(watch_posts(spark, str(inbox)))
    full_data_dir = write_tables(
        inbox.parent / "all", posts=posts, sentiment_lexicon=SMALL_LEXICON
    )
    assert_same_rows(job.result(), run_job_sql("fit_naive_bayes", full_data_dir))


def test_backfill_preserves_inbox_posts_and_is_idempotent(spark, tmp_path, inbox):
    write_input_batch(inbox, [make_post(1, "good")])
    data_dir = write_tables(
        tmp_path / "tables",
        posts=[make_post(2, "bad"), make_post(3, "")],
        sentiment_lexicon=SMALL_LEXICON,
    )
    for _ in range(2):
        result_df = stream_score_posts(spark, data_dir, str(tmp_path)).select(
            "post_id", "sentiment"
        )
        assert_same_rows(result_df, [(1, "Positive"), (2, "Negative"), (3, "Neutral")])
    assert len(os.listdir(tmp_path / "table")) == 3


def test_multi_file_archive_is_streamed_in_place_with_configured_state_partitions(
    spark, tmp_path, output
):
    source_dir = write_tables(tmp_path / "small", sentiment_lexicon=SMALL_LEXICON)
    archive_dir = tmp_path / "tables" / "posts.parquet"
    shutil.copytree(
        source_dir, archive_dir.parent, ignore=shutil.ignore_patterns(archive_dir.name)
    )
    archive_dir.mkdir()
    for post_id in (1, 2, 1):
        write_input_batch(archive_dir, [make_post(post_id, "good")])
    assert (
        stream_score_posts(spark, str(archive_dir.parent), output, partitions=3).count()
        == 2
    )
    assert sorted(os.listdir(output)) == ["checkpoint", "table"]
    assert len(os.listdir(f"{output}/table")) == 3
    assert sorted(filter(str.isdigit, os.listdir(f"{output}/checkpoint/state/0"))) == [
        "0",
        "1",
        "2",
    ]


@pytest.mark.parametrize("job", [PostScorer, HourlySentimentAggregator])
def test_redelivered_posts_are_deduplicated_without_python_udfs(
    spark, small_corpus, inbox, output, capsys, job
):
    job(small_corpus, output).select_new(watch_posts(spark, str(inbox))).explain()
    plan_text = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan_text and "Arrow" not in plan_text


def test_restarted_classifier_reuses_model_after_archive_grows(
    spark, tmp_path, inbox, output
):
    posts = [
        make_post(i, f"{'good tea' if i % 2 else 'bad'} {spelled(i)}")
        for i in range(300)
    ]
    extended_posts = posts + [
        make_post(i, f"bad tea {spelled(i)}") for i in range(300, 3000)
    ]
    for post_id, archived_posts in enumerate([posts, extended_posts]):
        data_dir = write_tables(
            tmp_path / "tables", posts=archived_posts, sentiment_lexicon=SMALL_LEXICON
        )
        write_input_batch(inbox, [make_post(post_id, "tea")])
        result_df = stream_classify_posts(spark, data_dir, output, str(inbox))
    first, second = to_tuples(result_df.select("prediction", "probability"))
    assert first == second and first[0] == 1


def test_upload_stream_continues_after_malformed_files(
    spark, small_corpus, inbox, output
):
    # Synthetic uploads; the second is deliberately truncated.
    contents = ["text\ngood\ngood\n", 'text\n"bad', "\n", "body\r\ngood\r\nbad\r\n"]
    expected_summaries = [(1, 100.0, 0.0)] * 3 + [(2, 50.0, 50.0)]
    (inbox / "shop").mkdir()
    job = UploadSummarizer(small_corpus, output, partitions=2)
    query = job.start(watch_upload_folder(spark, str(inbox)), every="100 milliseconds")
    try:
        for i, (content, expected) in enumerate(zip(contents, expected_summaries)):
            staging_file = inbox / "shop" / f".{i}"
            staging_file.write_bytes(content.encode())
            staging_file.rename(inbox / "shop" / f"{i}.csv")
            query.processAllAvailable()
            assert to_tuples(job.result()) == [("shop", *expected)]
    finally:
        query.stop()
