"""Run streaming jobs over all available data, from a directory of new files or from the archived tables.

With an ``inbox``, a run processes only the files that earlier runs with the same ``output`` have not seen,
which suits scheduled jobs. Without one, the archive is replayed in several batches: a multi-file posts table
is read in place, and anything else is staged in ``output/inbox``. In both cases a rerun resumes from the
checkpoint. ``partitions`` sets the number of state partitions for a new stream; 0 uses the session default.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textmood.operators.frames import create_empty_df
from textmood.plans.corpus import Corpus
from textmood.sources.csv_files import watch_upload_folder, write_upload_folder
from textmood.sources.files import append_files, is_complete, small_file_settings
from textmood.sources.models import MAX_RETAINED_MODELS, load_or_fit
from textmood.sources.scratch import resolve_output_dir
from textmood.streaming.job import StreamJob
from textmood.streaming.posts import (
    HourlySentimentAggregator,
    ModelUpdater,
    PostClassifier,
    PostScorer,
    WordCounter,
    watch_posts,
)
from textmood.streaming.uploads import UploadSummarizer

ARCHIVE_BATCHES = 3

# Maximum files per micro-batch, which limits the work that must be redone after an interruption.
FILES_PER_BATCH = 100_000


def run_posts_stream(job: StreamJob, inbox: str | None = None) -> DataFrame:
    """Run a streaming job on the posts in ``inbox``, or on the archive if unset, and return its result."""
    if inbox:
        return _process_available_files(job, watch_posts, inbox, FILES_PER_BATCH)
    inbox = f"{job.output}/inbox"
    archive = job.corpus.tables["posts"]
    if not is_complete(job.spark, inbox):
        if (num_files := len(archive.inputFiles())) > 1:
            return _process_available_files(
                job,
                watch_posts,
                job.corpus.tables.path("posts"),
                num_files / ARCHIVE_BATCHES,
            )
        target_num_files = ARCHIVE_BATCHES * job.spark.sparkContext.defaultParallelism
        append_files(
            archive, inbox, rows_per_file=math.ceil(archive.count() / target_num_files)
        )
    staged_files = job.spark.read.schema(archive.schema).parquet(inbox).inputFiles()
    return _process_available_files(
        job, watch_posts, inbox, len(staged_files) / ARCHIVE_BATCHES
    )


def run_uploads_stream(job: StreamJob, inbox: str | None = None) -> DataFrame:
    """Run a streaming job on the CSV files in ``inbox``, or on the archive if unset, and return its result."""
    if inbox:
        return _process_available_files(
            job, watch_upload_folder, inbox, FILES_PER_BATCH
        )
    inbox = f"{job.output}/inbox"
    archive = job.corpus.tables["csv_files"]
    if not is_complete(job.spark, inbox):
        write_upload_folder(archive, inbox)
    return _process_available_files(
        job, watch_upload_folder, inbox, archive.count() / ARCHIVE_BATCHES
    )


def _process_available_files(
    job: StreamJob,
    read_stream: Callable[..., DataFrame],
    inbox: str,
    files_per_batch: float,
) -> DataFrame:
    batch_size = min(max(math.ceil(files_per_batch), 1), FILES_PER_BATCH)
    with small_file_settings(job.spark):
        job.catch_up(read_stream(job.spark, inbox, maxFilesPerTrigger=batch_size))
    return job.result()


def stream_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Stream the CSV uploads, updating each dataset's row count and class shares."""
    return run_uploads_stream(
        UploadSummarizer(
            Corpus(spark, data_dir), resolve_output_dir(spark, output), partitions
        ),
        inbox,
    )


def stream_score_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Stream the posts, appending each post's cleaned text and scores to a table exactly once."""
    return run_posts_stream(
        PostScorer(
            Corpus(spark, data_dir), resolve_output_dir(spark, output), partitions
        ),
        inbox,
    )


def stream_hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Stream the posts, updating class counts and mean polarity per dataset and event-time hour."""
    return run_posts_stream(
        HourlySentimentAggregator(
            Corpus(spark, data_dir), resolve_output_dir(spark, output), partitions
        ),
        inbox,
    )


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Stream the posts, updating lemma counts per class over the deduplicated texts."""
    return run_posts_stream(
        WordCounter(
            Corpus(spark, data_dir), resolve_output_dir(spark, output), partitions
        ),
        inbox,
    )


def stream_classify_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Stream the posts and append the saved model's prediction for each. The model is fitted only on the first run."""
    corpus = Corpus(spark, data_dir)
    output = resolve_output_dir(spark, output)
    model, _ = load_or_fit(spark, output, lambda: corpus.model)
    if not model.is_trained:
        return create_empty_df(spark, PostClassifier.schema)
    return run_posts_stream(PostClassifier(corpus, output, model, partitions), inbox)


def stream_update_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    partitions: int = 0,
    keep_models: int = MAX_RETAINED_MODELS,
) -> DataFrame:
    """Stream the posts, incrementally training the saved classifier on each micro-batch."""
    job = ModelUpdater(
        Corpus(spark, data_dir),
        resolve_output_dir(spark, output),
        partitions,
        keep_models,
    )
    return run_posts_stream(job, inbox)
