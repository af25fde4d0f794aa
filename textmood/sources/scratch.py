"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from textmood.session import session_settings
from textmood.sources.files import CreatedFolderTracker, delete_on_exit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_OPEN_FILES = 32

_scratch_scope: ContextVar[CreatedFolderTracker | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="textmood-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/textmood-{purpose}-{uuid.uuid4().hex}"
    )
    if (scope := _scratch_scope.get()) is not None:
        scope.claim(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, truncating its lineage.

    Unlike a cache, the copy survives executor loss, and downstream reads benefit from column pruning.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return _read_back_parquet(df, path)


def materialize_by(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``column`` to enable partition pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    # Without concurrent file writers, each task would have to buffer and sort all its rows first.
    with session_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        df.write.parquet(path, partitionBy=column)
    return _read_back_parquet(df, path).select(*df.columns)


def keeping_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its larger intermediate tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        path = new_scratch_path(spark, "table")
        with scratch_scope(spark):
            result = job(spark, *args, **kwargs)
            result.write.parquet(path)
        return _read_back_parquet(result, path)

    return wrapper


def _read_back_parquet(df: DataFrame, path: str) -> DataFrame:
    if _scratch_scope.get() is None:
        delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id column. The result is materialized so that task retries cannot change the ids."""
    return materialize(df.withColumn(id_column, monotonically_increasing_id()))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    DataFrames that read from them must be consumed inside the block. Outside any scope, intermediate tables
    are retained until the application ends.
    """
    tracker = CreatedFolderTracker(spark)
    token = _scratch_scope.set(tracker)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        tracker.release_all()


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, defaulting to a new scratch path."""
    return output.rstrip("/") if output else new_scratch_path(spark, "output")
