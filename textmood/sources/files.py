"""Parquet writes committed with a success marker, and supporting file system helpers."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from textmood.session import session_settings

SUCCESS_MARKER = "_SUCCESS"

# Set explicitly on every write because cluster defaults may differ.
_FULL_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects via the JVM, as PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_table(df: DataFrame, path: str, by: Sequence[str] | None = None) -> None:
    """Write a Parquet table, overwriting any existing data, then write the success marker."""
    df.write.options(**_FULL_OVERWRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=by
    )


def append_files(df: DataFrame, folder: str, rows_per_file: int) -> None:
    """Append Parquet files to a folder, then write the success marker."""
    df.write.options(
        **_FULL_OVERWRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    ).parquet(folder, mode="append")


@contextmanager
def folder_writer(df: DataFrame, by: Sequence[str]) -> Iterator[DataFrameWriter]:
    """Yield a writer partitioned on ``by``. Small partitions get one file; very large ones are split."""
    # Writing many small partitions is slow due to per-folder overhead, so stop AQE coalescing them into one task.
    with session_settings(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        yield df.hint("rebalance", *by).write.options(
            **_FULL_OVERWRITE_OPTIONS
        ).partitionBy(*by)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for small files. The defaults use one task per file to list and one per 32 to read."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return session_settings(spark, settings)


def path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments from the file system root to ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a folder just written by this run for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths of the fully written tables directly under ``parent``."""
    paths = [f"{parent}/{name}" for name in list_names(spark, parent)]
    return [path for path in paths if is_complete(spark, path)]


class CreatedFolderTracker:
    """Track the folders created by a run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> None:
        """Track a folder that is about to be written, unless the path already exists."""
        if not exists(self._spark, path):
            self._paths.add(path)

    def release(self, path: str) -> None:
        """Delete a tracked folder. Untracked paths are ignored."""
        if path in self._paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)

    def release_all(self) -> None:
        """Delete all tracked folders."""
        for path in sorted(self._paths):
            self.release(path)
