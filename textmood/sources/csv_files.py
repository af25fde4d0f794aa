"""CSV sources: large exports with a shared schema, and folders of small uploads with varying schemas."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    element_at,
    get,
    least,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    when,
    xxhash64,
)

from textmood.operators.frames import repartition_for_parallelism
from textmood.operators.records import (
    normalize_text_column,
    drop_header_rows,
    drop_null_text,
)
from textmood.sources.files import folder_writer, small_file_settings, path_depth
from textmood.sources.tables import Tables

_WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}

# The folder name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_text_csv(
    spark: SparkSession, path: str, column: str | None = None, **options: object
) -> DataFrame:
    """Read deduplicated records from CSV files that share a header, with all columns as strings.

    ``options`` are passed to Spark's CSV reader. With ``multiLine``, each file is read by a single task, so
    read large multi-line files with :func:`~textmood.sources.multi_line_csv.read_multi_line_csv`.
    """
    return extract_text_records(
        spark.read.options(header=True, **options).csv(path), column
    )


def extract_text_records(df: DataFrame, column: str | None = None) -> DataFrame:
    """Return the distinct rows of a CSV table, using ``column`` (the first column by default) as ``text``.

    Rows whose text is null or repeats the header are dropped.
    """
    if not df.columns:
        return df.select(lit(None).cast("string").alias("text"))
    header = df.columns[0] if column is None else column
    return drop_header_rows(
        drop_null_text(normalize_text_column(df, column)), header
    ).distinct()


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``(file_id, dataset, file_name, uploaded_at, content)`` row per file under ``folder/DATASET/``.

    Each file is read whole, so use :func:`read_text_csv` for exports of many megabytes. Spark ignores
    names that start with a dot or an underscore. It lists zero-byte files but never opens them, so
    their ``content`` and ``uploaded_at`` are null.
    """
    with small_file_settings(spark):
        files_df = _with_file_metadata(
            spark.read.options(**_WHOLE_FILE_OPTIONS).format("text").load(folder)
        )
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    uploads_df = _to_upload_rows(files_df, folder)
    empty_files_df = _to_upload_rows(paths_df, folder).join(
        uploads_df, "file_id", "left_anti"
    )
    return uploads_df.unionByName(empty_files_df, allowMissingColumns=True)


def load_uploads(tables: Tables, folder: str | None = None) -> DataFrame:
    """Load uploads from ``folder`` if given, otherwise from the ``csv_files`` table."""
    return (
        read_upload_folder(tables.spark, folder)
        if folder
        else repartition_for_parallelism(tables["csv_files"])
    )


def watch_upload_folder(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream uploads with the schema of :func:`read_upload_folder`, passing ``options`` to Spark's file source."""
    files_df = (
        spark.readStream.options(**_WHOLE_FILE_OPTIONS, **options)
        .format("text")
        .load(folder)
    )
    return _to_upload_rows(_with_file_metadata(files_df), folder)


def write_upload_folder(uploads_df: DataFrame, folder: str) -> None:
    """Append each upload to ``folder/dataset=NAME`` as a separate file, then write the success marker."""
    # The writer appends a line separator to every file. Use CRLF, since LF would merge with a trailing CR.
    with folder_writer(uploads_df.select("dataset", "content"), ["dataset"]) as writer:
        writer.option("maxRecordsPerFile", 1).mode("append").text(
            folder, lineSep="\r\n"
        )


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    with_metadata_df = files_df.select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    )
    return with_metadata_df.toDF("path", "uploaded_at", "content")


def _to_upload_rows(files_df: DataFrame, folder: str) -> DataFrame:
    """Replace ``path`` with ``file_id``, ``file_name`` and ``dataset`` (the top-level subfolder of ``folder``)."""

    def percent_decode(segment: Column) -> Column:
        return url_decode(replace(segment, lit("+"), lit("%2B")))

    segments = split(regexp_replace("path", "^[^/]*(//[^/]*)?", ""), "/")
    top_dir = percent_decode(
        get(
            segments,
            least(
                lit(path_depth(files_df.sparkSession, folder) + 1), size(segments) - 2
            ),
        )
    )
    dataset = (
        when(top_dir == f"dataset={_HIVE_DEFAULT_PARTITION}", "")
        .when(
            top_dir.startswith("dataset="),
            percent_decode(regexp_replace(top_dir, "^dataset=", "")),
        )
        .otherwise(top_dir)
    )
    return files_df.select(
        xxhash64(segments).alias("file_id"),
        dataset.alias("dataset"),
        percent_decode(element_at(segments, -1)).alias("file_name"),
        *files_df.drop("path").columns,
    )
