"""Parse uploaded CSV files, given as one ``(file_id, dataset, content)`` row per file, into records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from textmood.functions import csv_text
from textmood.operators.frames import unnest, with_struct_fields
from textmood.operators.records import drop_header_rows, drop_null_text

OK, EMPTY, MALFORMED = "ok", "empty", "malformed"


def ingest(uploads: DataFrame) -> DataFrame:
    """Parse correctly quoted files into valid ``(dataset, text, extra)`` rows, keeping duplicates.

    ``text`` is the first field. ``extra`` holds the remaining fields, truncated or padded to the header's width.
    """
    files = _split_into_lines(uploads).withColumn("width", size("names"))
    return _parse_valid_records(files, csv_text.split_fields(col("line")))


def ingest_by_line(uploads: DataFrame) -> DataFrame:
    """Parse files like :func:`ingest`, but treat each physical line as a record and reject no files.

    This matches the default behavior of Spark's CSV reader: a multiline quoted field is split into
    several records, and doubled quotes are not unescaped.
    """
    lines = struct(csv_text.split_lines(col("content")).alias("lines"))
    first_line = get("lines", 0)
    header = {
        "names": csv_text.split_line_fields(first_line),
        "width": csv_text.count_line_fields(first_line),
    }
    files = with_struct_fields(uploads, lines).withColumns(header)
    return _parse_valid_records(files, csv_text.split_line_fields(col("line")))


def with_status(uploads: DataFrame) -> DataFrame:
    """Add ``status``: ``malformed`` for invalid quoting, ``empty`` for no records, otherwise ``ok``."""
    return _split_into_lines(uploads).select(*uploads.columns, "status")


def inspect_files(uploads: DataFrame) -> DataFrame:
    """Return each file's status and, for readable files, the header and data quality metrics."""
    files = _split_into_lines(uploads).withColumn(
        "rows", transform(_data_lines(), csv_text.split_fields)
    )
    header = col("names")

    def count_rows_where(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter("rows", predicate)).cast("long")

    metrics = {
        "header": header[0],
        "width": size(header),
        "records": size("rows").cast("long"),
        "null_texts": count_rows_where(lambda fields: fields[0].isNull()),
        "header_repeats": count_rows_where(lambda fields: fields[0] == header[0]),
        "ragged": count_rows_where(lambda fields: size(fields) != size(header)),
    }
    metric_columns = [
        when(col("status") == OK, value).alias(name) for name, value in metrics.items()
    ]
    return files.select("file_id", "dataset", "status", *metric_columns)


def _split_into_lines(uploads: DataFrame) -> DataFrame:
    """Add each file's unparsed records (``lines``), header fields (``names``) and ``status``."""
    text = col("_normalized")
    normalized = uploads.withColumn(
        "_normalized", csv_text.normalize_file(col("content"))
    )
    lines = when(csv_text.is_well_quoted(text), csv_text.split_records(text))
    status = (
        when(size("lines") > 0, OK)
        .when(col("lines").isNull() & col("content").isNotNull(), MALFORMED)
        .otherwise(EMPTY)
    )
    return with_struct_fields(normalized, struct(lines.alias("lines"))).withColumns(
        {"names": csv_text.split_fields(get("lines", 0)), "status": status}
    )


def _data_lines() -> Column:
    return F.slice("lines", 2, size("lines"))


def _parse_valid_records(files: DataFrame, line_fields: Column) -> DataFrame:
    files_with_header = files.withColumn("text_header", col("names")[0])
    lines = unnest(
        files_with_header, ["dataset", "text_header", "width"], _data_lines(), "line"
    )
    extra_fields = transform(
        sequence(lit(1), col("width") - 1), lambda index: get("fields", index)
    )
    records = with_struct_fields(
        lines, struct(line_fields.alias("fields"))
    ).withColumns(
        {
            "text": col("fields")[0],
            "extra": when(col("width") > 1, extra_fields).otherwise(array()),
        }
    )
    valid_records = drop_header_rows(drop_null_text(records), col("text_header"))
    return valid_records.select("dataset", "text", "extra")
