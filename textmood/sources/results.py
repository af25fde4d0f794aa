"""Publish results as tables, human-readable reports per dataset, and CSV exports.

All writes go to fixed subdirectories of the output directory, which is never overwritten itself.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from textmood.session import run_concurrently
from textmood.sources.files import folder_writer, small_file_settings, write_table

# These options make Spark's CSV writer and reader preserve every character of a value.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": True},
    "csv": LOSSLESS_CSV_OPTIONS,
}
REPORT_FORMATS = tuple(_FORMAT_OPTIONS)

# Maps summary columns to their spreadsheet headers.
_SUMMARY_COLUMN_HEADERS = {
    "total_rows": "Total Rows",
    "positive_pct": "Positive Data",
    "negative_pct": "Negative Data",
    "trained_words": "Trained Words",
}


def write_result(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``output/name`` and read it back."""
    write_table(df, f"{output}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")


def write_results(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output: str,
    file_format: str = "parquet",
) -> None:
    """Overwrite multiple tables under ``output`` concurrently, in one of the ``REPORT_FORMATS``."""

    def write(name: str) -> None:
        tables[name].write.options(**_FORMAT_OPTIONS[file_format]).save(
            f"{output}/{name}", file_format, "overwrite"
        )

    run_concurrently(spark, [partial(write, name) for name in tables])


def write_summary_sheet(summary: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output/summary_sheet`` with the one-row summary as a single CSV file and read it back."""
    path = f"{output}/summary_sheet"
    sheet = summary.select(*_SUMMARY_COLUMN_HEADERS).withColumnsRenamed(
        _SUMMARY_COLUMN_HEADERS
    )
    sheet.coalesce(1).write.csv(path, mode="overwrite", header=True)
    return summary.sparkSession.read.csv(path, sheet.schema, header=True).toDF(
        *_SUMMARY_COLUMN_HEADERS
    )


def publish_reports(
    reports: Mapping[str, DataFrame],
    output: str,
    name: str,
    dynamic_overwrite: bool = False,
    file_format: str = "json",
) -> None:
    """Write reports partitioned by dataset and report, to ``output/name/dataset=D/report=R``.

    Overwrites all reports under ``name``, or with ``dynamic_overwrite``, only the partitions that receive rows.
    """
    tables = [df.withColumn("report", lit(report)) for report, df in reports.items()]
    if file_format == "json":
        # Null fields are omitted from JSON output, so all reports can be unioned into a single write.
        tables = [
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
        ]
    for index, report_df in enumerate(tables):
        with folder_writer(report_df, ["dataset", "report"]) as writer:
            if dynamic_overwrite:
                writer.option("partitionOverwriteMode", "dynamic")
            mode = "append" if index and not dynamic_overwrite else "overwrite"
            writer.options(**_FORMAT_OPTIONS[file_format]).save(
                f"{output}/{name}", file_format, mode
            )


def read_report(
    spark: SparkSession, output: str, name: str, report: str, schema: str
) -> DataFrame:
    """Read one report for all datasets under ``output/name``, returning ``dataset`` and the ``schema`` columns."""
    with small_file_settings(spark):
        published = spark.read.schema(f"{schema}, dataset string, report string").json(
            f"{output}/{name}"
        )
    report_df = published.filter(col("report") == report)
    # Spark stores an empty partition value as null.
    dataset = coalesce("dataset", lit("")).alias("dataset")
    return report_df.select(dataset, *report_df.drop("dataset", "report").columns)


def write_class_texts(scored: DataFrame, output: str) -> None:
    """Overwrite ``output/class_texts`` with the cleaned texts as CSV with headers, partitioned by sentiment."""
    texts = scored.select("post_id", "clean_text", "sentiment")
    writer = texts.write.options(
        **LOSSLESS_CSV_OPTIONS, partitionOverwriteMode="static"
    ).partitionBy("sentiment")
    writer.csv(f"{output}/class_texts", mode="overwrite")


def read_class_texts(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported texts as ``(post_id, sentiment, clean_text)``."""
    reader = spark.read.options(**LOSSLESS_CSV_OPTIONS).schema(
        "post_id bigint, clean_text string, sentiment string"
    )
    return reader.csv(f"{output}/class_texts").select(
        "post_id", "sentiment", "clean_text"
    )
