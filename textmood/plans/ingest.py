"""Jobs that ingest raw uploads and posts into records and report on dropped data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textmood.operators import uploads
from textmood.operators.diagnostics import compute_record_funnel
from textmood.operators.records import dedup_records_with_counts
from textmood.plans.corpus import Corpus
from textmood.sources.csv_files import load_uploads
from textmood.sources.results import write_result
from textmood.sources.scratch import resolve_output_dir
from textmood.sources.tables import Tables


def ingest_csv_files(
    spark: SparkSession, data_dir: str, upload_dir: str | None = None
) -> DataFrame:
    """Parse uploaded CSV files into deduplicated records per dataset, skipping malformed files."""
    return uploads.ingest(load_uploads(Tables(spark, data_dir), upload_dir)).distinct()


def ingest_csv_by_line(
    spark: SparkSession, data_dir: str, upload_dir: str | None = None
) -> DataFrame:
    """Parse uploads leniently, one record per line, and deduplicate the records per dataset."""
    return uploads.ingest_by_line(
        load_uploads(Tables(spark, data_dir), upload_dir)
    ).distinct()


def validate_csv_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Report every upload's defects, and copy malformed and empty ones to ``output/quarantined_files``."""
    files_df = load_uploads(Tables(spark, data_dir), upload_dir)
    invalid_df = uploads.with_status(files_df).filter(col("status") != uploads.OK)
    write_result(invalid_df, resolve_output_dir(spark, output), "quarantined_files")
    return uploads.inspect_files(files_df)


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by dataset and text, dropping null texts and repeated header rows."""
    tables = Tables(spark, data_dir)
    return dedup_records_with_counts(tables["posts"], tables["datasets"])


def record_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows at every stage, from raw input to trainable records."""
    corpus = Corpus(spark, data_dir)
    return compute_record_funnel(
        corpus.tables["posts"], corpus.tables["datasets"], corpus.lexicon
    )
