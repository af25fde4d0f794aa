"""Clean and tokenize raw documents to build a training corpus.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

The table folder contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the full output
of the previous stage. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from textmood.llm.decontamination import drop_contaminated, split_items
from textmood.llm.inputs import prepare_for_python_workers, read_table
from textmood.llm.jaccard_join import drop_near_duplicates
from textmood.llm.jobs import tokenize_documents
from textmood.llm.line_dedup import drop_common_lines
from textmood.llm.quality_rules import DecisionList
from textmood.llm.rows import wrap_rows, unwrap_rows
from textmood.session import build_session
from textmood.sources.files import is_complete, write_table
from textmood.sources.scratch import resolve_output_dir, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base rules or the rules learned from ``labels``, including null and empty texts."""
    docs = prepare_for_python_workers(docs)
    return DecisionList.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and update ``n_chars``. Rows left empty are kept."""
    wrapped_df = wrap_rows(docs).select(
        "doc_id", "row.text", col("row").withField("text", lit("")).alias("row")
    )
    length_update = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unwrap_rows(drop_common_lines(wrapped_df), text=col("text"), **length_update)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(prepare_for_python_workers(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        prepare_for_python_workers(docs),
        split_items(read_table(spark, sf_dir, "benchmark")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and round-trip verification digests per row. Null and empty texts yield no tokens."""
    return tokenize_documents(prepare_for_python_workers(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to its own Parquet directory and reading it back.

    If ``output`` already contains completed stages, the run resumes from the first incomplete stage.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    resuming = True
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        resuming = resuming and is_complete(spark, path)
        if not resuming:
            with scratch_scope(spark):
                write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a clean, tokenised training corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
