"""End-to-end jobs that read raw text and write reports, a classifier and a summary.

A rerun overwrites all outputs, even after an interrupted run. The corpus summary is written last.
"""

import json
import sys
from contextlib import redirect_stdout
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from textmood.functions.numbers import fingerprint
from textmood.functions.stop_words import STOP_WORDS
from textmood.operators.analysis import AnalysisResult, Settings, analyze
from textmood.operators.evaluation import is_correct
from textmood.operators.features import is_intercept
from textmood.operators.records import preview
from textmood.operators.scoring import SCORE_COLUMNS, score_documents
from textmood.operators.uploads import ingest
from textmood.plans.corpus import Corpus
from textmood.session import run_concurrently
from textmood.sources.csv_files import load_uploads, read_text_csv, extract_text_records
from textmood.sources.models import save_model
from textmood.sources.multi_line_csv import Dialect, read_multi_line_csv
from textmood.sources.results import (
    publish_reports,
    write_result,
    write_results,
    write_summary_sheet,
)
from textmood.sources.scratch import materialize, resolve_output_dir, scratch_scope

# For datasets of a few hundred texts whose reports are opened in a spreadsheet.
SMALL_DATASET_SETTINGS = Settings(
    cleaning="tidy",
    stop_words=(
        *[word for word in STOP_WORDS if word not in ("no", "not", "but")],
        "new",
        "thanks",
    ),
    training_gate=50,
    test_fraction=0.2,
    seed=7,
    max_terms=1000,
    report_format="csv",
)


def analyze_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Analyze all posts as one corpus, write every result as a table and return the summary row."""
    corpus = Corpus(spark, data_dir)
    records = corpus.records.select("post_id", "dataset", "text")
    return _analyze_ungrouped(
        corpus, records, "post_id", resolve_output_dir(spark, output), settings
    )


def analyze_csv_export(
    spark: SparkSession,
    data_dir: str,
    csv: str,
    output: str | None = None,
    text_column: str | None = None,
    separator: str = ",",
    escape: str = "\\",
    multi_line: bool = False,
    line_end: str | None = None,
    settings: Settings = Settings(),
    split_files: bool = False,
) -> DataFrame:
    """Analyze a CSV export of any size, with a header row, as one corpus; ``data_dir`` only needs the dictionaries.

    The summary is also written as a single CSV file in ``output/summary_sheet`` for use in spreadsheets.
    With ``multi_line``, Spark reads each file in one task. ``split_files`` parallelizes the read at several
    times the total compute cost, which is worthwhile when there are far more cores than files.
    """
    output = resolve_output_dir(spark, output)
    if multi_line and split_files:
        texts = extract_text_records(
            read_multi_line_csv(
                spark, csv, Dialect(separator, escape, line_end or "\n")
            ),
            text_column,
        )
    else:
        options = {"sep": separator, "escape": escape, "multiLine": multi_line}
        if line_end:
            options["lineSep"] = line_end
        texts = read_text_csv(spark, csv, text_column, **options)
    records = texts.select(fingerprint("*").alias("record_id"), "text")
    return write_summary_sheet(
        _analyze_ungrouped(
            Corpus(spark, data_dir), records, "record_id", output, settings
        ),
        output,
    )


def analyze_csv_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    upload_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Analyze each dataset's uploaded CSV files independently and return one summary row per dataset.

    Writes reports to ``output/reports/dataset=NAME`` and classifiers to ``output/model``. All datasets are
    processed together, so the number of Spark jobs does not grow with the number of datasets.
    """
    corpus = Corpus(spark, data_dir)
    output = resolve_output_dir(spark, output)
    uploads = load_uploads(corpus.tables, upload_dir)
    records = (
        ingest(uploads)
        .distinct()
        .select(fingerprint("*").alias("record_id"), "dataset", "text")
    )
    with scratch_scope(spark):
        scored = _store_scores(corpus, records, output, settings)
        _show_stages(scored)
        analysis = analyze(
            scored, corpus.lemmatizer, "record_id", ["dataset"], settings
        )
        dataset_summaries = (
            uploads.select("dataset")
            .distinct()
            .join(analysis.summary, "dataset", "left")
        )
        summary = write_result(
            dataset_summaries.fillna(0, ["total_rows", "trained_words"]),
            output,
            "summary",
        )
        _publish_analysis(analysis._replace(summary=summary), output, settings)
    return summary


def analyze_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Analyze each dataset's posts independently and return its class shares, top lemmas and classifier metrics.

    Writes reports to ``output/reports/dataset=NAME`` and classifiers with their settings to ``output/model``.
    """
    corpus = Corpus(spark, data_dir)
    output = resolve_output_dir(spark, output)
    with scratch_scope(spark):
        scored = _store_scores(
            corpus,
            corpus.records.select("post_id", "dataset", "text"),
            output,
            settings,
        )
        analysis = analyze(scored, corpus.lemmatizer, "post_id", ["dataset"], settings)
        analysis.reports["top_words"] = materialize(analysis.reports["top_words"])
        _publish_analysis(analysis, output, settings)
        return write_result(_build_overview(analysis), output, "summary")


def analyze_with_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Analyze each dataset with the small-dataset settings: tidy cleaning, a low training threshold, CSV reports."""
    return analyze_datasets(spark, data_dir, output, SMALL_DATASET_SETTINGS)


def _store_scores(
    corpus: Corpus, records: DataFrame, output: str, settings: Settings
) -> DataFrame:
    return write_result(
        score_documents(records, corpus.lexicon, settings.cleaning),
        output,
        "scored_records",
    )


def _store_model(analysis: AnalysisResult, output: str, settings: Settings) -> None:
    """Save the model and its settings, even if untrained (empty), so a previous run's model cannot be loaded."""
    model_with_settings = analysis.model.table.withColumn(
        "settings", lit(json.dumps(asdict(settings)))
    )
    save_model(replace(analysis.model, table=model_with_settings), output)


def _analyze_ungrouped(
    corpus: Corpus, records: DataFrame, id_column: str, output: str, settings: Settings
) -> DataFrame:
    spark = records.sparkSession
    with scratch_scope(spark):
        analysis = analyze(
            _store_scores(corpus, records, output, settings),
            corpus.lemmatizer,
            id_column,
            (),
            settings,
        )
        tables = analysis.reports | analysis.evaluation
        file_format = settings.report_format or "parquet"
        store_model = partial(_store_model, analysis, output, settings)
        run_concurrently(
            spark,
            [store_model, partial(write_results, spark, tables, output, file_format)],
        )
        return write_result(analysis.summary, output, "summary")


def _publish_analysis(
    analysis: AnalysisResult, output: str, settings: Settings
) -> None:
    _store_model(analysis, output, settings)
    reports = {"summary": analysis.summary, **analysis.reports, **analysis.evaluation}
    publish_reports(
        reports, output, "reports", file_format=settings.report_format or "json"
    )


def _build_overview(analysis: AnalysisResult) -> DataFrame:
    top_lemmas = sort_array(collect_list(struct("place", "lemma")))["lemma"].alias(
        "top_lemmas"
    )
    test_metrics = [
        count("*").alias("test_rows"),
        count_if(is_correct()).alias("correct"),
    ]
    return (
        analysis.summary.join(
            analysis.reports["top_words"].groupBy("dataset").agg(top_lemmas),
            "dataset",
            "left",
        )
        .join(
            analysis.model.counts.filter(is_intercept()).withColumnRenamed(
                "n", "train_rows"
            ),
            "dataset",
            "left",
        )
        .join(
            analysis.predictions.groupBy("dataset").agg(*test_metrics),
            "dataset",
            "left",
        )
        .select(
            *analysis.summary.drop("trained_words").columns,
            coalesce("top_lemmas", array()).alias("top_lemmas"),
            *[
                zeroifnull(name).alias(name)
                for name in ("train_rows", "test_rows", "trained_words", "correct")
            ],
        )
    )


def _show_stages(scored: DataFrame) -> None:
    """Print the raw, cleaned and scored versions of the same five records to stderr."""
    sample = scored.sparkSession.createDataFrame(
        preview(scored, order="record_id").toArrow()
    )
    with redirect_stdout(sys.stderr):
        for columns in (
            ["dataset", "text"],
            ["text", "clean_text"],
            ["clean_text", *SCORE_COLUMNS],
        ):
            sample.select(*columns).show(truncate=60)
