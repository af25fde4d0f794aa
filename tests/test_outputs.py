"""Tests for persisted job outputs and how reruns affect them."""

import json
import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.odd_tables import LEXICON, build_edge_case_tables
from tests.support import (
    BASE_TIMESTAMP,
    SMALL_LEXICON,
    assert_same_rows,
    make_post,
    spelled,
    run_job_sql,
    to_tuples,
    write_tables,
)
from textmood.operators.analysis import Settings, analyze
from textmood.operators.features import vocabulary_size
from textmood.operators.naive_bayes import NaiveBayes
from textmood.plans import (
    analysis,
    classifier,
    incremental,
    lexicon,
    reports,
    scores,
    words,
)
from textmood.plans.corpus import Corpus
from textmood.sources.files import list_names
from textmood.sources.keyed_table import KeyedTable
from textmood.sources.models import (
    load_model,
    load_or_fit,
    find_latest_model_folder,
    save_model,
)
from textmood.sources.results import read_report
from textmood.sources.scratch import get_checkpoint_dir


def make_sentiment_texts(count):
    return [f"{'good' if i % 3 else 'bad'} {spelled(i)}" for i in range(count)]


def write_post_tables(data_dir, texts):
    posts = [make_post(i, text) for i, text in enumerate(texts)]
    return write_tables(data_dir, posts=posts, sentiment_lexicon=SMALL_LEXICON)


def read_published_report(output, dataset, report):
    files = Path(output, "reports", f"dataset={dataset}", f"report={report}").glob(
        "*.json"
    )
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_corpus_analysis_writes_all_outputs_and_overwrites_on_rerun(
    spark, odd_dir, tmp_path, output
):
    analysis.analyze_corpus(spark, odd_dir, output)
    job_by_table = {
        "scored_records": "score_records",
        "class_shares": "sentiment_distribution",
        "cloud_terms": "class_cloud_terms",
        "confusion_cells": "confusion_cells",
        "roc_points": "roc_points",
    }
    for table, job_name in job_by_table.items():
        expected = run_job_sql(job_name, odd_dir)
        assert_same_rows(
            spark.read.parquet(f"{output}/{table}").select(*expected.column_names),
            expected,
        )
    top_words = [
        (rank, lemma, n)
        for lemma, n, _, rank in to_tuples(run_job_sql("word_frequencies", odd_dir))
        if rank <= 10
    ]
    assert_same_rows(spark.read.parquet(f"{output}/top_words"), top_words)
    assert_same_rows(
        load_model(spark, output).likelihoods(), run_job_sql("fit_naive_bayes", odd_dir)
    )
    auc_scores = dict(to_tuples(spark.read.parquet(f"{output}/roc_auc")))
    assert auc_scores["prediction"] == pytest.approx(
        run_job_sql("train_and_evaluate", odd_dir)["auc"][0].as_py()
    )

    summary = analysis.analyze_corpus(
        spark,
        write_post_tables(tmp_path / "small", ["good!", "good?", "", "bad"]),
        output,
    )
    assert to_tuples(summary) == [(4, 50.0, 25.0, 0)]
    assert load_model(spark, output) is None
    for table in ("confusion_cells", "roc_points", "roc_auc"):
        assert spark.read.parquet(f"{output}/{table}").isEmpty()


def test_dataset_analysis_partitions_by_dataset_and_overwrites_on_rerun(
    spark, tmp_path, output
):
    def run_analysis(subdir, csv_by_dataset):
        files = [
            (i, name, "export.csv", BASE_TIMESTAMP, content)
            for i, (name, content) in enumerate(csv_by_dataset.items())
        ]
        data_dir = write_tables(
            tmp_path / subdir, csv_files=files, sentiment_lexicon=SMALL_LEXICON
        )
        return {
            row["dataset"]: row
            for row in analysis.analyze_csv_datasets(spark, data_dir, output).collect()
        }

    summary = run_analysis(
        "first",
        {
            "large": "\n".join(["text", *make_sentiment_texts(300)]),
            "small": "text\ngood\nbad",
            "none": None,
        },
    )
    base_reports = {
        "class_shares",
        "score_points",
        "top_words",
        "cloud_terms",
        "summary",
    }
    expected = {
        "large": base_reports | {"confusion_cells", "roc_points", "roc_auc"},
        "small": base_reports,
        "none": {"summary"},
    }
    for dataset, report_names in expected.items():
        assert set(os.listdir(f"{output}/reports/dataset={dataset}")) == {
            f"report={name}" for name in report_names
        }
    assert read_published_report(output, "small", "summary") == [
        {
            "total_rows": 2,
            "positive_pct": 50.0,
            "negative_pct": 50.0,
            "trained_words": 0,
        }
    ]

    posts_dir = write_post_tables(tmp_path / "as_posts", make_sentiment_texts(300))
    schema = "actual int, predicted int, cell string, n bigint, pct double"
    confusion_df = read_report(spark, output, "reports", "confusion_cells", schema)
    assert_same_rows(
        confusion_df.drop("dataset"), run_job_sql("confusion_cells", posts_dir)
    )
    model = load_model(spark, output, ("dataset",))
    assert_same_rows(
        model.likelihoods().drop("dataset"), run_job_sql("fit_naive_bayes", posts_dir)
    )
    assert to_tuples(vocabulary_size(model.table, ["dataset"])) == [
        ("large", summary["large"]["trained_words"])
    ]

    run_analysis("second", {"small": "text\ngood"})
    assert [
        name for name in os.listdir(f"{output}/reports") if name.startswith("dataset")
    ] == ["dataset=small"]
    assert load_model(spark, output, ("dataset",)) is None


def test_analysis_applies_custom_settings(spark, tmp_path):
    corpus = Corpus(spark, write_post_tables(tmp_path, make_sentiment_texts(30)))
    settings = Settings(
        stop_words=["good"],
        top_words=1,
        cloud_size=2,
        training_gate=29,
        test_fraction=0,
        max_terms=3,
    )
    result = analyze(corpus.scored, corpus.lemmatizer, "post_id", settings=settings)
    assert to_tuples(result.reports["top_words"]) == [(1, "bad", 10)]
    assert result.reports["cloud_terms"].count() == 4
    assert result.model.class_sizes == [10, 20]
    assert to_tuples(result.summary) == [(30, 66.7, 33.3, 3)]


def test_dataset_analysis_previews_five_rows_per_stage_on_stderr(
    spark, odd_dir, capsys
):
    analysis.analyze_csv_datasets(spark, odd_dir)
    captured = capsys.readouterr()
    assert not captured.out
    assert sum(line.startswith("|") for line in captured.err.split("\n")) == 3 * (1 + 5)


@pytest.mark.parametrize(("records", "trained"), [(200, False), (201, True)])
def test_training_requires_more_than_200_non_neutral_records(
    spark, tmp_path, output, records, trained
):
    data_dir = write_post_tables(
        tmp_path / "in", [*make_sentiment_texts(records), "no opinion"]
    )
    actual = classifier.train_and_evaluate(spark, data_dir, output)
    assert_same_rows(actual, run_job_sql("train_and_evaluate", data_dir))
    assert (
        actual.first()["trained"]
        == os.path.exists(output)
        == (load_model(spark, output) is not None)
        == trained
    )


def test_loaded_model_predictions_exactly_match_fitted_model(spark, odd_dir, output):
    rows = sorted(to_tuples(classifier.load_or_fit_model(spark, odd_dir, output)))
    fitted, loaded = (
        [(row[1], *row[3:]) for row in rows if row[2] == source]
        for source in ("fitted", "loaded")
    )
    assert fitted == loaded != []


def test_partially_written_model_is_treated_as_missing(spark, odd_dir, output):
    Path(output, "model", "0").mkdir(parents=True)
    Path(output, "model", "0", "part-0.parquet").write_text("cut off on purpose")
    assert (
        load_or_fit(spark, output, lambda: Corpus(spark, odd_dir).model)[1] == "fitted"
    )
    assert (
        load_or_fit(spark, output, lambda: pytest.fail("fitted again"))[1] == "loaded"
    )


def test_failed_save_keeps_previous_model_and_version_count_is_bounded(
    spark, odd_dir, output
):
    model = Corpus(spark, odd_dir).model
    for alpha in (1.0, 2.0, 3.0):
        save_model(NaiveBayes.from_counts(model.counts, alpha=alpha), output)
    with pytest.raises(Exception, match="stopped on purpose"):
        save_model(
            NaiveBayes(
                model.table.withColumn(
                    "n", raise_error("stopped on purpose").cast("long")
                )
            ),
            output,
        )
    assert load_model(spark, output).table.first()["alpha"] == 3.0
    assert sorted(os.listdir(f"{output}/model")) == ["0", "1"]


def test_weekly_models_can_be_applied_independently(spark, tmp_path, output):
    arrival_times = [BASE_TIMESTAMP] * 201 + [BASE_TIMESTAMP + timedelta(days=20)] * 3
    posts = [
        make_post(i, text, received_at=arrival_times[i])
        for i, text in enumerate(make_sentiment_texts(204))
    ]
    data_dir = write_tables(tmp_path, posts=posts, sentiment_lexicon=SMALL_LEXICON)
    weekly_df = classifier.retrain_model_weekly(spark, data_dir, output)
    assert_same_rows(
        weekly_df,
        [
            (date(2025, 3, 3), 201, 0, 0, None, None),
            (date(2025, 3, 17), 3, 201, 203, 3, 3),
        ],
    )

    new_dir = write_tables(
        tmp_path / "new",
        posts=[
            make_post(1, "Bad, bad tea"),
            make_post(1, "Bad, bad tea"),
            make_post(2, "good"),
        ],
    )
    actual = classifier.classify_table(spark, new_dir, f"{output}/weeks/2025-03-17")
    assert_same_rows(
        actual.select("known_terms", "unknown_terms", "prediction"),
        [(1, 1, 0), (1, 1, 0), (1, 0, 1)],
    )
    with pytest.raises(FileNotFoundError):
        classifier.classify_table(spark, new_dir, f"{output}/weeks/2025-03-03")


def test_settings_apply_to_output_files_and_checkpoints_are_cleaned_up(
    spark, tmp_path, output
):
    data_dir = write_post_tables(tmp_path / "in", make_sentiment_texts(60))
    checkpoints_before = list_names(spark, get_checkpoint_dir(spark))
    analysis.analyze_with_settings(spark, data_dir, output)
    (csv_file,) = Path(output).glob("reports/dataset=shop/report=top_words/*.csv")
    assert csv_file.read_text().startswith('"place","lemma","n"\n"1","good","40"\n')
    assert len(list(Path(output).glob("reports/dataset=shop/*/*.csv"))) == 8
    assert (
        json.loads(load_model(spark, output, ("dataset",)).table.first()["settings"])[
            "seed"
        ]
        == 7
    )

    analysis.analyze_datasets(spark, data_dir, output)
    assert (
        not list(Path(output).glob("reports/*/*/*.csv"))
        and load_model(spark, output, ("dataset",)) is None
    )
    assert list_names(spark, get_checkpoint_dir(spark)) == checkpoints_before


def test_models_for_large_datasets_are_partitioned_by_dataset(spark, odd_dir, output):
    comparison_df = classifier.per_dataset_models(spark, odd_dir, output).filter(
        "trained_words > 0"
    )
    vocabulary_sizes_df = vocabulary_size(
        load_model(spark, output, ("dataset",)).table, ["dataset"]
    )
    assert os.path.isdir(f"{find_latest_model_folder(spark, output)}/dataset=shop")
    assert_same_rows(
        vocabulary_sizes_df, comparison_df.select("dataset", "trained_words")
    )


def test_two_reports_can_share_output_directory(spark, odd_dir, output):
    shares_df = reports.sentiment_report(spark, odd_dir, output)
    top_words_df = words.top_words_report(spark, odd_dir, output)
    cases = [
        ("sentiment_report", "class_shares", shares_df),
        ("top_words_report", "top_words", top_words_df),
    ]
    for name, report, expected in cases:
        assert_same_rows(
            read_report(
                spark, output, name, report, expected.drop("dataset").schema.toDDL()
            ),
            expected,
        )


def test_refresh_overwrites_only_changed_dataset_partitions(spark, tmp_path, output):
    cutoff = BASE_TIMESTAMP + timedelta(days=9)
    posts = [make_post(1, "good", "quiet"), make_post(2, "good", "busy")]
    posts += [make_post(3, "bad", "busy", cutoff), make_post(4, "bad", "new", cutoff)]
    data_dir = write_tables(
        tmp_path / "in", posts=posts, sentiment_lexicon=SMALL_LEXICON
    )
    initial_rows = to_tuples(
        incremental.republish_results(spark, data_dir, output, cutoff.isoformat())
    )
    files_before = sorted(Path(output).glob("sentiment_report/dataset=quiet/*/*"))

    incremental.refresh_shares(
        Corpus(spark, data_dir), output, cutoff.isoformat(), run=2
    )
    assert (
        sorted(Path(output).glob("sentiment_report/dataset=quiet/*/*"))
        == files_before
        != []
    )
    assert_same_rows(incremental.read_published_shares(spark, output), initial_rows)
    assert {(row[0], row[-1]) for row in initial_rows} == {
        ("quiet", 1),
        ("busy", 2),
        ("new", 2),
    }

    refreshed_df = incremental.refresh_results(
        spark, data_dir, output, cutoff.isoformat()
    )
    assert {(row[0], row[-1]) for row in to_tuples(refreshed_df)} == {
        ("quiet", 1),
        ("busy", 3),
        ("new", 3),
    }


def test_export_writes_headers_and_removes_stale_class_partitions(
    spark, tmp_path, output
):
    scores.export_class_texts(
        spark, write_post_tables(tmp_path / "first", ["good", "bad"]), output
    )
    actual = scores.export_class_texts(
        spark, write_post_tables(tmp_path / "second", ["good\rday\x85too"]), output
    )
    assert to_tuples(actual) == [(0, "Positive", "good\rday\x85too")]
    (file,) = Path(output).glob("class_texts/*/*.csv")
    assert file.read_bytes().startswith(b'"post_id","clean_text"\n')


def test_rejected_edits_are_quarantined_exactly_once(spark, odd_dir, output):
    lexicon.validate_lexicon_edits(spark, odd_dir, output)
    rejected = [
        row
        for row in to_tuples(run_job_sql("validate_lexicon_edits", odd_dir))
        if row[2] != "ok"
    ]
    assert {verdict for *_, verdict in rejected} == {
        "bad_word",
        "bad_kind",
        "missing_value",
        "out_of_range",
    }
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantined_edits").select(
            "edit_id", "word", "verdict"
        ),
        rejected,
    )


def test_incremental_rescore_matches_full_rescore(spark, odd_dir, tmp_path, output):
    lexicon.rescore_after_edits(spark, odd_dir, output)
    edited_lexicon = [
        row[:5] for row in to_tuples(run_job_sql("merge_lexicon_edits", odd_dir))
    ]
    assert sorted(edited_lexicon) != sorted(LEXICON)
    edited_dir = write_tables(
        tmp_path / "edited",
        **build_edge_case_tables() | {"sentiment_lexicon": edited_lexicon},
    )
    expected = run_job_sql("score_records", edited_dir)
    assert_same_rows(
        KeyedTable(
            spark, f"{output}/scores", lexicon.SCORED_SCHEMA, ["post_id"]
        ).read(),
        expected,
    )


def test_stored_scores_are_updated_without_source_posts(
    spark, odd_dir, tmp_path, output
):
    scores_table = KeyedTable(
        spark, f"{output}/scores", lexicon.SCORED_SCHEMA, ["post_id"]
    )
    scores_table.replace(scores.score_records(spark, odd_dir))
    no_posts_dir = write_tables(
        tmp_path / "dictionaries", **build_edge_case_tables() | {"posts": []}
    )
    assert_same_rows(
        lexicon.rescore_stored(spark, no_posts_dir, output),
        run_job_sql("rescore_after_edits", odd_dir),
    )
