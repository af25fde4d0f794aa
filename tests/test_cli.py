"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SMALL_LEXICON,
    arrow_table,
    assert_same_rows,
    make_post,
    to_tuples,
    write_tables,
)
from textmood import cli
from textmood.sources.tables import Tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_analyze_csv_export_saves_result(spark, tmp_path, output):
    (tmp_path / "export.csv").write_text(
        "body,stars\ngood,1\ngood,2\ngood,2\nnot good,3\nbody,4\nplain,5\n"
    )
    data_dir = write_tables(tmp_path / "tables", sentiment_lexicon=SMALL_LEXICON)
    options = [
        "--csv",
        str(tmp_path / "export.csv"),
        "--output",
        output,
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["analyze_csv_export", data_dir, *options])
    assert to_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        (4, 50.0, 25.0, 0)
    ]
    assert spark.read.parquet(f"{output}/scored_records").count() == 4


def test_analyze_csv_export_respects_options(spark, tmp_path, output):
    (tmp_path / "export.csv").write_text(
        'stars;body\n1;"tea,good\n""really"";"\n2;bad tea\n'
    )
    data_dir = write_tables(tmp_path / "tables", sentiment_lexicon=SMALL_LEXICON)
    reader_args = [
        "--text-column",
        "body",
        "--separator",
        ";",
        "--escape",
        '"',
        "--multi-line",
    ]
    analysis_args = [
        "--cleaning",
        "tidy",
        "--stop-words",
        "tea",
        "bad",
        "--top-words",
        "1",
        "--report-format",
        "csv",
    ]
    training_args = ["--training-gate", "1", "--test-fraction", "0"]
    path_args = [data_dir, "--csv", f"{tmp_path}/export.csv", "--output", output]
    cli.main(
        ["analyze_csv_export", *path_args, *reader_args, *analysis_args, *training_args]
    )
    (summary_file,), (top_words_file,) = (
        Path(output, name).glob("*.csv") for name in ("summary_sheet", "top_words")
    )
    assert (
        summary_file.read_text()
        == "Total Rows,Positive Data,Negative Data,Trained Words\n2,50.0,50.0,4\n"
    )
    assert top_words_file.read_text().splitlines()[1:] == ['"1","good","1"']


def test_import_dictionaries_writes_tables(spark, tmp_path):
    # Synthetic entries and scores, in the formats of the published files.
    (tmp_path / "senses.xml").write_text("""<?xml version="1.0" encoding="utf-8"?>
        <sentiment language="en">
          <word form="terrible" pos="JJ" sense="one" polarity="-1.0" subjectivity="1.0" intensity="1.0" />
          <word form="terrible" pos="JJ" sense="two" polarity="-0.5" subjectivity="0.5" intensity="1.0" />
          <word form="pretty" pos="JJ" polarity="0.5" subjectivity="1.0" intensity="1.0" />
          <word form="pretty" pos="RB" intensity="2.0" />
        </sentiment>""")
    (tmp_path / "index.noun").write_text(
        "  1 licence text\naxis n 1 0 1 0 00000001\nice_cream n 1 0 1 0 00000002\n"
    )
    (tmp_path / "noun.exc").write_text("axes ax axis\nmice mouse\n")
    options = [
        "--lexicon-xml",
        str(tmp_path / "senses.xml"),
        "--wordnet-dir",
        str(tmp_path),
    ]
    cli.main(["import_dictionaries", str(tmp_path / "tables"), *options])

    tables = Tables(spark, str(tmp_path / "tables"))
    expected_lexicon = [
        ("terrible", -0.75, 0.75, 1.0, False),
        ("terribly", -0.75, 0.75, 1.0, True),
        ("pretty", 0.25, 0.5, 1.5, True),
        ("prettily", 0.5, 1.0, 1.0, True),
    ]
    assert_same_rows(tables["sentiment_lexicon"], expected_lexicon)
    assert_same_rows(tables["noun_lemmas"], [("axis",), ("ice_cream",)])
    assert_same_rows(
        tables["lemma_exceptions"],
        [("axes", "ax"), ("axes", "axis"), ("mice", "mouse")],
    )


@pytest.mark.parametrize(
    ("job", "option"),
    [("merge_delivery", "--delivery"), ("stream_score_posts", "--inbox")],
)
def test_scheduled_runs_load_new_posts_incrementally(
    spark, tmp_path, output, job, option
):
    data_dir = write_tables(tmp_path / "tables", sentiment_lexicon=SMALL_LEXICON)
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    for post_id, text in enumerate(["good", "bad"]):
        pq.write_table(
            arrow_table([make_post(post_id, text)], "posts"),
            landing_dir / f"{text}.parquet",
        )
        cli.main(
            [
                job,
                data_dir,
                option,
                str(landing_dir),
                "--output",
                output,
                "--save",
                str(tmp_path / text),
            ]
        )
    saved_df = spark.read.parquet(str(tmp_path / "bad")).select("post_id", "sentiment")
    assert_same_rows(saved_df, [(0, "Positive"), (1, "Negative")])


def test_result_is_shown_by_default(odd_dir, capsys):
    cli.main(["sentiment_distribution", odd_dir])
    assert "Neutral" in capsys.readouterr().out


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
