"""Tests for reading CSV exports and uploads. The files are synthetic, and many are deliberately malformed."""

import random
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import BASE_TIMESTAMP, assert_same_rows, create_df, to_tuples
from textmood.operators.uploads import ingest, ingest_by_line, inspect_files
from textmood.plans.ingest import (
    ingest_csv_by_line,
    ingest_csv_files,
    validate_csv_files,
)
from textmood.sources import csv_files
from textmood.sources.csv_files import read_text_csv
from textmood.sources.files import is_complete
from textmood.sources.tables import Tables

EXPORT = 'body\nalpha\nalpha\nbody\n"body"\n\n""\nAlpha\n"x, y"\nleft,right\n"say ""hi"" now"\n"two\nlines"\n'
EXPECTED_BY_LINE = [
    "alpha",
    "Alpha",
    "x, y",
    "left",
    '"say ""hi"" now"',
    "two",
    'lines"',
]
EXPECTED_BY_RECORD = ["alpha", "Alpha", "x, y", "left", 'say "hi" now', "two\nlines"]


def create_csv_files_df(spark, contents):
    files = [
        (i, str(i), "export.csv", BASE_TIMESTAMP, content)
        for i, content in enumerate(contents)
    ]
    return create_df(spark, files, "csv_files")


@pytest.fixture
def upload_dir(tmp_path):
    for name, content in {
        "my shop/a.csv": EXPORT,
        "my shop/b.csv": 'body\n"cut off',
        "1+1%/c.csv": "t,u\nx,y",
    }.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content)
    return str(tmp_path / "in")


@pytest.mark.parametrize(
    ("options", "texts"),
    [({}, EXPECTED_BY_LINE), ({"multiLine": True, "escape": '"'}, EXPECTED_BY_RECORD)],
)
def test_export_drops_headers_nulls_and_duplicates(spark, tmp_path, options, texts):
    (tmp_path / "export.csv").write_text(EXPORT)
    assert_same_rows(
        read_text_csv(spark, str(tmp_path), **options), [(text,) for text in texts]
    )


def test_export_with_dotted_and_conflicting_column_names(spark, tmp_path):
    (tmp_path / "export.csv").write_text("post.content,Text\na,1\na,2\n")
    assert read_text_csv(spark, str(tmp_path)).columns == ["text", "Text_1"]
    assert_same_rows(
        read_text_csv(spark, str(tmp_path)).select("text"), [("a",), ("a",)]
    )
    assert_same_rows(
        read_text_csv(spark, str(tmp_path), column="Text").select("text"),
        [("1",), ("2",)],
    )


def test_export_without_header_has_no_records(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n")
    assert read_text_csv(spark, str(tmp_path)).select("text").isEmpty()


def test_ingest_upload_dir_skips_malformed_file(spark, empty_dir, upload_dir):
    expected = [("my shop", text, []) for text in EXPECTED_BY_RECORD] + [
        ("1+1%", "x", ["y"])
    ]
    assert_same_rows(ingest_csv_files(spark, empty_dir, upload_dir), expected)


def test_ingest_upload_dir_by_line(spark, empty_dir, upload_dir):
    expected = [("my shop", text, []) for text in [*EXPECTED_BY_LINE, "cut off"]] + [
        ("1+1%", "x", ["y"])
    ]
    assert_same_rows(ingest_csv_by_line(spark, empty_dir, upload_dir), expected)
    assert ingest_csv_by_line(spark, empty_dir).isEmpty()


def test_uploads_round_trip_through_files(spark, odd_dir, output):
    csv_files.write_upload_folder(Tables(spark, odd_dir)["csv_files"], output)
    assert is_complete(spark, output)
    assert_same_rows(
        ingest_csv_files(spark, odd_dir, output), ingest_csv_files(spark, odd_dir)
    )


def test_malformed_files_are_quarantined_with_full_content(
    spark, empty_dir, upload_dir, output
):
    validate_csv_files(spark, empty_dir, output, upload_dir)
    quarantine_df = spark.read.parquet(f"{output}/quarantined_files")
    assert to_tuples(quarantine_df.select("file_name", "content", "status")) == [
        ("b.csv", 'body\n"cut off', "malformed")
    ]


def test_nested_files_keep_their_dataset(spark, empty_dir, tmp_path):
    for dataset in ("shop", "cafe"):
        (tmp_path / dataset / "2025").mkdir(parents=True)
        (tmp_path / dataset / "2025" / "a.csv").write_text("text\nfine")
    assert_same_rows(
        ingest_csv_files(spark, empty_dir, f"{tmp_path}/"),
        [("shop", "fine", []), ("cafe", "fine", [])],
    )


def test_zero_byte_file_is_reported_and_quarantined(
    spark, empty_dir, upload_dir, output
):
    Path(upload_dir, "my shop", "no bytes é.csv").touch()
    status_df = validate_csv_files(spark, empty_dir, output, upload_dir).select(
        "dataset", "status"
    )
    assert_same_rows(
        status_df,
        [
            ("my shop", "ok"),
            ("my shop", "malformed"),
            ("my shop", "empty"),
            ("1+1%", "ok"),
        ],
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantined_files")
    assert_same_rows(
        quarantine_df.select("file_name"), [("b.csv",), ("no bytes é.csv",)]
    )


def test_ingest_by_line_handles_mix_of_very_wide_and_narrow_rows(spark):
    result_df = ingest_by_line(
        create_csv_files_df(
            spark, [f'"h"{",h" * 21_000}\n"wide"{",x" * 21_000}', 'text\n"narrow"']
        )
    )
    assert_same_rows(result_df, [("0", "wide", ["x"] * 21_000), ("1", "narrow", [])])


def test_strict_parsing_matches_reference_parser(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "a",
        "b",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        '"a,\n""b"',
        " ",
        "\\",
        "\ufeff",
    ]
    contents = [
        "".join(rng.choices(fragments, k=rng.randint(0, 10))) for _ in range(6000)
    ]

    expected_statuses, expected_records = [], []
    for file_id, content in enumerate(contents):
        parsed = brute_force.parse_csv_records(content)
        expected_statuses.append(
            (file_id, "malformed" if parsed is None else "ok" if parsed else "empty")
        )
        header, *body = parsed or [[]]
        padded = [(fields + [None] * len(header))[: len(header)] for fields in body]
        expected_records += [
            (str(file_id), text, extra)
            for text, *extra in padded
            if text not in (None, header[0])
        ]

    assert len(expected_records) > 500
    assert_same_rows(
        inspect_files(create_csv_files_df(spark, contents)).select("file_id", "status"),
        expected_statuses,
    )
    assert_same_rows(ingest(create_csv_files_df(spark, contents)), expected_records)


@pytest.mark.parametrize("header", ["text", '\ufeff"a,""b",c', "text,one,two"])
def test_lenient_parsing_matches_spark_csv_reader(spark, tmp_path, header):
    rng = random.Random(4)
    fragments = [
        "a",
        "b",
        "text",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        " ",
        "\t",
        "\\",
        "#",
    ]
    content = header + "\n" + "".join(rng.choices(fragments, k=6000))
    (tmp_path / "export.csv").write_bytes(content.encode())
    expected = [
        ("0", text, extra)
        for text, *extra in to_tuples(read_text_csv(spark, str(tmp_path)))
    ]
    assert_same_rows(
        ingest_by_line(create_csv_files_df(spark, [content])).distinct(), expected
    )


def test_large_file_is_fully_ingested(spark):
    content = "text\n" + '"a,""b""\nc"\n' * 100_000 + '"' + 'x""' * 100_000 + '"'
    counts_df = ingest(create_csv_files_df(spark, [content])).groupBy("text").count()
    assert_same_rows(counts_df, [('a,"b"\nc', 100_000), ('x"' * 100_000, 1)])
