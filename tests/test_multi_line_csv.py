"""Tests for reading CSV with quoted line breaks across input splits. Files are synthetic, some deliberately malformed."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, create_df, to_tuples
from textmood.plans.analysis import analyze_csv_export
from textmood.session import session_settings
from textmood.sources.multi_line_csv import Dialect, read_multi_line_csv
from textmood.sources.results import LOSSLESS_CSV_OPTIONS

PARTS = [
    "a",
    "é😀",
    " ",
    ",",
    ";",
    '"',
    '""',
    "\\",
    "\n",
    "\n\n",
    "\r\n",
    '"\n"',
    '",\n',
    "\u2028",
    "\x00",
    "\uffff",
]


def edge_case_rows(count):
    rng = random.Random(3)
    return [
        (
            str(i),
            *["".join(rng.choices(PARTS, k=rng.randrange(9))) or None for _ in "ab"],
        )
        for i in range(count)
    ]


def read(spark, input_dir, split_bytes, dialect=Dialect()):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "16",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with session_settings(spark, settings):
        return to_tuples(read_multi_line_csv(spark, str(input_dir), dialect))


@pytest.mark.parametrize("split_bytes", [7, 200, 2**27])
def test_preserves_records_across_split_boundaries(spark, tmp_path, split_bytes):
    rows = [
        *edge_case_rows(150),
        ("long", "line\n" * 200, None),
        ("twice", "x", "y"),
        ("twice", "x", "y"),
    ]
    for name, line_end in {"unix.csv": "\n", "windows.csv": "\r\n"}.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("id", "two\nlines", "c.d"), *rows]
            )
    assert_same_rows(read(spark, tmp_path, split_bytes), rows * 2)


@pytest.mark.parametrize("dialect", [Dialect(";", "\\"), Dialect("||", '"', "\r")])
def test_reads_custom_dialects_written_by_spark(spark, tmp_path, dialect):
    rows = [
        tuple(value and value.replace("\x00", "0") for value in row)
        for row in edge_case_rows(200)
    ]
    options = LOSSLESS_CSV_OPTIONS | {
        "sep": dialect.separator,
        "escape": dialect.escape,
        "lineSep": dialect.line_end,
    }
    if dialect.line_end != "\n":
        rows = [
            tuple(value and value.replace("\n", dialect.line_end) for value in row)
            for row in rows
        ]
    create_df(spark, rows, "id string, a string, b string").write.options(
        **options
    ).csv(str(tmp_path / "export"))
    assert_same_rows(read(spark, tmp_path / "export", 100, dialect), rows)


def test_record_boundaries_match_sequential_reader_with_malformed_quotes(
    spark, tmp_path
):
    rng = random.Random(4)
    fields = ['5" disk', '"open\nand" 6" more', '"a\n""\nb"', '"x,\n\ny"', "", 'end"']
    lines = [
        ",".join([str(i), *rng.choices(fields, k=rng.randrange(4))]) for i in range(300)
    ]
    content = "\n".join(["", "id,text", *lines, "", 'last,"never\nclosed'])
    (tmp_path / "export.csv").write_text(content)
    expected = [record for record in csv.reader(io.StringIO(content)) if record][1:]
    actual = dict(read(spark, tmp_path, 64))
    assert sorted(actual) == sorted(record[0] for record in expected)
    assert set(actual.values()) == {
        *fields[:2],
        'a\n"\nb',
        "x,\n\ny",
        None,
        'end"',
        "never\nclosed",
    }


@pytest.mark.parametrize("content", ["", "\n", "id,text", "id,text\r\n\r\n"])
def test_files_without_records(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    assert read_multi_line_csv(spark, str(tmp_path)).isEmpty()


def test_single_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "text\n" + '"two\nlines"\n' * 20_000 + f'"{"long, " * 100_000}"'
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        df = read_multi_line_csv(spark, str(tmp_path)).filter("text IS NOT NULL")
        rows_per_partition = dict(to_tuples(df.groupBy(spark_partition_id()).count()))
    assert (
        sum(rows_per_partition.values()) == 20_001
        and max(rows_per_partition.values()) < 20_001 / 3
    )


def test_analyze_csv_export_with_split_files(spark, odd_dir, tmp_path, output):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        'id;body\n1;"very\ngood"\n1;"very\ngood"\nid;body\n2;"""bad"";\nsad"\n3;\n'
    )
    options = {"separator": ";", "escape": '"', "multi_line": True, "split_files": True}
    analyze_csv_export(spark, odd_dir, str(export_path), output, "body", **options)
    assert_same_rows(
        spark.read.parquet(f"{output}/scored_records").select("text"),
        [("very\ngood",), ('"bad";\nsad',)],
    )
