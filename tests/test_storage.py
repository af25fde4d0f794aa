"""Tests for scratch tables, keyed tables and the record store, including recovery from partial writes."""

import os
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    BASE_TIMESTAMP,
    SMALL_LEXICON,
    assert_same_rows,
    create_df,
    make_post,
    to_tuples,
)
from textmood.operators.scoring import Lexicon
from textmood.session import run_concurrently
from textmood.sources.files import exists, list_names
from textmood.sources.keyed_table import KeyedTable, TotalsTable
from textmood.sources.record_store import RecordStore
from textmood.sources.scratch import (
    get_checkpoint_dir,
    keeping_only_result,
    materialize,
    scratch_scope,
)

SCHEMA = "key string, n bigint"


def make_keyed_table(spark, path, **options):
    return KeyedTable(spark, path, SCHEMA, ["key"], **options)


def test_scope_removes_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        assert (
            get_checkpoint_dir(spark).removeprefix("file:") in inner_df.inputFiles()[0]
        )
    assert not exists(spark, inner_df.inputFiles()[0])
    assert outer_df.count() == 1


def test_keeping_only_result_removes_intermediate_tables(spark):
    @keeping_only_result
    def job(session):
        return (
            materialize(materialize(session.range(5)).filter("id > 2"))
            .groupBy()
            .count()
        )

    tables_before = list_names(spark, get_checkpoint_dir(spark))
    assert to_tuples(job(spark)) == [(2,)]
    assert len(list_names(spark, get_checkpoint_dir(spark))) == len(tables_before) + 1


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=mock_context, conf={}))


@pytest.mark.parametrize("compact_after", [1, 16])
def test_upserts_replace_by_key_and_keep_earlier_versions(spark, output, compact_after):
    table = make_keyed_table(spark, output, compact_after=compact_after)
    assert table.read().isEmpty()
    for rows in ([("a", 1), ("b", 1)], [("b", 2), ("c", 2)], [], [("b", 3)]):
        table.upsert(create_df(spark, rows, SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 3), ("c", 2)])
    assert_same_rows(table.read(before=2), [("a", 1), ("b", 2), ("c", 2)])


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, output):
    make_keyed_table(spark, output).upsert(create_df(spark, [("a", 1)], SCHEMA))
    uncommitted_dir = Path(output, "00000001-changes")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off on purpose")

    table = make_keyed_table(spark, output)
    assert to_tuples(table.read()) == [("a", 1)]
    table.upsert(create_df(spark, [("a", 2)], SCHEMA))
    assert to_tuples(table.read()) == [("a", 2)]


def test_totals_upsert_is_idempotent_per_version_with_compaction(spark, output):
    table = TotalsTable(spark, output, SCHEMA, ["key"], compact_after=1)
    for version in (0, 0, 1, 1, 2, 2, 3):
        table.upsert(create_df(spark, [("all", 1), (str(version), 1)], SCHEMA), version)
    assert_same_rows(table.read(), [("all", 4), ("0", 1), ("1", 1), ("2", 1), ("3", 1)])


def test_cleanup_removes_only_superseded_versions_from_current_run(spark, output):
    make_keyed_table(spark, output).replace(create_df(spark, [("a", 0)], SCHEMA))
    table = make_keyed_table(spark, output)
    for n in (1, 2, 3):
        table.replace(create_df(spark, [("a", n)], SCHEMA))
    assert sorted(os.listdir(output)) == [
        "00000000-full",
        "00000002-full",
        "00000003-full",
    ]
    assert table.superseded() == [f"{output}/00000000-full"]


def test_merge_updates_existing_records_without_rescoring(spark, output):
    next_day = BASE_TIMESTAMP + timedelta(days=1)
    store = RecordStore(spark, output)
    store.merge(
        create_df(spark, [make_post(5, "good")] * 2, "posts"),
        Lexicon(create_df(spark, SMALL_LEXICON, "sentiment_lexicon")),
    )

    reversed_lexicon = Lexicon(
        create_df(spark, [("good", -1.0, 1.0, 1.0, False)], "sentiment_lexicon")
    )
    batch_df = create_df(
        spark,
        [
            make_post(5, "good"),
            make_post(2, "good", received_at=next_day),
            make_post(7, "good!"),
        ],
        "posts",
    )
    for _ in range(2):
        store.merge(batch_df, reversed_lexicon)
        result_df = store.read().select(
            "post_id", "text", "copies", "polarity", "first_received", "last_received"
        )
        assert_same_rows(
            result_df,
            [
                (2, "good", 2, 0.5, BASE_TIMESTAMP, next_day),
                (7, "good!", 1, -1.0, BASE_TIMESTAMP, BASE_TIMESTAMP),
            ],
        )


def test_merge_can_be_retried_after_failure_between_writes(spark, output, monkeypatch):
    lexicon = Lexicon(create_df(spark, SMALL_LEXICON, "sentiment_lexicon"))
    RecordStore(spark, output).merge(
        create_df(spark, [make_post(1, "good")], "posts"), lexicon
    )
    batch_df = create_df(spark, [make_post(2, "good"), make_post(3, "bad")], "posts")
    original_upsert = KeyedTable.upsert

    def fail_on_records_upsert(table, df, version):
        if "copies" in df.columns:
            raise InterruptedError
        original_upsert(table, df, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_records_upsert)
        RecordStore(spark, output).merge(batch_df, lexicon)

    store = RecordStore(spark, output)
    store.merge(batch_df, lexicon)
    assert_same_rows(store.read().select("post_id", "copies"), [(1, 2), (3, 1)])


def test_merging_small_batch_prunes_unrelated_partitions(spark, output):
    lexicon = Lexicon(create_df(spark, SMALL_LEXICON, "sentiment_lexicon"))
    store = RecordStore(spark, output)
    store.merge(
        create_df(spark, [make_post(i << 20, f"good {i}") for i in range(20)], "posts"),
        lexicon,
    )
    files = Path(output).glob("*/*/part=*/*.parquet")
    unrelated_files = [
        file for file in files if 0 not in pq.read_table(file)["post_id"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_text("spoiled on purpose, so that reading it would fail")
    store.merge(
        create_df(spark, [make_post(0, "good 0"), make_post(1, "good 0")], "posts"),
        lexicon,
    )
    assert len(unrelated_files) > 25
    assert to_tuples(
        spark.read.parquet(f"{output}/records/00000001-changes").select(
            "post_id", "copies"
        )
    ) == [(0, 2)]
