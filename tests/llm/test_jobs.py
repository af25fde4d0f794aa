"""End-to-end tests for the jobs and the corpus pipeline."""

import hashlib
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    edge_case_rows,
    check_passthrough_and_select,
    random_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, assert_same_rows, to_tuples
from textmood import cli
from textmood.llm import jobs
from textmood.llm.inputs import prepare_for_python_workers
from textmood.llm.statements import get_sql_query

JOBS = [*cli.discover_jobs([jobs]).values(), corpus_pipeline.run]


def write_corpus(data_dir, texts=(), labels=(), items=()):
    docs = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": arrow_table(
            docs,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": arrow_table(labels, "doc_id bigint, quality int"),
        "benchmark": arrow_table(list(enumerate(items)), "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.substring_dedup, jobs.near_duplicates]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_sql_query(job.__name__)).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [jobs.line_dedup, jobs.pseudonymized_texts])
def test_native_jobs_use_no_python_udfs(spark, sample_dir, capsys, job):
    job(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "documents", "lang")
    predictions = to_tuples(jobs.language_id(spark, sample_dir))
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    }
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )


def test_quality_predictions_agree_with_labels(spark, sample_dir):
    labels = column(sample_dir, "labels", "quality")
    score_rows = to_tuples(jobs.quality_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in score_rows
    )
    assert (
        np.mean(
            [
                pred == labels[doc_id]
                for doc_id, held_out, _, pred in score_rows
                if held_out and doc_id in labels
            ]
        )
        > 0.93
    )
    rule_results = to_tuples(
        jobs.quality_rules(spark, sample_dir)
        .where("NOT base_failed")
        .select("doc_id", "kept")
    )
    assert (
        np.mean(
            [
                passed == labels[doc_id]
                for doc_id, passed in rule_results
                if doc_id in labels
            ]
        )
        > 0.95
    )


def test_tokenization_jobs_match_reference_tokenizer(spark, sample_dir, library_ids):
    texts = column(sample_dir, "documents", "text")
    expected_digests = []
    expected_index = []
    offset = 0
    for doc_id in sorted(texts):
        ids = np.array([*library_ids(texts[doc_id]), jobs.END_ID], "<u4")
        hashes = [
            hashlib.sha256(value).hexdigest()
            for value in (ids[:-1], texts[doc_id].encode())
        ]
        expected_digests.append((doc_id, len(ids) - 1, *hashes))
        expected_index.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected_digests)
    assert_same_rows(jobs.token_files(spark, sample_dir), expected_index)


def test_detects_verbatim_leaks_with_few_false_positives(spark, sample_dir):
    items = column(sample_dir, "benchmark", "text").values()
    texts = column(sample_dir, "documents", "text")
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, contaminated, _ in to_tuples(
            jobs.benchmark_leaks(spark, sample_dir)
        )
        if contaminated
    }
    assert expected_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.1 * len(
        expected_ids
    )


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, output, library_ids
):
    rng = random.Random(16)
    clean_texts = [random_text(rng, 100) for _ in range(30)]
    item = random_text(rng, 30)
    boilerplate = random_text(rng, 60)
    low_quality_texts = [random_text(rng, 50).replace(" ", " ### ") for _ in range(12)]
    # The first text only becomes a near duplicate after the boilerplate is removed from its original.
    rejected_texts = [
        clean_texts[0] + " more",
        f"{random_text(rng, 50)} {item}",
        None,
        "too short",
    ]
    texts = (
        [f"{boilerplate}\n{text}" for text in clean_texts[:10]]
        + clean_texts[10:]
        + low_quality_texts
        + rejected_texts
    )
    data_dir = write_corpus(
        tmp_path, texts, [(doc_id, int(doc_id < 30)) for doc_id in range(39)], [item]
    )

    expected = list(enumerate(map(library_ids, clean_texts)))
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir, output).select("doc_id", "token_ids"),
        expected,
    )
    stage_outputs = [
        pq.read_table(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert list(map(len, stage_outputs)) == [32, 32, 31, 30, 30]
    assert_same_rows(
        stage_outputs[3],
        [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in enumerate(clean_texts)
        ],
    )

    files = sorted(os.listdir(f"{output}/bpe"))
    assert corpus_pipeline.run(spark, data_dir, output).count() == 30
    assert sorted(os.listdir(f"{output}/bpe")) == files


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("quality_rules", 10),
        ("line_dedup", 0),
        ("jaccard_join", 3),
        ("decontamination", 0),
    ],
)
def test_stages_preserve_columns_for_edge_case_rows(spark, tmp_path, name, lost):
    output_columns = ["kept", "n_lines", "component_id", "leaks"]
    docs = with_conflicting_columns(spark, edge_case_rows(), *output_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, items=["quoted by nobody"])
    )
    assert result_df.dtypes == docs.dtypes
    assert check_passthrough_and_select(result_df, *output_columns) == [
        ("own",) * 4
    ] * (len(edge_case_rows()) - lost)


def test_tokenize_stage_encodes_all_edge_case_rows(spark, tmp_path, library_ids):
    result_df = corpus_pipeline.tokenize(
        spark,
        with_conflicting_columns(spark, edge_case_rows(), "token_ids"),
        str(tmp_path),
    )
    assert_same_rows(
        result_df.select("doc_id", "token_ids"),
        [(doc_id, library_ids(text)) for doc_id, text in edge_case_rows()],
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    prepare_for_python_workers(session.range(1))
    assert session.conf.get(conf_key) == str(8 * 2**20)
    session.conf.set(conf_key, "1g")
    prepare_for_python_workers(session.range(1))
    assert session.conf.get(conf_key) == "1g"
