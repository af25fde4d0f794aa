"""Tests that multi-dataset analysis computes its vocabulary, model and group sizes only once."""

import pytest

from tests.support import SMALL_LEXICON, assert_same_rows, create_df, write_tables
from textmood.operators.analysis import Settings, analyze
from textmood.operators.features import limit_vocabulary
from textmood.operators.scoring import score_documents
from textmood.operators.training import examples, fit_eligible_groups
from textmood.plans.corpus import Corpus
from textmood.sources.scratch import materialize

TEXTS = {
    "large": ["good tea", "good tea", "bad tea", "good cup", None, ""],
    "at_gate": ["good", "bad", "bad cup", "tea", "cup", None],
    "blank": [None, "", " "],
    None: ["good"] * 5,
}


@pytest.fixture
def is_one_scan(capsys):
    def check_plan(df):
        df.explain()
        plan = capsys.readouterr().out
        return plan.count("FileScan") == 1 and "Exchange" not in plan

    return check_plan


@pytest.fixture
def analysed(spark, tmp_path):
    corpus = Corpus(spark, write_tables(tmp_path, sentiment_lexicon=SMALL_LEXICON))
    rows = [
        (i // 2, dataset, text)
        for dataset, texts in TEXTS.items()
        for i, text in enumerate(texts)
    ]
    scored_df = materialize(
        score_documents(
            create_df(spark, rows, "id bigint, dataset string, text string"),
            corpus.lexicon,
        )
    )
    settings = Settings(training_gate=3, test_fraction=0.0, max_terms=2)
    return scored_df, analyze(scored_df, corpus.lemmatizer, "id", ["dataset"], settings)


def test_per_group_vocabulary_limit_is_computed_once(spark, is_one_scan):
    rows = [
        ("a", "", 1),
        ("a", "tea", 2),
        ("a", "cup", 2),
        ("a", "pot", 1),
        ("b", "", 1),
        (None, "tea", 1),
    ]
    vocab_df = limit_vocabulary(
        materialize(create_df(spark, rows, "dataset string, term string, n bigint")),
        ["dataset"],
        1,
    )
    assert_same_rows(vocab_df, [("a", "", 1), ("a", "cup", 2), ("b", "", 1)])
    assert is_one_scan(vocab_df)


def test_model_is_materialized_and_training_threshold_ignores_neutral_and_null_rows(
    analysed, is_one_scan
):
    scored_df, analysis = analysed
    expected = [
        ("large", "", 4, 1, 3),
        ("large", "good", 3, 0, 3),
        ("large", "tea", 3, 1, 2),
    ]
    assert_same_rows(analysis.model.counts, expected)
    assert_same_rows(
        fit_eligible_groups(
            examples(scored_df, 0.0), ["dataset"], gate=3, max_terms=2
        ).counts,
        expected,
    )
    assert is_one_scan(analysis.model.table)
