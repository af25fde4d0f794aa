"""Check that weekly retraining gives the same predictions when models are applied in batches of a few weeks."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.support import assert_same_rows, create_df
from textmood.operators import frames, naive_bayes, retraining
from textmood.operators.retraining import WeeklyModels
from textmood.sources.scratch import materialize_by

FIRST_WEEK = date(2025, 3, 3)


def week_start(week_offset):
    return FIRST_WEEK + timedelta(weeks=week_offset)


def materialize_weekly_rows(spark, rows):
    df = create_df(
        spark, rows, "post_id bigint, week int, terms array<string>, target int"
    )
    return materialize_by(
        df.withColumn("week", date_add(lit(FIRST_WEEK), 7 * col("week"))), "week"
    )


def stable_sentiment_rows(num_weeks):
    return [
        (target, week, [term], target)
        for week in range(num_weeks)
        for target, term in enumerate(["bad", "good"])
    ]


def test_models_too_large_to_broadcast_together_are_applied_in_batches(
    spark, monkeypatch
):
    broadcast_flags = []

    def spy_lookup_join(df, table, on, fits):
        broadcast_flags.append(fits)
        return frames.lookup_join(df, table, on, fits)

    monkeypatch.setattr(naive_bayes, "lookup_join", spy_lookup_join)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 600)
    actual = WeeklyModels(
        materialize_weekly_rows(spark, stable_sentiment_rows(4)), gate=1
    ).comparison(terms_at_once=4)
    later_weeks = [(week_start(week), 2, 2 * week, 2, 2, 2) for week in (1, 2, 3)]
    assert_same_rows(actual, [(week_start(0), 2, 0, 0, None, None), *later_weeks])
    assert broadcast_flags == [True] * 3


def test_counts_are_not_shuffled_after_exploding_to_later_weeks(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df, column):
        df.explain()
        return materialize_by(df, column)

    monkeypatch.setattr(retraining, "materialize_by", explain_and_materialize)
    WeeklyModels(materialize_weekly_rows(spark, stable_sentiment_rows(3)), gate=1)
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("Exchange")


@pytest.mark.parametrize(("gate", "stale"), [(0, (None, None)), (1, (1, 0))])
def test_handles_null_weeks_missing_terms_and_duplicate_rows(spark, gate, stale):
    rows = [(1, None, ["lost"], 1), (2, 0, ["good"], 1), (3, 0, ["bad"], 0)]
    rows += [
        (4, 1, ["good"], 1),
        (4, 1, ["good"], 1),
        (5, 1, None, 0),
        (None, 3, [], 1),
    ]
    # A row with a null week counts as an earlier row but is not trained on. Rows that share an id get one prediction.
    expected = [(None, 1, 0, 0, None, None), (week_start(0), 2, 1, 0, None, None)]
    expected += [
        (week_start(1), 3, 3, 2, 1, stale[0]),
        (week_start(3), 1, 6, 2, 1, stale[1]),
    ]
    assert_same_rows(
        WeeklyModels(materialize_weekly_rows(spark, rows), gate).comparison(
            terms_at_once=1
        ),
        expected,
    )


def test_empty_input_returns_no_weeks(spark):
    assert WeeklyModels(materialize_weekly_rows(spark, [])).comparison().isEmpty()
