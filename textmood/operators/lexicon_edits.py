"""Validate and apply analysts' lexicon edits, and rescore the affected records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from textmood.functions.characters import WORD
from textmood.functions.tokens import normalize_user_input
from textmood.operators.dictionary import TokenDictionary
from textmood.operators.frames import with_struct_fields
from textmood.operators.records import with_tokens
from textmood.operators.scoring import ENTRY_COLUMNS, SCORE_COLUMNS, Lexicon

PUT, REMOVE = "put", "remove"
ACCEPTED = "ok"


def validate_edits(edits_df: DataFrame) -> DataFrame:
    """Deduplicate edits, normalise ``word`` and add a ``verdict``: the first validation error, or ``ok``."""
    is_put = col("edit_kind") == PUT
    is_valid_word = col("word").rlike(rf"\A[{WORD}]++\z")
    is_valid_kind = col("edit_kind").isin(PUT, REMOVE)
    has_missing_value = greatest(*[col(name).isNull() for name in ENTRY_COLUMNS])
    # Spark sorts NaN above infinity, so these upper bounds reject it too.
    is_in_range = (
        col("polarity").between(-1, 1)
        & col("subjectivity").between(0, 1)
        & (col("intensity") > 0)
        & (col("intensity") < float("inf"))
    )
    verdict = (
        when(~is_valid_word.eqNullSafe(True), "bad_word")
        .when(~is_valid_kind.eqNullSafe(True), "bad_kind")
        .when(is_put & has_missing_value, "missing_value")
        .when(is_put & ~is_in_range, "out_of_range")
        .otherwise(ACCEPTED)
    )
    deduped_df = edits_df.dropDuplicates(["edit_id"]).withColumn(
        "word", normalize_user_input(col("word"))
    )
    return deduped_df.withColumn("verdict", verdict)


def apply_edits(lexicon_df: DataFrame, validated_edits_df: DataFrame) -> DataFrame:
    """Apply each word's latest accepted edit as an upsert or delete. ``edit_id`` is null for unedited words."""
    edit = struct(*ENTRY_COLUMNS, "edit_id", "edit_kind")
    latest_edits_df = (
        validated_edits_df.filter(col("verdict") == ACCEPTED)
        .groupBy("word")
        .agg(max_by(edit, struct("edited_at", "edit_id")).alias("edit"))
        .select("word", "edit.*")
    )
    unedited_df = lexicon_df.select("word", *ENTRY_COLUMNS).join(
        latest_edits_df, "word", "left_anti"
    )
    upserts_df = latest_edits_df.filter(col("edit_kind") == PUT).drop("edit_kind")
    return upserts_df.unionByName(unedited_df, allowMissingColumns=True)


def diff_lexicons(old_lexicon_df: DataFrame, new_lexicon_df: DataFrame) -> DataFrame:
    """Return the words that were added, removed or updated between two lexicons."""
    before_df, after_df = (
        df.select("word", struct(*ENTRY_COLUMNS).alias(name))
        for df, name in ((old_lexicon_df, "before"), (new_lexicon_df, "after"))
    )
    joined_df = before_df.join(after_df, "word", "full")
    return joined_df.filter(~col("before").eqNullSafe(col("after"))).select("word")


def rescore(
    scored_df: DataFrame, old_lexicon_df: DataFrame, new_lexicon_df: DataFrame
) -> DataFrame:
    """Rescore and return only the rows containing a changed word. Previous scores get the prefix ``old_``."""
    changed_words = TokenDictionary(
        diff_lexicons(old_lexicon_df, new_lexicon_df), col("word"), lit(True)
    )
    tokenized_df = with_tokens(scored_df)
    annotated_df = changed_words.look_up(tokenized_df, col("tokens"), "_changed")
    flagged_df = with_struct_fields(
        annotated_df, struct(array_contains("_changed", True).alias("_affected"))
    )
    affected_df = flagged_df.filter("_affected").select(*tokenized_df.columns)
    unscored_df = affected_df.withColumnsRenamed(
        {name: f"old_{name}" for name in SCORE_COLUMNS}
    )
    return Lexicon(new_lexicon_df).score(unscored_df).drop("tokens")
