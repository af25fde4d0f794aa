"""Pipeline diagnostics: row counts by stage and the sensitivity of scores to analysis settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from textmood.functions.binding import let
from textmood.functions.cleaning import clean_text, contains_any
from textmood.functions.sentiment import NEUTRAL, SENTIMENTS
from textmood.functions.tokens import lowercase
from textmood.operators.dictionary import filter_keys_by_match
from textmood.operators.features import TRAINING_ROW_THRESHOLD
from textmood.operators.frames import stack_rows
from textmood.operators.phrases import NEGATIONS, with_scores
from textmood.operators.records import get_header_texts, with_clean_text
from textmood.operators.scoring import Lexicon
from textmood.operators.translation import TRANSLATION_ROW_LIMIT


def compute_record_funnel(
    posts: DataFrame, datasets: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count each dataset's rows by filtering stage and check the translation and training size thresholds."""
    headers = get_header_texts(datasets).withColumn("is_header", lit(True))
    text_counts = posts.groupBy("dataset", "text").agg(count("*").alias("rows"))
    flagged = with_clean_text(
        text_counts.join(headers, ["dataset", "text"], "left"), "words"
    )
    scored = with_scores(lexicon.annotate(flagged))

    row_count = col("rows")
    is_record = col("text").isNotNull() & col("is_header").isNull()
    stages = {
        "raw_rows": row_count,
        "null_rows": when(col("text").isNull(), row_count),
        "header_rows": when(col("is_header"), row_count),
        "repeat_rows": when(is_record, row_count - 1),
        "records": when(is_record, 1),
        "empty_records": when(is_record & (size("tokens") == 0), 1),
        "trainable_records": when(is_record & (col("sentiment") != NEUTRAL), 1),
    }
    return (
        scored.select("dataset", *[expr.alias(name) for name, expr in stages.items()])
        .unionByName(datasets.select("dataset"), allowMissingColumns=True)
        .groupBy("dataset")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in stages])
        .withColumn("may_translate", col("records") <= TRANSLATION_ROW_LIMIT)
        .withColumn("may_train", col("trainable_records") > TRAINING_ROW_THRESHOLD)
    )


def compute_lexicon_coverage(cleaned: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute lexicon coverage per dataset, counting Neutral records with and without lexicon hits."""
    hit_words = filter_keys_by_match("tokens", "entries")
    records = with_scores(lexicon.annotate(cleaned)).select(
        "dataset", "sentiment", size("tokens").alias("length"), hit_words.alias("words")
    )
    hits = records.select(
        "dataset", "sentiment", "length", posexplode_outer("words").alias("pos", "word")
    )

    # Count each record once: on its first hit, or on its only row if it has no hits.
    is_first_row = zeroifnull("pos") == 0
    agg_exprs = {
        "records": count_if(is_first_row),
        "tokens": F.sum(when(is_first_row, col("length")).otherwise(0)),
        "hits": count("word"),
        "lexicon_words": col("word").isNotNull().cast("long"),
        "no_hit_records": count_if(col("pos").isNull()),
        "balanced_records": count_if((col("pos") == 0) & (col("sentiment") == NEUTRAL)),
    }
    word_stats = hits.groupBy("dataset", "word").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return word_stats.groupBy("dataset").agg(
        *[F.sum(name).alias(name) for name in agg_exprs]
    )


def compare_cleaning_profiles(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cross-tabulate sentiment under classic and tidy cleaning, with record counts for all nine pairs."""
    text = col("text")
    cleaned = records.select(
        clean_text(text).alias("classic"), clean_text(text, "tidy").alias("tidy")
    )
    cleaned = cleaned.withColumn("changed", col("classic") != col("tidy"))
    scored = lexicon.score_text(cleaned, col("classic"), prefix="classic_")
    scored = lexicon.score_text(
        scored, when(col("changed"), col("tidy")), prefix="tidy_"
    )
    scored = scored.withColumn(
        "tidy_sentiment", coalesce("tidy_sentiment", "classic_sentiment")
    )

    def build_cell(classic: str, tidy: str) -> dict:
        in_cell = (col("classic_sentiment") == classic) & (
            col("tidy_sentiment") == tidy
        )
        return {
            "classic_sentiment": classic,
            "tidy_sentiment": tidy,
            "n": count_if(in_cell),
            "texts_changed": count_if(in_cell & col("changed")),
        }

    return scored.select(
        stack_rows(
            build_cell(classic, tidy) for classic in SENTIMENTS for tidy in SENTIMENTS
        )
    )


def find_negation_changes(
    cleaned: DataFrame, lexicon: Lexicon, extra_negations: Sequence[str]
) -> DataFrame:
    """Return the records whose sentiment changes when ``extra_negations`` are added to the negation list."""
    candidates = lexicon.annotate(_prefilter_by_words(cleaned, extra_negations))
    scored = with_scores(
        with_scores(candidates, prefix="old_"),
        (*NEGATIONS, *extra_negations),
        prefix="new_",
    )
    changed = scored.filter(col("old_sentiment") != col("new_sentiment"))
    return changed.select(
        "post_id", "old_polarity", "old_sentiment", "new_polarity", "new_sentiment"
    )


def _prefilter_by_words(cleaned: DataFrame, words: Sequence[str]) -> DataFrame:
    """Cheaply select a superset of the rows that contain any of the lowercase ``words`` as a token."""
    return cleaned.filter(
        let(lowercase(col("clean_text")), lambda text: contains_any(text, words))
    )
