"""Jobs that maintain the sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textmood.operators.lexicon_edits import (
    ACCEPTED,
    apply_edits,
    rescore,
    validate_edits,
)
from textmood.operators.propagation import propagate_polarity
from textmood.operators.scoring import SCORE_COLUMNS, SCORED_SCHEMA
from textmood.plans.corpus import Corpus
from textmood.plans.scores import score_records
from textmood.sources.dictionaries import (
    read_sense_lexicon,
    read_wordnet_exceptions,
    read_wordnet_nouns,
)
from textmood.sources.keyed_table import KeyedTable
from textmood.sources.results import write_result
from textmood.sources.scratch import (
    keeping_only_result,
    materialize,
    resolve_output_dir,
)
from textmood.sources.tables import Tables

SCORE_CHANGE_THRESHOLD = 1e-6


def import_dictionaries(
    spark: SparkSession, data_dir: str, lexicon_xml: str, wordnet_dir: str
) -> DataFrame:
    """Create the lexicon and lemma tables in ``data_dir`` from published files, and return the lexicon.

    The job fails if a table already exists instead of overwriting it.
    """
    tables = Tables(spark, data_dir)
    read_sense_lexicon(spark, lexicon_xml).write.parquet(
        tables.path("sentiment_lexicon")
    )
    read_wordnet_nouns(spark, wordnet_dir).write.parquet(tables.path("noun_lemmas"))
    read_wordnet_exceptions(spark, wordnet_dir).write.parquet(
        tables.path("lemma_exceptions")
    )
    return tables["sentiment_lexicon"]


def validate_lexicon_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Give every edit a verdict, and copy the rejected ones to ``output/quarantined_edits``."""
    validated_df = validate_edits(Tables(spark, data_dir)["lexicon_edits"])
    rejected_df = validated_df.filter(col("verdict") != ACCEPTED)
    write_result(rejected_df, resolve_output_dir(spark, output), "quarantined_edits")
    return validated_df.select("edit_id", "word", "verdict")


def merge_lexicon_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply valid edits to the lexicon, write the result to ``output/merged_lexicon`` and return it."""
    tables = Tables(spark, data_dir)
    merged_df = apply_edits(
        tables["sentiment_lexicon"], validate_edits(tables["lexicon_edits"])
    )
    return write_result(merged_df, resolve_output_dir(spark, output), "merged_lexicon")


def rescore_after_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write baseline scores to ``output/scores``, rescore with the edited lexicon and return the changes."""
    output = resolve_output_dir(spark, output)
    _get_scores_table(spark, output).replace(score_records(spark, data_dir))
    return rescore_stored(spark, data_dir, output)


def _get_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/scores", SCORED_SCHEMA, ["post_id"])


@keeping_only_result
def rescore_stored(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Update the scores in ``output/scores`` using the edited lexicon, without reading the posts.

    The stored scores must have been computed with the ``sentiment_lexicon`` that the edits apply to.
    """
    scores_table = _get_scores_table(spark, output)
    old_lexicon_df = Tables(spark, data_dir)["sentiment_lexicon"]
    rescored_df = materialize(
        rescore(
            scores_table.read(),
            old_lexicon_df,
            merge_lexicon_edits(spark, data_dir, output),
        )
    )
    scores_table.upsert(rescored_df)

    has_changed = col("sentiment") != col("old_sentiment")
    for name in ("polarity", "subjectivity"):
        has_changed |= F.abs(col(name) - col(f"old_{name}")) > SCORE_CHANGE_THRESHOLD
    changes_df = rescored_df.filter(has_changed).withColumnsRenamed(
        {name: f"new_{name}" for name in SCORE_COLUMNS}
    )
    return changes_df.select(
        "post_id",
        *[f"{prefix}_{name}" for name in SCORE_COLUMNS for prefix in ("old", "new")],
    )


@keeping_only_result
def propagate_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest polarities for out-of-vocabulary words based on their co-occurrence with lexicon words."""
    corpus = Corpus(spark, data_dir)
    return propagate_polarity(corpus.cleaned, corpus.lexicon)
