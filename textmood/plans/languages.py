"""Jobs that detect languages and translate records before scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, when

from textmood.functions.sentiment import SENTIMENTS
from textmood.operators.frames import repartition_for_parallelism, stack_rows
from textmood.operators.language import compute_holdout_confusion
from textmood.operators.records import with_clean_text
from textmood.operators.translation import sample_small_datasets
from textmood.plans.corpus import Corpus
from textmood.sources.scratch import materialize
from textmood.sources.tables import Tables


def language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each language's character trigram profile from the labelled samples."""
    return Corpus(spark, data_dir).detector.profiles()


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each record using only its text."""
    corpus = Corpus(spark, data_dir)
    return corpus.detector.detect(corpus.cleaned, ["post_id"])


def language_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the language detector's confusion matrix on a 5% holdout of the long documents."""
    return compute_holdout_confusion(
        repartition_for_parallelism(Tables(spark, data_dir)["documents"]), "doc_id"
    )


def translate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each record word for word, using the sender's app language as the source language."""
    corpus = Corpus(spark, data_dir)
    translated_df = corpus.glossary.translate_text(corpus.cleaned, "app_lang")
    return translated_df.select(
        "post_id", "translated_text", col("source_tokens").alias("tokens"), "replaced"
    )


def translation_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the first five records of each dataset that has at most 1,000 records."""
    corpus = Corpus(spark, data_dir)
    sample_df = sample_small_datasets(
        corpus.records.select("post_id", "dataset", "text", "app_lang")
    )
    translated_df = corpus.glossary.translate_text(
        with_clean_text(sample_df), "app_lang"
    )
    return translated_df.select("post_id", "dataset", "clean_text", "translated_text")


def multilingual_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by detected language and sentiment class, before and after translation."""
    corpus = Corpus(spark, data_dir)
    scored_df = materialize(corpus.scored.select("post_id", "clean_text", "sentiment"))
    with_lang_df = scored_df.join(
        corpus.detector.detect(scored_df, ["post_id"]), "post_id"
    )
    translated_df = corpus.glossary.translate_text(with_lang_df, "lang")

    changed_text = when(col("replaced") > 0, col("translated_text"))
    rescored_df = corpus.lexicon.score_text(translated_df, changed_text, prefix="new_")
    before = col("sentiment")
    after = coalesce("new_sentiment", "sentiment")
    counts = stack_rows(
        {
            "sentiment": label,
            "n_before": count_if(before == label),
            "n_after": count_if(after == label),
        }
        for label in SENTIMENTS
    )
    return rescored_df.groupBy("lang").agg(counts)
