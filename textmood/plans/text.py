"""Jobs that clean and normalise the text of every record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textmood.functions.tokens import format_text, plain_tokens
from textmood.operators.diagnostics import compare_cleaning_profiles
from textmood.operators.records import compute_rule_impact, with_clean_text, with_words
from textmood.plans.corpus import Corpus


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip mentions, digits, quotes, hash signs, repost markers, links and symbols from each record."""
    return Corpus(spark, data_dir).readable.select("post_id", "clean_text")


def clean_records_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each record with the ``tidy`` profile, which removes entire links and preserves word boundaries."""
    return with_clean_text(Corpus(spark, data_dir).records, "tidy").select(
        "post_id", "clean_text"
    )


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each ``classic`` cleaning rule affects and how much text it removes or adds."""
    return compute_rule_impact(Corpus(spark, data_dir).records)


def cleaning_profile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose class would change if the ``tidy`` cleaning profile replaced ``classic``."""
    corpus = Corpus(spark, data_dir)
    return compare_cleaning_profiles(corpus.records, corpus.lexicon)


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's lowercase tokens and its text with stop words removed."""
    text = col("clean_text")
    cleaned_df = Corpus(spark, data_dir).cleaned
    return cleaned_df.select(
        "post_id",
        plain_tokens(text).alias("tokens"),
        format_text(text).alias("formatted_text"),
    )


def lemmatize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's content words with their positions and noun lemmas."""
    corpus = Corpus(spark, data_dir)
    return corpus.lemmatizer.lemmatize(with_words(corpus.cleaned), ["post_id"])
