"""Readers that convert publicly available English dictionaries into the library's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    substring_index,
    trim,
)

_SCORE_FIELDS = ("polarity", "subjectivity", "intensity")

# Penn Treebank tags.
_ADJECTIVE, _ADVERB = "JJ", "RB"


def read_sense_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Build the ``sentiment_lexicon`` table from XML with one scored ``<word form=... pos=...>`` per sense.

    This is the format of the lexicon by De Smedt and Daelemans. A word's scores are averaged over
    its senses and then over its parts of speech. Adverbs are flagged as modifiers. Each adjective also
    generates an adverb that inherits its scores, e.g. "terribly" from "terrible".
    """
    schema = ", ".join(
        ["form string", "pos string", *[f"{name} double" for name in _SCORE_FIELDS]]
    )
    senses_df = (
        spark.read.schema(schema)
        .xml(path, rowTag="word", attributePrefix="")
        .dropna(subset=["form"])
    )
    means = [avg(name).alias(name) for name in _SCORE_FIELDS]
    per_pos_df = (
        senses_df.fillna({"polarity": 0.0, "subjectivity": 0.0, "intensity": 1.0})
        .groupBy(lower("form").alias("word"), "pos")
        .agg(*means)
    )
    words_df = per_pos_df.groupBy("word").agg(
        *means, bool_or(col("pos").eqNullSafe(_ADVERB)).alias("is_modifier")
    )

    stem = regexp_replace(regexp_replace("word", "y$", "i"), "le$", "")
    adverbs_df = (
        per_pos_df.filter(col("pos") == _ADJECTIVE)
        .groupBy(concat(stem, lit("ly")).alias("word"))
        .agg(*means, lit(True).alias("is_modifier"))
    )
    return words_df.join(adverbs_df, "word", "left_anti").unionByName(adverbs_df)


def read_wordnet_nouns(spark: SparkSession, wordnet_dir: str) -> DataFrame:
    """Build the ``noun_lemmas`` table from WordNet's ``index.noun``, skipping the indented licence lines."""
    lemmas_df = spark.read.text(f"{wordnet_dir}/index.noun").select(
        substring_index("value", " ", 1).alias("lemma")
    )
    return lemmas_df.filter(col("lemma") != "").distinct()


def read_wordnet_exceptions(spark: SparkSession, wordnet_dir: str) -> DataFrame:
    """Build the ``lemma_exceptions`` table from WordNet's ``noun.exc``. Each line has a form, then its lemmas."""
    words = split(trim("value"), " +")
    lemmas = explode(F.slice(words, 2, size(words))).alias("lemma")
    return spark.read.text(f"{wordnet_dir}/noun.exc").select(
        words[0].alias("form"), lemmas
    )
