"""Word-for-word translation into English with a glossary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    size,
    transform,
    zip_with,
)

from textmood.functions.tokens import lowercase, tokenize
from textmood.operators.dictionary import TokenDictionary
from textmood.operators.ranking import top_k

TRANSLATION_ROW_LIMIT = 1000
SAMPLE_SIZE = 5


def _key(lang: Column, term: Column) -> Column:
    return concat(term, lit(" "), lang)


class Glossary:
    """Lookup table of ``(entry_id, lang, term, english)``. Uses each term's valid entry with the lowest ``entry_id``."""

    def __init__(self, table: DataFrame) -> None:
        valid_entries = table.filter(
            col("english").isNotNull() & ~col("term").contains(" ")
        )
        translations = valid_entries.groupBy("lang", "term").agg(
            min_by("english", "entry_id").alias("english")
        )
        self._dictionary = TokenDictionary(
            translations, _key(col("lang"), col("term")), col("english")
        )

    def translate_text(self, cleaned: DataFrame, lang_column: str) -> DataFrame:
        """Translate ``clean_text`` from the language in ``lang_column``, leaving unknown words unchanged.

        Adds ``translated_text`` and the counts ``source_tokens`` and ``replaced``.
        """
        tokenized = cleaned.withColumn("_source", tokenize(col("clean_text")))
        keys = transform(
            "_source", lambda token: _key(col(lang_column), lowercase(token))
        )
        words = zip_with(
            "_english", "_source", lambda english, token: coalesce(english, token)
        )
        return self._dictionary.look_up(tokenized, keys, "_english").select(
            *cleaned.columns,
            array_join(words, " ").alias("translated_text"),
            size("_source").cast("long").alias("source_tokens"),
            size(array_compact("_english")).cast("long").alias("replaced"),
        )


def sample_small_datasets(
    records: DataFrame, max_records: int = TRANSLATION_ROW_LIMIT, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``k`` records of each dataset with at most ``max_records`` records."""
    # Reading post_id here too makes both branches share one deduplication shuffle.
    sizes = records.groupBy("dataset").agg(count("post_id").alias("records"))
    small_datasets = sizes.filter(col("records") <= max_records)
    return (
        top_k(records, ["dataset"], ["post_id"], k)
        .join(small_datasets, "dataset")
        .select(*records.columns)
    )
