"""Dictionary-based lemmatisation that treats every word as a noun (Miller, "WordNet", CACM 1995)."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

from textmood.operators.frames import (
    fits_broadcast,
    lookup_join,
    unnest,
    unnest_occurrences,
)
from textmood.sources.scratch import materialize

# (plural suffix, singular suffix) pairs for English nouns.
SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def build_lemma_table(noun_lemmas: DataFrame, exceptions_df: DataFrame) -> DataFrame:
    """Build a ``(word, lemma)`` lookup table with one row per word that has a candidate in the dictionary.

    A word's candidates are itself and either its listed exceptions or its suffix substitutions; the
    shortest one in the dictionary is chosen. The suffix rules are applied to the dictionary once, in
    reverse, so that the corpus needs a single exact lookup per word.
    """
    lemma = col("lemma")
    plurals = [
        when(
            lemma.endswith(singular),
            concat(left(lemma, length(lemma) - len(singular)), lit(plural)),
        )
        for plural, singular in SUFFIX_RULES
    ]
    irregular_df = exceptions_df.select(col("form").alias("word"), "lemma")
    regular_df = noun_lemmas.select(
        explode(array(*plurals)).alias("word"), "lemma"
    ).dropna()
    candidates_df = (
        noun_lemmas.select(lemma.alias("word"), "lemma")
        .unionByName(irregular_df.join(noun_lemmas, "lemma", "left_semi"))
        .unionByName(regular_df.join(irregular_df, "word", "left_anti"))
    )
    shortest_lemma = F.min(struct(length(lemma), lemma))["lemma"]
    return candidates_df.groupBy("word").agg(shortest_lemma.alias("lemma"))


class Lemmatizer:
    """Map words to lemmas using a ``(lemma)`` dictionary and a ``(form, lemma)`` table of irregular forms."""

    def __init__(self, noun_lemmas: DataFrame, exceptions_df: DataFrame) -> None:
        self._table = build_lemma_table(noun_lemmas, exceptions_df)

    def lemmatize(self, words_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Explode ``words`` into a bag of words with one ``(*keep, pos, word, lemma)`` row per element."""
        return self._join(unnest(words_df, keep, col("words"), "word")).select(
            *keep, "pos", "word", "lemma"
        )

    def occurrences(self, words_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one ``(*keep, lemma, is_first)`` row per element of ``words``.

        ``is_first`` is true once per lemma and input row, on the first occurrence of the highest-ranked
        form in that row. This allows computing document frequency without shuffling row IDs.
        """
        word_sets_df = words_df.withColumn("held", array_distinct("words"))
        lemmas_df = self._join(
            unnest_occurrences(word_sets_df, [*keep, "held"], col("words"), "word")
        )
        has_higher_form = arrays_overlap("higher_forms", "held").eqNullSafe(True)
        return lemmas_df.select(
            *keep, "lemma", (col("is_first") & ~has_higher_form).alias("is_first")
        )

    def merge_counts(
        self, word_counts_df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate ``(*by, word, n)`` to ``(*by, lemma, n)``, which is cheaper than lemmatising each occurrence."""
        joined_df = word_counts_df.join(
            self._table.filter(_is_inflected()), "word", "left"
        )
        return joined_df.groupBy(*by, coalesce("lemma", "word").alias("lemma")).agg(
            F.sum("n").alias("n")
        )

    @cached_property
    def _inflections(self) -> tuple[DataFrame, bool]:
        """The lookup table of inflected words, and whether it is small enough to broadcast.

        ``higher_forms`` lists the higher-ranked forms of the same lemma; the lemma itself ranks first.
        These arrays depend only on the dictionary, so they stay small regardless of corpus size.
        """
        window = Window.partitionBy("lemma").orderBy(_is_inflected(), "word")
        higher_forms = collect_list("word").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        lookup_df = materialize(
            self._table.withColumn("higher_forms", higher_forms).filter(_is_inflected())
        )
        return lookup_df, fits_broadcast(lookup_df)

    def _join(self, df: DataFrame) -> DataFrame:
        lookup_df, can_broadcast = self._inflections
        return lookup_join(df, lookup_df, ["word"], can_broadcast, "left").withColumn(
            "lemma", coalesce("lemma", "word")
        )


def _is_inflected() -> Column:
    return col("word") != col("lemma")
