"""Language identification from character trigrams (based on Cavnar and Trenkle, SDAIR 1994)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    length,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    sequence,
    substr,
    when,
)

from textmood.functions.numbers import is_held_out
from textmood.functions.tokens import lower_tokens
from textmood.operators.frames import (
    fits_broadcast,
    lookup_join,
    unnest,
    join_group_totals,
)
from textmood.operators.records import with_clean_text
from textmood.sources.scratch import materialize

UNDETERMINED = "und"
TIE_TOLERANCE = 1e-9

# Each language adds a column to the query plan. Exceeding this limit suggests a malformed sample table.
MAX_LANGUAGES = 500

# Spark scans from the start of a string to take a substring, so long tokens are split into chunks first.
_CHUNK_LENGTH = 256


def explode_trigrams(tokens_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one ``(*keep, trigram)`` row per character trigram of each space-padded ``token``."""
    padded_token = concat(lit(" "), "token", lit(" "))
    overlapping_chunk_pattern = (
        f"(?s)(?=(.{{3,{_CHUNK_LENGTH + 2}}})).{{1,{_CHUNK_LENGTH}}}"
    )
    chunks = when(
        octet_length("token") <= _CHUNK_LENGTH, array(padded_token)
    ).otherwise(regexp_extract_all(padded_token, lit(overlapping_chunk_pattern), 1))
    start_positions = sequence(lit(1), length("piece") - 2)
    return (
        tokens_df.select(*keep, explode_outer(chunks).alias("piece"))
        .select(*keep, "piece", explode_outer(start_positions).alias("start"))
        .select(*keep, substr("piece", "start", lit(3)).alias("trigram"))
    )


def _explode_tokens(cleaned_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return unnest(cleaned_df, keep, lower_tokens(col("clean_text")), "token")


class LanguageDetector:
    """Naive Bayes language classifier over ``(lang, trigram, n)`` counts, with add-one smoothing."""

    def __init__(self, counts_df: DataFrame) -> None:
        self.counts = counts_df

    @classmethod
    def fit(cls, samples_df: DataFrame) -> "LanguageDetector":
        """Fit on ``(lang, text)`` rows. Tokens are pre-aggregated, so each is split only once per language."""
        cleaned_df = with_clean_text(
            samples_df.dropna(subset=["lang", "text"]), "words"
        )
        token_counts_df = (
            _explode_tokens(cleaned_df, ["lang"]).groupBy("lang", "token").count()
        )
        trigrams_df = explode_trigrams(token_counts_df, ["lang", "count"])
        return cls(
            materialize(
                trigrams_df.groupBy("lang", "trigram").agg(F.sum("count").alias("n"))
            )
        )

    def profiles(self) -> DataFrame:
        """Return the counts with ``log_prob``, the smoothed log probability of the trigram given the language."""
        joined_df = join_group_totals(self.counts, self._masses(), ["lang"])
        log_prob = log((col("n") + 1) / col("mass"))
        return joined_df.select("lang", "trigram", "n", log_prob.alias("log_prob"))

    def detect(self, cleaned_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Detect each row's language and return ``(*keep, lang, trigrams)``. ``keep`` must be a unique key.

        ``trigrams`` is the row's number of in-vocabulary trigrams. If it is 0, ``lang`` is ``und``.
        """
        denominators = dict(self._masses().orderBy("lang").take(MAX_LANGUAGES + 1))
        if len(denominators) > MAX_LANGUAGES:
            raise ValueError(f"the samples name more than {MAX_LANGUAGES} languages")
        if not denominators:
            default_cols = {"lang": lit(UNDETERMINED), "trigrams": lit(0).cast("long")}
            return cleaned_df.select(*keep).withColumns(default_cols)

        score_cols = {lang: f"score_{index}" for index, lang in enumerate(denominators)}
        weights_df = self._weights(denominators, score_cols)
        # Append a blank sentinel token that always matches, so the join keeps rows with no known trigram.
        tokens = array_append(lower_tokens(col("clean_text")), " ")
        trigrams_df = explode_trigrams(unnest(cleaned_df, keep, tokens, "token"), keep)
        scores_df = (
            lookup_join(
                trigrams_df, weights_df, ["trigram"], fits_broadcast(weights_df)
            )
            .groupBy(*keep)
            .agg(
                (count("*") - 1).alias("trigrams"),
                *[F.sum(c).alias(c) for c in score_cols.values()],
            )
            .withColumn("best", array_max(array(*score_cols.values())))
        )
        lang = when(col("trigrams") == 0, UNDETERMINED)
        for lang_code, score_col in score_cols.items():
            lang = lang.when(col(score_col) >= col("best") - TIE_TOLERANCE, lang_code)
        return scores_df.select(*keep, lang.alias("lang"), "trigrams")

    def _masses(self) -> DataFrame:
        """Return each language's smoothing denominator: its total trigram count plus the global vocabulary size."""
        vocab_size = self.counts.agg(count_distinct("trigram")).scalar()
        totals_df = self.counts.groupBy("lang").agg(F.sum("n").alias("n"))
        return totals_df.select("lang", (col("n") + vocab_size).alias("mass"))

    def _weights(
        self, denominators: dict[str, int], score_cols: dict[str, str]
    ) -> DataFrame:
        """Pivot log probabilities to one row per trigram and one column per language to avoid join fan-out."""
        agg_exprs = []
        for lang, denominator in denominators.items():
            n = F.sum(when(col("lang") == lang, col("n")).otherwise(0))
            agg_exprs.append(log((n + 1) / denominator).alias(score_cols[lang]))
        sentinel_df = self.counts.sparkSession.range(1).select(
            lit("   "), *[lit(0.0) for _ in score_cols]
        )
        return self.counts.groupBy("trigram").agg(*agg_exprs).union(sentinel_df)


def compute_holdout_confusion(documents_df: DataFrame, id_column: str) -> DataFrame:
    """Fit on a training split of ``(lang, text)`` rows and count ``(actual, detected)`` pairs on the holdout."""
    labelled_df = documents_df.dropna(subset=["lang", "text"])
    is_test_row = is_held_out(col("text"))
    detector = LanguageDetector.fit(labelled_df.filter(~is_test_row))
    test_df = with_clean_text(
        labelled_df.filter(is_test_row), "words"
    ).withColumnRenamed("lang", "actual")
    return (
        detector.detect(test_df, [id_column, "actual"])
        .groupBy("actual", col("lang").alias("detected"))
        .agg(count("*").alias("n"))
        .withColumn("share", col("n") / F.sum("n").over(Window.partitionBy("actual")))
    )
