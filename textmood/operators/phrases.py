"""Rule-based sentiment scoring, following De Smedt and Daelemans, "Pattern for Python" (JMLR 2012).

Input rows contain two arrays of equal length: a text's lower-case ``tokens``, and their lexicon
``entries``, null for unknown words. A token with an entry is a *hit*.

* A hit is negated if a negation precedes it, either directly or separated only by one-character non-hits.
* A hit is modified if the previous hit is a modifier and no token between them is longer than two
  characters. Every hit that is not modified starts a *phrase*.
* A phrase's scores are those of its last hit, multiplied by the intensity of the preceding modifier,
  if any. A negated modifier divides instead, so "not very good" is milder than "not good".
* If a phrase contains a negated hit, its polarity is multiplied by -0.5.

Scoring uses only per-row array operations, so it is linear in the length of the text and needs no
shuffle. The lambdas are written in SQL, which is more readable here than nested Python lambdas.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from textmood.functions.numbers import snap_to_zero
from textmood.functions.sentiment import sentiment_label
from textmood.operators.frames import with_struct_fields

# Words that negate the next hit, and negative contractions spelled without the apostrophe.
NEGATIONS = ("no", "not", "never")
CONTRACTIONS = (
    "isnt",
    "wasnt",
    "arent",
    "werent",
    "dont",
    "doesnt",
    "didnt",
    "cant",
    "wont",
)

# Per hit: its token position, and whether it is negated and modified.
_HIT_POSITIONS_SQL = (
    "array_remove(transform(entries, (entry, pos) -> if(entry IS NULL, -1, pos)), -1)"
)
_NEGATED_FLAGS_SQL = """
    transform(_hits, (pos, hit) -> array_contains(_negations, get(tokens,
        CASE WHEN length(get(tokens, pos - 1)) > 1 THEN pos - 1
             ELSE array_max(filter(sequence(coalesce(get(_hits, hit - 1), -1), pos - 1), (earlier, step) ->
                 step = 0 OR length(tokens[earlier]) > 1 OR array_contains(_negations, tokens[earlier])))
        END)) IS TRUE)
"""
_MODIFIED_FLAGS_SQL = """
    transform(_hits, (pos, hit) ->
        CASE WHEN get(entries, get(_hits, hit - 1)).is_modifier
             THEN forall(sequence(_hits[hit - 1] + 1, pos),
                         later -> later = pos OR length(tokens[later]) <= 2)
             ELSE false
        END)
"""

# Per phrase: the indices of its first and last hit.
_PHRASE_STARTS_SQL = (
    "array_remove(transform(_modified, (modified, hit) -> if(modified, -1, hit)), -1)"
)
_PHRASE_ENDS_SQL = (
    "transform(_firsts, (head, n) -> coalesce(get(_firsts, n + 1), size(_hits)) - 1)"
)

# Expressions over a single phrase, which spans hit indices `head` to `tail` inclusive.
_IS_NEGATED_SQL = "(_negated[head] OR head < tail AND exists(sequence(head, tail), hit -> _negated[hit]))"
_PHRASE_WORDS_SQL = (
    "array_join(transform(sequence(head, tail), hit -> tokens[_hits[hit]]), ' ')"
)


def _scaled_score_sql(field: str) -> str:
    score = f"entries[_hits[tail]].{field}"
    intensity = "entries[_hits[tail - 1]].intensity"
    scaled_score = (
        f"if(_negated[tail - 1], {score} / {intensity}, {score} * {intensity})"
    )
    return f"if(head = tail, {score}, greatest(-1D, least(1D, {scaled_score})))"


# Adding zero normalises the -0.0 produced by a negated neutral word to 0.0.
_POLARITY_SQL = (
    f"{_scaled_score_sql('polarity')} * if({_IS_NEGATED_SQL}, -0.5D, 1D) + 0D"
)
_SUBJECTIVITY_SQL = _scaled_score_sql("subjectivity")


def _per_phrase_sql(expression: str) -> str:
    return f"zip_with(_firsts, _lasts, (head, tail) -> {expression})"


def _phrase_mean_sql(expression: str) -> str:
    total = f"aggregate({_per_phrase_sql(expression)}, 0D, (so_far, score) -> so_far + score)"
    return f"{total} / greatest(size(_firsts), 1)"


def _with_spans(annotated_df: DataFrame, negations: Sequence[str]) -> DataFrame:
    """Add the intermediate arrays for hit positions, hit flags and phrase boundaries.

    Each array is referenced more than once, which keeps Spark from inlining it into a lambda.
    """
    return (
        annotated_df.withColumns(
            {"_hits": expr(_HIT_POSITIONS_SQL), "_negations": lit(list(negations))}
        )
        .withColumns(
            {
                "_negated": expr(_NEGATED_FLAGS_SQL),
                "_modified": expr(_MODIFIED_FLAGS_SQL),
            }
        )
        .withColumn("_firsts", expr(_PHRASE_STARTS_SQL))
        .withColumn("_lasts", expr(_PHRASE_ENDS_SQL))
    )


def with_phrases(
    annotated_df: DataFrame, negations: Sequence[str] = NEGATIONS
) -> DataFrame:
    """Add ``phrases``, an array of ``(pos, words, negated, polarity, subjectivity)``."""
    phrase_sql = (
        f"struct(_hits[head] AS pos, {_PHRASE_WORDS_SQL} AS words, {_IS_NEGATED_SQL} AS negated, "
        f"{_POLARITY_SQL} AS polarity, {_SUBJECTIVITY_SQL} AS subjectivity)"
    )
    phrases = expr(_per_phrase_sql(phrase_sql)).alias("phrases")
    return _with_spans(annotated_df, negations).select(*annotated_df.columns, phrases)


def with_scores(
    annotated_df: DataFrame, negations: Sequence[str] = NEGATIONS, prefix: str = ""
) -> DataFrame:
    """Add ``polarity`` and ``subjectivity``, averaged over the phrases (0 if there are none), and ``sentiment``."""
    polarity_col = f"{prefix}polarity"
    mean_scores = struct(
        expr(_phrase_mean_sql(_POLARITY_SQL)).alias(polarity_col),
        expr(_phrase_mean_sql(_SUBJECTIVITY_SQL)).alias(f"{prefix}subjectivity"),
    )
    return (
        with_struct_fields(_with_spans(annotated_df, negations), mean_scores)
        .select(*annotated_df.columns, polarity_col, f"{prefix}subjectivity")
        .withColumn(polarity_col, snap_to_zero(col(polarity_col)))
        .withColumn(f"{prefix}sentiment", sentiment_label(col(polarity_col)))
    )
