"""Convert raw rows to records: the deduplicated, valid texts used by all downstream analyses."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    length,
    min_by,
    when,
    zeroifnull,
)

from textmood.functions.cleaning import CLASSIC_RULES, Rule, clean_text
from textmood.functions.numbers import fingerprint
from textmood.functions.tokens import lower_tokens, plain_tokens, remove_stopwords
from textmood.operators.frames import stack_rows

_RECORD_COLUMNS = ("post_id", "dataset", "text", "app_lang", "posted_at")


def normalize_text_column(df: DataFrame, column: str | None = None) -> DataFrame:
    """Rename ``column`` (default: the first) to ``text``, suffixing other columns of that name with their index."""
    position = 0 if column is None else df.columns.index(column)
    names = [
        f"{name}_{index}" if name.lower() == "text" else name
        for index, name in enumerate(df.columns)
    ]
    names[position] = "text"
    return df.toDF(*names)


def drop_null_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows with null text. Empty and whitespace-only strings are kept."""
    return df.filter(col(column).isNotNull())


def drop_header_rows(df: DataFrame, header: Column | str) -> DataFrame:
    """Drop header rows repeated in exported data. A null header matches nothing."""
    return df.filter(~(col("text") == header).eqNullSafe(True))


def get_header_texts(datasets: DataFrame) -> DataFrame:
    """Return the ``(dataset, text)`` pairs that identify header rows."""
    return datasets.select("dataset", col("header").alias("text"))


def filter_valid_posts(posts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Keep rows whose text is neither null nor their dataset's header. Supports streaming DataFrames."""
    return drop_null_text(posts).join(
        get_header_texts(datasets), ["dataset", "text"], "left_anti"
    )


def dedup_records(posts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Deduplicate valid posts by ``(dataset, text)``, keeping the one with the lowest ``post_id``.

    Texts are compared before cleaning. Partial aggregation collapses duplicates before the shuffle,
    so a very frequent text does not cause skew, and Spark prunes unused aggregates.
    """
    records = posts.groupBy("dataset", "text").agg(*_first_post_aggs())
    return filter_valid_posts(records, datasets).select(*_RECORD_COLUMNS)


def dedup_records_with_counts(posts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedup_records` and add ``copies``, the distinct post count per record.

    Posts are counted by a hash key, so the full texts are still shuffled only once.
    """
    post_metadata = posts.select(
        record_key(), "post_id", "app_lang", "posted_at"
    ).distinct()
    counts = post_metadata.groupBy("record_key").agg(
        *_first_post_aggs(), count("*").alias("copies")
    )
    return filter_valid_posts(
        get_distinct_keyed_texts(posts).join(counts, "record_key"), datasets
    ).select(*_RECORD_COLUMNS, "copies")


def record_key() -> Column:
    """Return the hash key of a post's dataset and text."""
    return fingerprint("dataset", "text").alias("record_key")


def get_distinct_keyed_texts(posts: DataFrame) -> DataFrame:
    """Return distinct ``(record_key, dataset, text)`` rows, partitioned by key so joins on it do not reshuffle them."""
    return posts.groupBy(record_key()).agg(
        first("dataset").alias("dataset"), first("text").alias("text")
    )


def _first_post_aggs() -> list[Column]:
    metadata_aggs = [
        min_by(name, "post_id").alias(name) for name in ("app_lang", "posted_at")
    ]
    return [F.min("post_id").alias("post_id"), *metadata_aggs]


# Cache these two expressions: nearly every plan uses them, and building them takes many JVM calls.
@cache
def _clean_text_expr(profile: str) -> Column:
    return clean_text(col("text"), profile)


@cache
def _tokens_expr() -> Column:
    return lower_tokens(col("clean_text"))


def with_clean_text(df: DataFrame, profile: str = "classic") -> DataFrame:
    """Add ``clean_text`` by applying the profile's cleaning rules to ``text``."""
    return df.withColumn("clean_text", _clean_text_expr(profile))


def with_tokens(cleaned: DataFrame) -> DataFrame:
    """Add ``tokens``, the lowercase tokens of ``clean_text``, unless the column already exists."""
    return (
        cleaned
        if "tokens" in cleaned.columns
        else cleaned.withColumn("tokens", _tokens_expr())
    )


def get_tokens_column(cleaned: DataFrame) -> Column | None:
    """Return the column added by :func:`with_tokens`, or ``None`` if it is missing."""
    return col("tokens") if "tokens" in cleaned.columns else None


def with_words(cleaned: DataFrame) -> DataFrame:
    """Add ``words``, the words of ``clean_text`` in their original order with stopwords removed."""
    return cleaned.withColumn(
        "words",
        remove_stopwords(plain_tokens(col("clean_text"), get_tokens_column(cleaned))),
    )


def preview(df: DataFrame, n: int = 5, order: str = "post_id") -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order`` for deterministic output."""
    return df.orderBy(order).limit(n)


def compute_rule_impact(
    records: DataFrame, rules: Sequence[Rule] = CLASSIC_RULES
) -> DataFrame:
    """Compute the changed record count and net length change for each cleaning step, numbered from 1."""
    staged = records.select(col("text").alias("after_0"))
    metrics = []
    for step, rule in enumerate(rules, start=1):
        before = col(f"after_{step - 1}")
        after = col(f"after_{step}")
        staged = staged.withColumn(f"after_{step}", rule(before))
        length_change = when(after != before, length(after) - length(before))
        metrics.append(
            {
                "step": step,
                "records_changed": count_if(after != before),
                "length_change": zeroifnull(F.sum(length_change)),
            }
        )
    return staged.select(stack_rows(metrics))
