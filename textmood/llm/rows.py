"""Column expressions for documents and helpers that isolate input columns from intermediate columns."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    translate,
    when,
)

SPACES = " \t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, version, row)``, nesting all input columns in ``row`` to avoid name collisions in joins.

    ``version`` is a hash that distinguishes different texts with the same id.
    """
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("version"),
        struct("*").alias("row"),
    )


def join_results(wrapped_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join wrapped rows to ``results_df``, which must have at most one row per id and version."""
    results_df = results_df.withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"}
    )
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        col("version") == col("found_version")
    )
    return wrapped_df.join(results_df, join_condition, "left").drop(
        "found_id", "found_version"
    )


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add ``results``, replacing any columns with the same name."""
    # Compute the results in a separate select so that input columns cannot shadow intermediate columns.
    combined_df = wrapped_df.select(
        "row",
        struct(*[result.alias(name) for name, result in results.items()]).alias(
            "results"
        ),
    )
    result_cols = {name: combined_df["results"].getField(name) for name in results}
    input_names = combined_df.schema["row"].dataType.names
    input_cols = [
        result_cols.pop(name.lower(), combined_df["row"].getField(name)).alias(name)
        for name in input_names
    ]
    return combined_df.select(
        *input_cols, *[result.alias(name) for name, result in result_cols.items()]
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null id, keeping the row whose text sorts last."""
    row_number_col = "_" * (1 + max(map(len, docs.columns)))
    ranked_df = docs.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(desc("text"))),
    )
    return ranked_df.filter(
        col("doc_id").isNotNull() & (col(row_number_col) == 1)
    ).drop(row_number_col)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def assign_fold(n_folds: int) -> Column:
    """Deterministically assign each document to one of ``n_folds`` folds, or null if its id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
