"""Remove boilerplate lines shared by many documents, such as menus, banners and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    left,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    zeroifnull,
)

from textmood.functions.binding import let
from textmood.llm.rows import (
    SPACES,
    wrap_rows,
    lower_ascii,
    text_or_empty,
    unwrap_rows,
    join_results,
)
from textmood.llm.shuffles import salted_join, store


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines whose normalized key appears in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with whitespace trimmed and ASCII letters
    lowercased; keys shorter than ``min_length`` code points are ignored. Adds ``n_lines`` (the line count
    before removal) and ``n_dropped``.

    Null or empty text counts as one empty line. Text with no common lines is returned unchanged, including
    null, and text with only common lines becomes empty. Rows with the same id count as one document, as do
    all rows with a null id, but lines are removed per row. Keys are compared by a 128-bit hash.

    Finding common lines shuffles only hashes and positions. The texts are shuffled once, for the join
    with the positions to drop.
    """
    wrapped_df = wrap_rows(docs)
    lines_df = store(_hashed_lines(wrapped_df, min_length))
    doc_counts_df = lines_df.groupBy("line_hash", "doc_id").count()
    line_counts_df = doc_counts_df.groupBy("line_hash").agg(
        count("*").alias("documents"), F.sum("count").alias("n")
    )
    common_df = store(line_counts_df.filter(col("documents") >= min_documents))
    drop_positions_df = (
        salted_join(
            lines_df,
            common_df.select("line_hash"),
            "line_hash",
            sizes=common_df,
            by="doc_id",
        )
        .groupBy("doc_id", "version")
        .agg(collect_set("position").alias("dropped"))
    )
    text = text_or_empty("row.text")
    positions = col("dropped")
    return unwrap_rows(
        join_results(wrapped_df, drop_positions_df),
        text=when(positions.isNull(), col("row.text")).otherwise(
            _remove_lines(text, positions)
        ),
        n_lines=size(_split_lines(text)).cast("long"),
        n_dropped=zeroifnull(array_size(positions)).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hashed_lines(wrapped_df: DataFrame, min_length: int) -> DataFrame:
    lines_df = wrapped_df.select(
        "doc_id",
        "version",
        posexplode_outer(_split_lines(text_or_empty("row.text"))).alias(
            "position", "line"
        ),
    )
    key = btrim("line", lit(SPACES))
    line_hash = unhex(md5(let(key, lower_ascii))).alias("line_hash")
    meets_min_length = length(left(key, lit(min_length))) >= min_length
    return lines_df.filter(meets_min_length).select(
        "doc_id", "version", "position", line_hash
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(
                sort_array(remaining_positions), lambda position: lines[position]
            ),
            "\n",
        )

    return let(_split_lines(text), join_remaining_lines)
