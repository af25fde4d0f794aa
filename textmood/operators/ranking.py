"""Ranking operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from textmood.functions.literals import nested_literal
from textmood.operators.frames import join_group_totals
from textmood.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, by: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000 Spark limits every partition to ``k`` rows per group before the shuffle.
    Use :func:`with_row_number` for larger ``k``.
    """
    if not by:
        top_df = df.orderBy(*order_by).limit(k).coalesce(1)
        return top_df.withColumn(
            "place", (monotonically_increasing_id() + 1).cast("int")
        )
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group. ``order_by`` must not produce ties.

    Rows are sorted across partitions and numbered within each one. Only each partition's row count
    and first ID are collected to the driver to compute the global offsets.
    """
    id_cols = {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*by, *order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    cumulative_rows = 0
    for partition_id, row_count, first_row_id in partition_stats:
        offsets[partition_id] = cumulative_rows - first_row_id
        cumulative_rows += row_count

    global_row_number = col("_serial") + get(
        nested_literal(offsets, "array<bigint>"), "_part"
    )
    numbered_df = sorted_df.select(*df.columns, global_row_number.alias(output_col))
    if not by:
        return numbered_df
    group_starts_df = materialize(
        numbered_df.groupBy(*by).agg(F.min(output_col).alias("_start"))
    )
    group_row_number = col(output_col) - col("_start")
    return join_group_totals(numbered_df, group_starts_df, by).select(
        *df.columns, group_row_number.alias(output_col)
    )
