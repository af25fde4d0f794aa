"""DataFrame helpers that keep query plans efficient and safe at any scale."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat,
    inline,
    inline_outer,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType

BROADCAST_LIMIT_BYTES = 128 * 2**20

# Per-field overhead in a hashed relation, excluding variable-length data: slot, padding and a share of the index.
_FIELD_OVERHEAD_BYTES = 16


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in DataType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size of each row in bytes."""
    size = lit(_FIELD_OVERHEAD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size


def within_broadcast_limit(size: float) -> bool:
    """Return whether ``size``, in bytes, is within the broadcast limit."""
    return size <= BROADCAST_LIMIT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. This triggers a job, so ``df`` should be cheap to read."""
    return within_broadcast_limit(df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    can_broadcast: bool,
    how: str = "inner",
) -> DataFrame:
    """Join exploded tokens to a lookup table; ``can_broadcast`` is the table's :func:`fits_broadcast` result.

    A broadcast table is probed by a 64-bit hash, which Spark does several times faster than by
    string. The original keys are still compared, using ``between`` so they do not become equi-join keys.
    """
    if not can_broadcast:
        return df.join(table, list(on), how)
    key_aliases = {name: f"_{name}" for name in on}
    join_conditions = [xxhash64(*key_aliases) == xxhash64(*key_aliases.values())]
    join_conditions += [
        col(name).between(col(alias), col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        broadcast(table.withColumnsRenamed(key_aliases)), join_conditions, how
    ).drop(*key_aliases.values())


def join_group_totals(df: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the columns of ``totals``, which has one row per group, to each row of ``df``.

    A window function would give the same result but shuffle each group into a single task.
    """
    if by:
        return df.join(broadcast_if_small(totals), list(by))
    totals_subquery = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_subquery).select(*df.columns, "_totals.*")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it exactly once.

    After ``withColumn``, Spark copies the expression into every filter on the new column for
    predicate pushdown. It does not do so for the output of a generator.
    """
    return df.select("*", inline(F.array(struct)))


def unnest(df: DataFrame, keep: Sequence[str], array: Column, name: str) -> DataFrame:
    """Explode an expensive array into one ``(*keep, pos, name)`` row per non-null element, evaluating it only once."""
    elements = posexplode_outer("_array").alias("pos", name)
    exploded = df.select(*keep, array.alias("_array")).select(*keep, elements)
    return exploded.filter(col(name).isNotNull())


def unnest_occurrences(
    df: DataFrame, keep: Sequence[str], array: Column, name: str
) -> DataFrame:
    """Explode an array into one ``(*keep, name, is_first)`` row per non-null element.

    ``is_first`` is true once per distinct value in each array, so total occurrences and document
    frequency can both be counted by partial aggregation, without shuffling any row IDs.
    """
    sorted_arrays = df.select(*keep, sort_array(array).alias(name))
    shifted = concat(F.array(lit(None)), col(name)).alias("_previous")
    return (
        sorted_arrays.select(*keep, inline_outer(arrays_zip(name, shifted)))
        .filter(col(name).isNotNull())
        .select(
            *keep, name, (~col(name).eqNullSafe(col("_previous"))).alias("is_first")
        )
    )


def stack_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator that emits ``rows`` for each input row. Values may be columns or literals.

    Reports use it to unpivot a wide aggregation, so that classes with no records still get a row.
    """
    structs = [
        F.struct(*[lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return inline(F.array(*structs))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan of very few files across all cores before expensive per-row processing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() <= parallelism
    ):
        return df.repartition(parallelism)
    return df
