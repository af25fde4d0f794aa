"""Shuffle utilities that keep partitions balanced under heavy key skew."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from textmood.llm.batches import changes, list_array, text_chunks
from textmood.session import session_settings
from textmood.sources.scratch import materialize

ROWS_PER_SALT = 256
MAX_SALTS = 2**16
MAX_SALTED_KEYS = 100_000

# Larger bucket counts use a multi-stage shuffle so that the packed arrays stay long.
MAX_FAN_OUT = 4096

_MIN_ARRAY_LENGTH = 64
_POSTINGS_PER_BUCKET = 500_000
_POSTINGS_PER_FLUSH = 1_000_000


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory, clean up its shuffle files and return a scan of the output."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def salt_count(n_rows: Column) -> Column:
    """Return the number of salt values for a key with ``n_rows`` rows."""
    return least(ceil(n_rows / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")


def explode_salts(n_salts: Column) -> Column:
    """Generate one row per salt value, from 0 to ``n_salts - 1``."""
    return explode(sequence(lit(0), n_salts - 1))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    sizes: DataFrame,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a table with one row per key, salting hot keys with a hash of the ``by`` column.

    ``sizes`` gives the row count ``n`` per key. A hot key must account for more than ``1 / MAX_SALTED_KEYS``
    of those rows, so fewer than ``MAX_SALTED_KEYS`` keys are ever broadcast.
    """
    skew_threshold = sizes.agg(F.sum("n") / MAX_SALTED_KEYS).scalar()
    hot_keys_df = sizes.filter(col("n") > greatest(skew_threshold, lit(ROWS_PER_SALT)))
    hot_keys_df = broadcast(
        hot_keys_df.select(key, salt_count(col("n")).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = (
        df.join(hot_keys_df, key, "left")
        .withColumn("_salt", pmod(F.hash(by), n_salts))
        .drop("_salts")
    )
    replicated_df = (
        table.join(hot_keys_df, key, "left")
        .withColumn("_salt", explode_salts(n_salts))
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def repeated_postings(
    texts_df: DataFrame,
    build_postings: Callable[[pa.RecordBatch], pa.RecordBatch],
    columns: dict[str, str],
    estimated_postings: int,
) -> DataFrame:
    """Return the postings whose ``key``, a uniformly distributed 64-bit hash, occurs more than once in the corpus.

    ``build_postings`` maps a chunk of rows to postings with the names and types in ``columns``. There is
    about one posting for every few words and most keys are unique, so postings are shuffled as packed arrays,
    one row per chunk and hash bucket, and only those with repeated keys are expanded into rows.
    ``estimated_postings`` is the approximate total, used to choose the bucket count.
    """
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_partitions, estimated_postings // _POSTINGS_PER_BUCKET)

    def filter_repeated(blocks: pa.Table) -> pa.Table:
        postings = unpack_postings(blocks)
        if blocks["bucket"][0].as_py() < 0:
            return postings
        codes = postings["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        return postings.filter(np.bincount(codes)[codes] > 1)

    output_schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    # A posting's bucket depends on the rest of its batch, so a retried task must see its rows in the same order.
    sorted_df = texts_df.sortWithinPartitions(*texts_df.columns)
    packed_df = pack_postings(
        sorted_df,
        lambda batches: map(build_postings, text_chunks(batches)),
        columns,
        "key",
        n_buckets,
        divert_surplus=True,
    )
    return packed_df.groupBy("bucket").applyInArrow(filter_repeated, output_schema)


def choose_bucket_count(spark: SparkSession, postings: int) -> int:
    """Choose enough buckets for each to fit in memory, with several per task if the packed arrays stay long enough.

    Rebucketing splits the postings into a number of arrays equal to the square of the bucket count.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(4 * n_partitions, math.isqrt(postings // _MIN_ARRAY_LENGTH)),
        postings // _POSTINGS_PER_BUCKET,
        1,
    )


def pack_postings(
    df: DataFrame,
    build_postings: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    columns: dict[str, str],
    by: str,
    n_buckets: int,
    divert_surplus: bool = False,
) -> DataFrame:
    """Apply ``build_postings`` to each partition and pack the output into rows of a ``bucket`` and one array per column.

    The bucket is the ``by`` column modulo a number that is at least ``n_buckets``. With ``divert_surplus``, most
    postings of a hot key go to overflow buckets with negative ids, but at least two stay in the original bucket.
    """
    levels = max(math.ceil(math.log(n_buckets, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(n_buckets ** (1 / levels))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_bucket(postings, by, fan_out, divert_surplus)
            for postings in _coalesce_batches(build_postings(batches))
        )

    def repack(
        batches: Iterator[pa.RecordBatch], n_level_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        flattened = (
            pa.record_batch({name: batch[name].flatten() for name in columns})
            for batch in batches
        )
        return (
            _pack_by_bucket(postings, by, n_level_buckets, divert_surplus)
            for postings in _coalesce_batches(flattened)
        )

    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in columns.items()
    )
    packed_df = df.mapInArrow(pack, f"bucket long, {array_fields}")
    is_overflow = col("bucket") < 0
    for level in range(2, levels + 1):
        stored_df = store(packed_df)
        rebalanced_df = (
            stored_df.filter(~is_overflow)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", *columns)
        )
        repacked_df = rebalanced_df.mapInArrow(
            partial(repack, n_level_buckets=fan_out**level), stored_df.schema
        )
        packed_df = repacked_df.unionByName(stored_df.filter(is_overflow))
    return packed_df


def unpack_postings(blocks: pa.Table) -> pa.Table:
    """Flatten the output of :func:`pack_postings` into one row per posting."""
    return pa.table(
        {
            name: blocks[name].combine_chunks().flatten()
            for name in blocks.column_names
            if name != "bucket"
        }
    )


def sorted_groups(batches: Iterable[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """Yield one table per value of the integer column ``by``. The batches must be sorted by that column."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(changes(batch[by].to_numpy())), len(batch)]
        )
    )
    for _, group in groupby(slices, lambda batch_slice: batch_slice[by][0].as_py()):
        yield pa.Table.from_batches(group)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for postings in batches:
        pending.append(postings)
        if sum(map(len, pending)) >= _POSTINGS_PER_FLUSH:
            yield pa.concat_batches(pending)
            pending = []
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def _pack_by_bucket(
    postings: pa.RecordBatch, by: str, n_buckets: int, divert_surplus: bool
) -> pa.RecordBatch:
    """Pack postings into one row of arrays per bucket.

    A bucket needs only two postings to detect a repeated key. The rest can be diverted to a pass-through
    overflow bucket with a negative id specific to this chunk, so that a hot key does not overload a single task.
    """
    keys = postings[by].to_numpy()
    bucket = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    if divert_surplus:
        key_order = np.argsort(keys)
        bucket[key_order[2:][keys[key_order[2:]] == keys[key_order[:-2]]]] = n_buckets
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(changes(bucket[order]))
    bucket_ids = bucket[order[starts]].astype(np.int64)
    bucket_ids[bucket_ids == n_buckets] = -1 - keys.sum() % 2**62
    offsets = np.append(starts, len(keys))
    arrays = {
        name: list_array(offsets, postings[name].take(order))
        for name in postings.schema.names
    }
    return pa.record_batch({"bucket": bucket_ids, **arrays})
