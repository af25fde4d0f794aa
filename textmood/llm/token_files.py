"""Write a corpus as one compressed stream of token ids, and read it back in full or by range.

A token directory contains two tables. Both are written through Spark's commit protocol, so retried tasks
leave no partial output and any file system is supported:

- ``segments``: each row holds the token ids of consecutive documents as :mod:`~textmood.llm.pfor` blocks, the
  block offsets, and the documents' ids and lengths. ``offset`` is the row's token offset within its ``part``.
- ``parts``: the start offset of each part in the full stream. It is written last and marks the output complete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit

from textmood.llm import pfor
from textmood.llm.batches import (
    value_lengths,
    list_array,
    lengths_to_offsets,
    broadcast_by_value,
    string_array,
    text_chunks,
)
from textmood.llm.byte_codec import ByteCodec
from textmood.llm.rows import text_or_empty

_SEGMENTS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<int>, "
    "block_starts array<int>, blocks binary"
)
_PARTS_SCHEMA = "part int, part_start long"


def write_token_files(
    docs: DataFrame, path: str, codec: ByteCodec, end_id: int, percentile: float = 90
) -> None:
    """Encode all texts, append ``end_id`` to each, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and rows
    with the same id are sorted by text. Other columns are dropped. ``path`` must not already contain
    token files. The input is range-partitioned by ``doc_id``, so no task processes the whole stream.
    """
    broadcast_codec = broadcast_by_value(docs.sparkSession, codec)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in text_chunks(batches):
            encoded = broadcast_codec.value.encode(chunk["text"])
            ids = np.insert(
                encoded.values.to_numpy().view(np.uint32),
                encoded.offsets.to_numpy()[1:],
                end_id,
            )
            blocks, starts = pfor.pack(ids, percentile)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": _to_single_list_array(chunk["doc_id"]),
                    "lengths": _to_single_list_array(value_lengths(encoded) + 1),
                    "block_starts": _to_single_list_array(starts.astype(np.int32)),
                    "blocks": [blocks.tobytes()],
                }
            )
            offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write.parquet(
        f"{path}/segments", compression="none"
    )

    part_sizes = (
        _read_segments(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's token offset in the stream. ``ids`` holds its token ids, including the
    end id, as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    return _read_segments_with_offsets(spark, path).mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """Read the token ids at stream offsets ``[first, end)`` as contiguous ``(start, ids)`` runs."""
    start = col("start")
    overlaps = greatest(start, lit(first)) < least(start + col("n_tokens"), lit(end))
    decode_range = partial(_decode_token_range, first=first, end=end)
    return (
        _read_segments_with_offsets(spark, path)
        .filter(overlaps)
        .mapInArrow(decode_range, "start long, ids binary")
    )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return list_array(np.array([0, len(values)]), values)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read segments with their global ``start`` offset. ``parts`` has one small row per write task, so it is broadcast."""
    parts = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    return (
        _read_segments(spark, path)
        .join(parts, "part")
        .withColumn("start", col("part_start") + col("offset"))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_token_ids(segment: pa.StructScalar, first: int, end: int) -> np.ndarray:
    blocks = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
    return pfor.unpack_range(
        blocks, segment["block_starts"].values.to_numpy(), first, end
    ).astype("<u4", copy=False)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in _rows(batches):
        offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": string_array(
                    4 * offsets, _decode_token_ids(segment, 0, offsets[-1]), pa.binary()
                ),
            }
        )


def _decode_token_range(
    batches: Iterator[pa.RecordBatch], first: int, end: int
) -> Iterator[pa.RecordBatch]:
    for segment in _rows(batches):
        start = segment["start"].as_py()
        ids = _decode_token_ids(
            segment,
            max(first - start, 0),
            min(end - start, segment["n_tokens"].as_py()),
        )
        yield pa.record_batch({"start": [max(first, start)], "ids": [ids.tobytes()]})
