"""BPE encoding and decoding of documents, with long texts distributed across tasks.

A long text is recursively bisected, ignoring word boundaries, and the leaves of the resulting tree are
encoded in parallel. Adjacent token ID sequences are then merged bottom-up, re-encoding a window around
each boundary. The window doubles until both of its ends match the existing IDs. The result is exact
because a BPE encoding is the only sequence in which all adjacent token pairs are compatible.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from textmood.llm.batches import (
    chunked_udf,
    list_array,
    lengths_to_offsets,
    broadcast_by_value,
    string_array,
    struct_array,
    text_chunks,
)
from textmood.llm.byte_codec import ByteCodec
from textmood.llm.rows import text_or_empty

LEAF_LENGTH = 2**15

# The pre-tokenizer regex looks at most four characters behind or ahead, and a character is at most four tokens.
_PATTERN_REACH = 16


def encode_documents(
    docs_df: DataFrame, codec: ByteCodec, leaf_length: int = LEAF_LENGTH
) -> DataFrame:
    """Encode each row as ``(doc_id, token_ids)`` without adding special tokens, truncating or padding.

    Texts of up to ``leaf_length`` bytes are encoded without a shuffle; longer ones are split into leaves.
    The token IDs do not depend on ``leaf_length``. Null or empty text produces an empty array. Duplicate
    rows and rows with a null ``doc_id`` each produce their own output row. Extra columns are dropped.
    """
    return _encode_and_describe(
        docs_df,
        codec,
        leaf_length,
        lambda _, ids: struct_array(token_ids=ids),
        "token_ids array<int>",
    )


def round_trip(
    docs_df: DataFrame, codec: ByteCodec, leaf_length: int = LEAF_LENGTH
) -> DataFrame:
    """Encode documents as in :func:`encode_documents` and decode them in the same pass.

    Adds ``id_bytes`` (the token IDs as little-endian unsigned 32-bit integers) and the ``decoded`` text.
    """

    def build_result(worker_codec: ByteCodec, ids: pa.ListArray) -> pa.Array:
        packed_ids = string_array(
            4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4"), pa.binary()
        )
        return struct_array(
            token_ids=ids, id_bytes=packed_ids, decoded=worker_codec.decode(ids)
        )

    return _encode_and_describe(
        docs_df,
        codec,
        leaf_length,
        build_result,
        "token_ids array<int>, id_bytes binary, decoded string",
    )


def decode_ids(spark: SparkSession, ids: Column, codec: ByteCodec) -> Column:
    """Decode an array of token IDs, including special tokens. A null array decodes to an empty string."""
    codec_bc = broadcast_by_value(spark, codec)
    return chunked_udf(lambda id_lists: codec_bc.value.decode(id_lists), "string")(ids)


def _encode_and_describe(
    docs_df: DataFrame,
    codec: ByteCodec,
    leaf_length: int,
    build_result: Callable[[ByteCodec, pa.ListArray], pa.Array],
    result_schema: str,
) -> DataFrame:
    """Encode each document and return ``doc_id`` plus the columns ``build_result`` derives from its token IDs."""
    if leaf_length < 1:
        raise ValueError("a leaf holds at least one character")
    codec_bc = broadcast_by_value(docs_df.sparkSession, codec)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return build_result(codec_bc.value, codec_bc.value.encode(texts))

    def merge_leaves(ids: pa.Array, leaf_sizes: pa.Array) -> pa.Array:
        return build_result(
            codec_bc.value, _concatenate_trees(codec_bc.value, ids, leaf_sizes)
        )

    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_long = octet_length("text") > leaf_length
    split_batches = partial(_split_into_leaves, leaf_length=leaf_length)
    leaves_df = (
        texts_df.filter(is_long)
        .withColumn("digest", sha2("text", 256))
        .mapInArrow(split_batches, "doc_id long, digest string, leaf int, text string")
        .groupBy("doc_id", "digest", "leaf", "text")
        .agg(count("*").cast("int").alias("copies"))
        .withColumn(
            "ids",
            chunked_udf(
                lambda leaf_texts: codec_bc.value.encode(leaf_texts), "array<int>"
            )("text"),
        )
    )
    grouped_leaves_df = leaves_df.groupBy("doc_id", "digest", "copies").agg(
        sort_array(collect_list(struct("leaf", "ids")))["ids"].alias("leaves")
    )
    result_col = chunked_udf(merge_leaves, result_schema)(
        flatten("leaves"), transform("leaves", lambda leaf: size(leaf))
    )
    merged_df = grouped_leaves_df.select("doc_id", "copies", result_col.alias("result"))
    long_docs_df = merged_df.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    short_docs_df = texts_df.filter(~is_long).select(
        "doc_id", chunked_udf(encode_texts, result_schema)("text").alias("result")
    )
    return short_docs_df.unionByName(long_docs_df).select("doc_id", "result.*")


def bisect_text(text: str, leaf_length: int) -> list[str]:
    """Recursively split text in half until each part has at most ``leaf_length`` characters."""
    if len(text) <= leaf_length:
        return [text]
    mid = len(text) // 2
    return bisect_text(text[:mid], leaf_length) + bisect_text(text[mid:], leaf_length)


def _split_into_leaves(
    batches: Iterator[pa.RecordBatch], leaf_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        leaves_per_doc = [
            bisect_text(text, leaf_length) for text in chunk["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(leaves_per_doc)), list(map(len, leaves_per_doc))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "digest": chunk["digest"].take(row_indices),
                "leaf": pa.array(
                    [
                        index
                        for leaves in leaves_per_doc
                        for index in range(len(leaves))
                    ],
                    pa.int32(),
                ),
                "text": [
                    leaf_text for leaves in leaves_per_doc for leaf_text in leaves
                ],
            }
        )


def _concatenate_trees(
    codec: ByteCodec, ids: pa.Array, leaf_sizes: pa.Array
) -> pa.Array:
    merged_ids = [
        concatenate_leaves(
            codec, np.split(doc_token_ids.values.to_numpy(), np.cumsum(sizes)[:-1])
        )
        for doc_token_ids, sizes in zip(ids, leaf_sizes.to_pylist())
    ]
    return list_array(
        lengths_to_offsets(list(map(len, merged_ids))), np.concatenate(merged_ids)
    )


def concatenate_leaves(codec: ByteCodec, leaves: list[np.ndarray]) -> np.ndarray:
    """Merge the token IDs of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return _join(
        codec,
        concatenate_leaves(codec, leaves[:mid]),
        concatenate_leaves(codec, leaves[mid:]),
    )


def _join(codec: ByteCodec, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two encodings by re-encoding their boundary. A window edge at either end of the text needs no match."""
    ids = np.concatenate([left, right])
    overlap = radius = _PATTERN_REACH + codec.longest_added_token
    while True:
        radius *= 2
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(ids))
        while start > 0 and not codec.starts_character[ids[start]]:
            start -= 1
        while end < len(ids) and not codec.starts_character[ids[end]]:
            end += 1
        window = codec.reencode(ids[start:end])
        left_matches = start == 0 or np.array_equal(
            window[:overlap], ids[start : start + overlap]
        )
        right_matches = end == len(ids) or np.array_equal(
            window[-overlap:], ids[end - overlap : end]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], window, ids[end:]])
