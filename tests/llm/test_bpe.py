"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows
from textmood.llm.bpe import (
    concatenate_leaves,
    decode_ids,
    encode_documents,
    bisect_text,
)
from textmood.llm.byte_codec import ByteCodec
from textmood.llm.inputs import tokenizer_file

PIECES = [
    "a",
    "the",
    "ing",
    "'s",
    "'",
    "ll",
    "!",
    "0",
    "12",
    "é",
    "漢字",
    "😀",
    "<|endoftext|>",
    "<|end",
]
PIECES += [
    "\x00",
    "\x1c",
    " ",
    " ",
    "\n",
    "\t",
    "\r\n",
    "\x85",
    "\xa0",
    *map(chr, (0x1680, 0x2003, 0x205F, 0x3000)),
]


def edge_case_texts(count, length):
    """Generate texts from a few distinct pieces each, so that long runs without whitespace are common."""
    rng = random.Random(11)
    return [
        "".join(
            rng.choices(rng.sample(PIECES, rng.randint(1, 6)), k=rng.randrange(length))
        )
        for _ in range(count)
    ]


def test_codec_matches_reference_with_cold_and_warm_cache(codec, library_ids):
    texts = edge_case_texts(3000, 30)
    for batch in (texts[:2000], texts[1000:], [""]):
        encoded = codec.encode(pa.array(batch))
        assert encoded.to_pylist() == list(map(library_ids, batch))
        assert codec.decode(encoded).to_pylist() == batch


@pytest.mark.parametrize("leaf_length", [3, 70])
def test_concatenated_leaves_match_full_text_encoding(codec, library_ids, leaf_length):
    for text in [
        *edge_case_texts(80, 400),
        "a" * 1001,
        "b" + "0" * 1500,
        "=" * 9001,
        "\n" * 999 + "x",
    ]:
        leaves = [
            np.array(library_ids(chunk), np.int32)
            for chunk in bisect_text(text, leaf_length)
        ]
        assert concatenate_leaves(codec, leaves).tolist() == library_ids(text)


def test_decoding_arbitrary_ids_matches_reference(codec, library):
    rng = random.Random(12)
    id_lists = [
        rng.choices([*range(100, 300), 50256, 60000], k=rng.randrange(8))
        for _ in range(1000)
    ]
    decoded = codec.decode(
        pa.array([*id_lists, None], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [*library.decode_batch(id_lists, skip_special_tokens=False), ""]


@pytest.mark.parametrize("leaf_length", [150, 2**15])
def test_document_encode_decode_round_trip(spark, codec, library_ids, leaf_length):
    rows = [*enumerate(edge_case_texts(100, 300)), *edge_case_rows()]
    encoded_df = encode_documents(
        with_conflicting_columns(spark, rows, "token_ids", "leaf"), codec, leaf_length
    )
    decoded_df = encoded_df.withColumn(
        "text", decode_ids(spark, encoded_df["token_ids"], codec)
    )
    assert_same_rows(
        decoded_df, [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    )


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteCodec.from_file(tokenizer_file("word_bpe_49k.json"))
