"""A byte-level BPE tokenizer for Arrow arrays."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from textmood.llm.batches import (
    MemoizedFunction,
    bounded_slices,
    value_lengths,
    list_array,
    lengths_to_offsets,
    string_array,
    string_bytes,
)
from textmood.llm.words import is_space, starts_character

# Non-ASCII whitespace code points recognized by the pre-tokenizer regex.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Limit the input per call: the tokenizers library stores hundreds of bytes of metadata per input byte.
_LIBRARY_BYTES = 2**14


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; others use code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


class ByteCodec:
    """Batch encoder and decoder whose output exactly matches the ``tokenizers`` library.

    Tokens never span a word and the whitespace that follows it, so texts are split at those
    boundaries and each distinct segment is encoded only once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        pre_tokenizer_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        added_tokens_supported = all(
            token["content"].isascii()
            and len(token["content"].split()) == 1
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
        if (
            config["normalizer"]
            or config["model"].get("dropout")
            or not (pre_tokenizer_supported and added_tokens_supported)
        ):
            raise ValueError(
                "only byte-level BPE tokenizers that keep the text as it is are supported"
            )
        self._definition = json.dumps({**config, "truncation": None, "padding": None})
        self.longest_added_token = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )

    @classmethod
    def from_file(cls, path: str) -> "ByteCodec":
        """Load a tokenizer from a JSON file. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        char_to_byte = _build_char_to_byte_map()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [bytes(map(char_to_byte.__getitem__, token)) for token in tokens],
            pa.binary(),
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return value_lengths(self._token_bytes)

    @cached_property
    def _memo(self) -> MemoizedFunction:
        return MemoizedFunction(self._encode_parts)

    @cached_property
    def starts_character(self) -> np.ndarray:
        """Boolean mask, indexed by token ID, of tokens that start on a UTF-8 character boundary."""
        offsets, data = string_bytes(self._token_bytes)
        return starts_character(data[offsets[:-1]])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token IDs. Special token strings are encoded as special tokens."""
        offsets, data = string_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
        non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        space_suffixes = [
            int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _WIDE_SPACES
        ]
        is_boundary[non_ascii_ends] = ~np.isin(
            data[non_ascii_ends - 2].astype(int) * 256 + data[non_ascii_ends - 1],
            space_suffixes,
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        distinct_encodings, indices = self._memo(string_array(boundaries, data))
        encodings = distinct_encodings.take(indices)
        return list_array(
            encodings.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            encodings.values,
        )

    def _encode_parts(self, segments: pa.Array) -> pa.ListArray:
        sizes, ids = value_lengths(segments), []
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        for row_slice in bounded_slices(sizes, _LIBRARY_BYTES):
            ids += self._library_ids(strings[row_slice])
        ids = np.array(ids, np.int32)
        return list_array(
            np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), lengths_to_offsets(sizes)
            ),
            ids,
        )

    def _library_ids(self, segments: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def reencode(self, ids: np.ndarray) -> np.ndarray:
        """Decode token IDs and encode the text again. The IDs must decode to complete UTF-8 characters."""
        text = string_bytes(self._token_bytes.take(ids))[1].tobytes().decode()
        return np.array(self._library_ids([text]), np.int32)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token IDs to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._token_bytes))
        offsets, data = string_bytes(
            self._token_bytes.take(pa.array(ids, mask=is_unknown)).fill_null(b"")
        )
        text_bytes = string_array(
            offsets[lengths_to_offsets(value_lengths(id_lists))], data, pa.binary()
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )
