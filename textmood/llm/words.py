"""Vectorised word tokenisation into flat NumPy arrays, with 64-bit word and n-gram hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from textmood.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    string_array,
    string_bytes,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_VECTORISED_BYTES = 32


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes A-Z."""
    return (data >= ord("A")) & (data <= ord("Z"))


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes 0-9."""
    return (data >= ord("0")) & (data <= ord("9"))


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the leading byte of each UTF-8 character."""
    return (data & 0xC0) != 0x80


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which distributes 64-bit values uniformly without collisions."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive hashes."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for shift in range(1, length):
        combined *= _GOLDEN_RATIO
        combined += hashes[shift : shift + num_ngrams]
    return splitmix64_mix(combined)


@dataclass
class Words:
    """A tokenised chunk of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``first[t]`` to ``first[t + 1] - 1``.
    """

    offsets: np.ndarray
    data: np.ndarray
    in_word: np.ndarray

    def __post_init__(self) -> None:
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.in_word[1:] != self.in_word[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self.in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self.in_word) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace, without normalisation."""
        offsets, data = string_bytes(texts)
        return cls(offsets, data, ~is_space(data))

    @classmethod
    def terms_of(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and split on whitespace and on ASCII, Latin-1 and typographic punctuation."""
        offsets, data = string_bytes(pc.utf8_lower(texts))
        in_word = (data >= 0x80) | is_upper(data ^ 0x20) | is_digit(data)
        latin1_punctuation = np.flatnonzero(data == 0xC2)
        general_punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        in_word[latin1_punctuation[:, None] + np.arange(2)] = False
        in_word[general_punctuation[:, None] + np.arange(3)] = False
        return cls(offsets, data, in_word)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        return string_array(
            lengths_to_offsets(self.ends - self.starts), self.data[self.in_word]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        byte_masks = np.array([256**count - 1 for count in range(9)], np.uint64)
        hashes = splitmix64_mix(lengths)
        remaining = slice(None)
        for offset in range(0, _VECTORISED_BYTES, 8):
            block = (
                uint64_view[self.starts[remaining] + offset]
                & byte_masks[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = splitmix64_mix(hashes[remaining] ^ block)
            remaining = np.flatnonzero(lengths > offset + 8)
        spans = zip(self.starts[remaining].tolist(), self.ends[remaining].tolist())
        hashes[remaining] = np.array(
            [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window within a single text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first[:-1], counts
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words in any of the word index ranges ``[start, end)``."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.first))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))
