"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128; the last block is padded with its final value. All numbers are
little-endian. Block layout:

====================  ===========================================================================
4 bytes               the block minimum, subtracted from each value to give its residual
1 byte                ``width``: bit width of the residual at the chosen percentile
1 byte                ``exceptions``: number of residuals that need more than ``width`` bits
1 byte                ``patch_size``: bytes needed for the high bits of the largest residual
16 * width bytes      the low ``width`` bits of each residual, least significant bits first
per exception         1 byte for the index in the block, ``patch_size`` bytes for the high bits
====================  ===========================================================================
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from textmood.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_size", "u1")]
)
_WORD_BITS = 32


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return the encoded bytes and the start offset of each block."""
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    blocks = (
        np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    base = blocks.min(axis=1)
    blocks -= base[:, None]
    rank = math.ceil(percentile / 100 * BLOCK_SIZE) - 1
    width = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> width[:, None].astype(np.uint32)
    block_idx, value_idx = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    exception_counts = np.bincount(block_idx, minlength=len(blocks))
    patch_size = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    headers = np.rec.fromarrays(
        [base, width, exception_counts, patch_size], dtype=_HEADER
    )
    offsets = lengths_to_offsets(
        _HEADER.itemsize + BLOCK_SIZE // 8 * width + exception_counts * (1 + patch_size)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[starts[:, None] + np.arange(_HEADER.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER.itemsize)
    for bits in np.unique(width[width > 0]).tolist():
        payloads = sliding_window_view(data, BLOCK_SIZE // 8 * bits, writeable=True)
        payloads[starts[width == bits] + _HEADER.itemsize] = _pack_bits(
            blocks[width == bits], bits
        )
    entry_offsets = _exception_entries(headers, starts)[1]
    patches = high_bits[block_idx, value_idx]
    data[entry_offsets] = value_idx
    for byte in range(patch_size.max(initial=0)):
        has_byte = patch_size[block_idx] > byte
        data[entry_offsets[has_byte] + 1 + byte] = (
            patches[has_byte] >> 8 * byte
        ) & 0xFF
    return data, starts


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``starts``, which can be any selection of the offsets returned by :func:`pack`."""
    headers = data[starts[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER)[:, 0]
    width = headers["width"]
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bits in np.unique(width[width > 0]).tolist():
        payloads = sliding_window_view(data, BLOCK_SIZE // 8 * bits)
        blocks[width == bits] = _unpack_bits(
            payloads[starts[width == bits] + _HEADER.itemsize], bits
        )
    block_idx, entry_offsets = _exception_entries(headers, starts)
    patches = np.zeros(len(entry_offsets), np.uint32)
    for byte in range(headers["patch_size"].max(initial=0)):
        has_byte = headers["patch_size"][block_idx] > byte
        patches[has_byte] |= (
            data[entry_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_idx, data[entry_offsets]] |= patches << width[block_idx]
    blocks += headers["base"][:, None]
    return blocks.ravel()


def unpack_range(
    data: np.ndarray, starts: np.ndarray, first: int, end: int
) -> np.ndarray:
    """Return the values at indices ``[first, end)``, decoding only the blocks that contain them."""
    offset = first % BLOCK_SIZE
    return unpack(data, starts[first // BLOCK_SIZE : -(-end // BLOCK_SIZE)])[
        offset : offset + end - first
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _exception_entries(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    width, exception_counts, patch_size = (
        headers[name].astype(np.int64) for name in ("width", "exceptions", "patch_size")
    )
    block_idx = np.repeat(np.arange(len(starts)), exception_counts)
    list_starts = starts + _HEADER.itemsize + BLOCK_SIZE // 8 * width
    return block_idx, list_starts[block_idx] + concat_ranges(
        np.zeros_like(exception_counts), exception_counts
    ) * (1 + patch_size[block_idx])


def _pack_bits(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack the blocks. Each group of 32 values fills exactly ``bits`` words, so shifts vectorize across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T) & np.uint32(
        2**bits - 1
    )
    words = np.zeros((bits, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, _WORD_BITS)
        words[word_idx] |= lane << shift
        if shift + bits > _WORD_BITS:
            words[word_idx + 1] |= lane >> (_WORD_BITS - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(payloads: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(payloads.view("<u4").reshape(-1, bits).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, _WORD_BITS)
        lane[:] = words[word_idx] >> shift
        if shift + bits > _WORD_BITS:
            lane |= words[word_idx + 1] << (_WORD_BITS - shift)
    return (lanes & np.uint32(2**bits - 1)).T.reshape(len(payloads), BLOCK_SIZE)
