"""Arrow batch utilities for Spark tasks: size-limited chunks, ragged arrays and read-only broadcast state."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

# Intermediate arrays can be up to 50x the size of the input text, so this limit bounds worker memory.
CHUNK_BYTES = 2 * 2**20

_CACHE_CHUNKS = 256


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. Oversized elements get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks limited by total text size. The ``text`` column must not contain nulls."""
    for batch in batches:
        for row_slice in bounded_slices(value_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on chunks sized by its first argument (strings or lists)."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(value_lengths(batch.field(0)), CHUNK_BYTES):
                yield func(*batch[row_slice].flatten())
                pa.default_memory_pool().release_unused()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def string_array(
    offsets: np.ndarray, data: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from offsets and bytes, without copying or validating the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an array with no nulls. Inverse of :func:`string_array`."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


class MemoizedFunction:
    """Evaluate an expensive function once per distinct string, storing results in a size-limited cache."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], max_bytes: int = 32 * 2**20
    ) -> None:
        self._function, self._max_bytes = func, max_bytes
        empty_keys = pa.array([], pa.string())
        self._keys = pa.chunked_array([empty_keys])
        self._results = pa.chunked_array([func(empty_keys)])

    def __call__(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct strings and each input string's index into them."""
        encoded = strings.dictionary_encode()
        matches = pc.index_in(self._keys, value_set=encoded.dictionary)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        new_keys = encoded.dictionary.take(miss_indices)
        new_results = self._function(new_keys)
        results = pa.concat_arrays(
            [*self._results.filter(matches.is_valid()).chunks, new_results]
        )
        if (
            self._keys.num_chunks < _CACHE_CHUNKS
            and self._keys.nbytes + self._results.nbytes < self._max_bytes
        ):
            self._keys = pa.chunked_array([*self._keys.chunks, new_keys])
            self._results = pa.chunked_array([*self._results.chunks, new_results])
        result_indices = np.empty(len(results), np.int32)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(results)
        )
        return results, result_indices[encoded.indices.to_numpy()]


class _PickleByValue:
    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package.

    Each Python worker deserializes it once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))
