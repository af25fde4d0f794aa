"""TF-IDF vectors as a distributed sparse matrix for iterative algorithms."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, sort_array, struct

from textmood.operators.features import index_terms, tfidf
from textmood.sources.scratch import materialize

# Number of full partial results (or the equivalent in slices) that one task merges.
FAN_IN = 8

# Columns per slice when splitting vocabulary-sized arrays across tasks.
SLICE_COLUMNS = 2**15

# Blocks cached per RDD element. Parameters are read once for the whole bundle.
_BLOCKS_PER_BUNDLE = 16

# Sparse encoding for network transfer: (shape, flat indices of non-zeros, non-zero values).
PackedArray = tuple[tuple[int, ...], np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseBlock:
    """A batch of sparse vectors in COO ``(row, column, value)`` format, plus the batch's other columns."""

    size: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    fields: Mapping[str, np.ndarray]

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> SparseBlock:
        """Build a block by flattening the ``indices`` and ``weights`` arrays of an Arrow batch."""
        other_columns = batch.drop_columns(["indices", "weights"])
        return cls(
            size=batch.num_rows,
            row=batch["indices"].value_parent_indices().to_numpy().astype(np.int32),
            column=batch["indices"].flatten().to_numpy(),
            value=batch["weights"].flatten().to_numpy(),
            fields={
                name: other_columns[name].to_numpy(zero_copy_only=False)
                for name in other_columns.column_names
            },
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each sparse vector with a dense vector."""
        return np.bincount(self.row, self.value * dense[self.column], self.size)


Kernel = Callable[[SparseBlock, np.ndarray, np.ndarray], None]


def build_tfidf_vectors(
    df: DataFrame, vocabulary: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Materialize ``(*keep, indices, weights)`` for every row. Rows with no vocabulary terms get empty arrays."""
    entries = sort_array(collect_list(struct("term_index", "weight")))
    indexed_vocabulary = index_terms(vocabulary.select("term", "idf"))
    vectors = (
        tfidf(df, indexed_vocabulary, keep).groupBy(*keep).agg(entries.alias("entries"))
    )
    return materialize(
        df.join(vectors, list(keep), "left").select(
            *keep,
            coalesce("entries.term_index", F.array()).alias("indices"),
            coalesce("entries.weight", F.array()).alias("weights"),
        )
    )


def map_blocks(
    vectors: DataFrame,
    kernel: Callable[[SparseBlock, Any], Mapping[str, np.ndarray]],
    parameters: Any,
    schema: str,
) -> DataFrame:
    """Apply ``kernel(block, parameters)`` to every block and return its output columns as a DataFrame."""
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(parameters)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                kernel(SparseBlock.from_arrow(batch), broadcast_params.value)
            )

    return vectors.mapInArrow(apply_kernel, schema)


class SparseMatrix:
    """Context manager that caches vectors on the executors as NumPy blocks.

    Uses an RDD so that passes over the cached blocks avoid query planning and row conversion. Partial
    results are tree-aggregated on the executors. Lost blocks are recomputed from the materialized vectors.
    Parameters and results scale with the vocabulary size, which is capped.
    """

    def __init__(self, vectors: DataFrame) -> None:
        pickled = map_blocks(
            vectors,
            lambda block, _: {"block": [pickle.dumps(vars(block))]},
            None,
            "block binary",
        )
        self._bundles = pickled.rdd.map(
            lambda row: pickle.loads(row["block"])
        ).mapPartitions(_bundle_blocks)

    def __enter__(self) -> "SparseMatrix":
        self._bundles.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._bundles.unpersist()

    def total(
        self, kernel: Kernel, parameters: np.ndarray, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Accumulate ``kernel(block, parameters, totals)`` over all blocks, collecting only the final sum."""
        broadcast_params = self._bundles.context.broadcast(_pack(parameters))

        def with_parameters(
            bundles: Iterable[list],
        ) -> Iterator[tuple[list, np.ndarray]]:
            params = _unpack(broadcast_params.value)
            return ((bundle, params) for bundle in bundles)

        try:
            sums = _sum_in_slices(
                self._bundles.mapPartitions(with_parameters), kernel, shape
            ).collect()
        finally:
            broadcast_params.destroy()
        return from_slices((slice_id, _unpack(packed)) for slice_id, packed in sums)

    def sliced_total(
        self, kernel: Kernel, parameters: RDD, shape: tuple[int, ...]
    ) -> RDD:
        """Like :meth:`total`, but the parameters and result are indexed slices that stay on the executors."""
        full_params = parameters.partitionBy(1).mapPartitions(
            lambda slices: [from_slices(slices)]
        )
        return _sum_in_slices(
            self._bundles.cartesian(full_params), kernel, shape
        ).mapValues(_unpack)

    def highest(
        self, kernel: Callable[[SparseBlock, np.ndarray], tuple], parameters: np.ndarray
    ) -> tuple:
        """Return the maximum tuple produced by ``kernel(block, parameters)`` across all blocks."""
        broadcast_params = self._bundles.context.broadcast(_pack(parameters))

        def find_partition_max(bundles: Iterable[list]) -> list[tuple]:
            params = _unpack(broadcast_params.value)
            return [
                max(
                    (
                        kernel(SparseBlock(**block), params)
                        for bundle in bundles
                        for block in bundle
                    ),
                    default=(),
                )
            ]

        depth = math.ceil(math.log(max(self._bundles.getNumPartitions(), 2), FAN_IN))
        try:
            return self._bundles.mapPartitions(find_partition_max).treeReduce(
                max, depth
            )
        finally:
            broadcast_params.destroy()


def to_slices(array: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Split an array into column slices, indexed from 0."""
    return list(
        enumerate(
            np.split(
                array, range(SLICE_COLUMNS, array.shape[-1], SLICE_COLUMNS), axis=-1
            )
        )
    )


def from_slices(slices: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Reassemble an array split by :func:`to_slices`. The slices may be in any order."""
    return np.concatenate([columns for _, columns in sorted(slices)], axis=-1)


def _bundle_blocks(blocks: Iterator[dict]) -> Iterator[list]:
    while bundle := list(islice(blocks, _BLOCKS_PER_BUNDLE)):
        yield bundle


def _sum_in_slices(rdd: RDD, kernel: Kernel, shape: tuple[int, ...]) -> RDD:
    """Sum ``kernel`` over ``(bundle, parameters)`` pairs and return the total as one packed slice per partition."""
    num_slices = math.ceil(shape[-1] / SLICE_COLUMNS)

    def sum_partition(
        partition_id: int, pairs: Iterable[tuple[list, np.ndarray]]
    ) -> list[tuple[int, PackedArray]]:
        totals = np.zeros(shape)
        for bundle, params in pairs:
            for block in bundle:
                kernel(SparseBlock(**block), params, totals)
        return [
            (partition_id * num_slices + slice_id, _pack(columns))
            for slice_id, columns in to_slices(totals)
        ]

    def merge_partial_sums(sums: RDD, num_keys: int) -> RDD:
        return sums.map(lambda pair: (pair[0] % num_keys, pair[1])).reduceByKey(
            _add_packed, num_keys
        )

    sums, num_branches = (
        rdd.mapPartitionsWithIndex(sum_partition),
        rdd.getNumPartitions(),
    )
    while (num_branches := math.ceil(num_branches / (FAN_IN * num_slices))) > 1:
        sums = merge_partial_sums(sums, num_branches * num_slices)
    return merge_partial_sums(sums, num_slices)


def _pack(array: np.ndarray) -> PackedArray:
    indices = np.flatnonzero(array != 0).astype(np.int32)
    return array.shape, indices, array.ravel()[indices]


def _unpack(packed: PackedArray) -> np.ndarray:
    shape, indices, values = packed
    array = np.zeros(shape)
    array.ravel()[indices] = values
    return array


def _add_packed(left: PackedArray, right: PackedArray) -> PackedArray:
    total, (_, indices, values) = _unpack(left), right
    total.ravel()[indices] += values
    return _pack(total)
