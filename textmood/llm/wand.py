"""Threshold retrieval from an inverted index with block-max WAND (Ding and Suel, 2011).

Queries are processed in batches, one per row of a cursor matrix, so that the loops are vectorised in NumPy.
"""

from collections.abc import Iterator

import numpy as np

from textmood.llm.batches import changes

NO_TERM = 0
BLOCK_POSTINGS = 8

_QUERY_BATCH_SIZE = 8192

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Posting lists sorted by item and split into blocks, each storing its last item and maximum weight."""

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray
    ) -> None:
        """Index distinct (term, item) pairs with positive weights. Term ids start at 1 and item ids at 0."""
        self._end = int(items.max(initial=-1)) + 1
        # Each posting list ends with a zero-weight sentinel past the last item, where an exhausted cursor stops.
        all_terms = np.arange(terms.max(initial=NO_TERM) + 1)
        keys = np.concatenate(
            [self._key(terms, items), self._key(all_terms, self._end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weight = np.append(weights, np.zeros(len(all_terms)))[order]
        self._term, self._item = np.divmod(self._keys, self._end + 1)
        self._list_start = np.flatnonzero(changes(self._term))

        list_position = np.arange(len(keys)) - self._list_start[self._term]
        block_starts = np.flatnonzero(
            changes(
                self._term, list_position // BLOCK_POSTINGS, self._item == self._end
            )
        )
        self._block_max = np.maximum.reduceat(self._weight, block_starts)
        self._block_keys = self._keys[np.append(block_starts[1:], len(keys)) - 1]
        weights_by_term = np.split(self._weight, self._list_start[1:])
        self._max_ahead = np.concatenate(
            [
                np.maximum.accumulate(term_weights[::-1])[::-1]
                for term_weights in weights_by_term
            ]
        )

    def _key(self, terms: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return terms.astype(np.int64) * (self._end + 1) + items

    def search(self, queries: np.ndarray, threshold: float) -> Hits:
        """Return (query, item, score) arrays for all pairs whose weights sum to at least ``threshold``.

        ``threshold`` must be positive. Each query is a row of terms padded with ``NO_TERM``.
        Duplicate terms count once.
        """
        query_ids = np.arange(len(queries))
        hits = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        for batch_ids in np.array_split(
            query_ids, len(queries) // _QUERY_BATCH_SIZE + 1
        ):
            hits += self._advance(
                batch_ids, np.sort(queries[batch_ids], axis=1), threshold
            )
        return tuple(np.concatenate(column) for column in zip(*hits))

    def _advance(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance cursors and yield hits until no query can reach the threshold. Each query's terms must be sorted."""
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
        cursors = self._list_start[terms]
        while (is_active := self._max_ahead[cursors].sum(axis=1) >= threshold).any():
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
            items, cursors = self._by_item(cursors)
            # Items before the pivot occur in too few posting lists to reach the threshold.
            below_threshold = (
                np.cumsum(self._max_ahead[cursors[:, :-1]], axis=1) < threshold
            )
            pivot = items[np.arange(len(query_ids)), below_threshold.sum(axis=1)]
            up_to_pivot = items <= pivot[:, None]
            row = np.nonzero(up_to_pivot)[0]
            row_starts = np.flatnonzero(changes(row))
            pivot_keys = self._key(self._term[cursors[up_to_pivot]], pivot[row])

            blocks = np.searchsorted(self._block_keys, pivot_keys)
            is_candidate = (
                np.add.reduceat(self._block_max[blocks], row_starts) >= threshold
            )
            scores = np.bincount(
                row[is_candidate[row]],
                self._weights_at(pivot_keys[is_candidate[row]]),
                len(query_ids),
            )
            is_hit = scores >= threshold
            yield query_ids[is_hit], pivot[is_hit], scores[is_hit]

            # If the block-max bound is below the threshold, no item can match until a block ends or another list contributes.
            to_block_end = (
                np.minimum.reduceat(self._block_keys[blocks] - pivot_keys, row_starts)
                + 1
            )
            to_next_list = np.where(up_to_pivot, self._end, items).min(axis=1) - pivot
            step = np.where(is_candidate, 1, np.minimum(to_block_end, to_next_list))
            cursors[up_to_pivot] = np.searchsorted(self._keys, pivot_keys + step[row])

    def _by_item(self, cursors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's items and cursors sorted by item, dropping columns where all lists are exhausted."""
        packed = np.sort(self._item[cursors] << 32 | cursors, axis=1)
        packed = packed[:, : np.count_nonzero(packed.min(axis=0) >> 32 < self._end)]
        return packed >> 32, packed & 0xFFFFFFFF

    def _weights_at(self, keys: np.ndarray) -> np.ndarray:
        postings = np.searchsorted(self._keys, keys)
        return self._weight[postings] * (self._keys[postings] == keys)
