"""Subword segmentation lattices and the forward-backward algorithm, vectorized over batches of words."""

import base64
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from textmood.llm.batches import changes, string_bytes


class PieceTrie:
    """A trie of byte-level subword pieces. All single bytes are included, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        children: dict[int, int] = {}
        node_to_piece = [-1]
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(node_to_piece))
                if node == len(node_to_piece):
                    node_to_piece.append(-1)
            node_to_piece[node] = piece_id
        self._steps = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.array(node_to_piece, np.int32)

    @classmethod
    def from_rank_file(cls, path: str) -> "PieceTrie":
        """Load a ``.tiktoken`` file, in which each line has a Base64-encoded piece and its rank."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def occurrences(
        self, data: np.ndarray, end_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in ``data`` that ends at or before ``end_offsets[start]``."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts) or not matches:
            length = len(matches) + 1
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length - 1]) + 1
            piece_ids = self._piece_at[nodes]
            is_piece = piece_ids >= 0
            matches.append(
                (
                    starts[is_piece],
                    np.full(is_piece.sum(), length, np.int32),
                    piece_ids[is_piece],
                )
            )
            can_extend = (nodes > 0) & (starts + length < end_offsets[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(np.concatenate(column) for column in zip(*matches))


class Lattice:
    """A segmentation lattice for each word, with a node at every byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        offsets, data = string_bytes(words)
        byte_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts, lengths, self.piece = trie.occurrences(data, offsets[1:][byte_to_word])
        self.word = byte_to_word[starts]
        self._source = starts + self.word
        self._target = self._source + lengths
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._nodes = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood per word and model. ``log_probabilities`` has one row per piece."""
        return self._sweep(
            self._source, self._target, self._first, log_probabilities, self.piece
        )[self._last]

    def edge_shares(
        self, log_probabilities: np.ndarray, model_idx: np.ndarray
    ) -> np.ndarray:
        """Return each edge's posterior probability under the model that ``model_idx`` assigns to its word."""
        table = log_probabilities.reshape(-1, 1)
        rows = self.piece * log_probabilities.shape[1] + model_idx[self.word]
        forward = self._sweep(self._source, self._target, self._first, table, rows)[
            :, 0
        ]
        backward = self._sweep(self._target, self._source, self._last, table, rows)[
            :, 0
        ]
        return np.exp(
            forward[self._source]
            + table[rows, 0]
            + backward[self._target]
            - forward[self._last][self.word]
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        table: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm, returning the log total weight of all paths to each node from its word's origin.

        Edges that start at the same distance from their origins have distinct targets, so they are updated in one batch.
        """
        log_sums = np.full((self._nodes, table.shape[1]), -np.inf)
        log_sums[origins] = 0
        distance = np.abs(sources - origins[self.word])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        rows = rows[order]
        for start, end in pairwise(
            [*np.flatnonzero(changes(distance[order])).tolist(), len(order)]
        ):
            path_scores = log_sums.take(sources[start:end], axis=0) + table.take(
                rows[start:end], axis=0
            )
            log_sums[targets[start:end]] = np.logaddexp(
                log_sums.take(targets[start:end], axis=0), path_scores
            )
        return log_sums
