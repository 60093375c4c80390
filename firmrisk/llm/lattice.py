"""Subword segmentation lattices and the forward-backward algorithm in log space.

Words of equal length are stored as columns of one array, so each step is vectorized across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

POSITIONS_PER_BATCH = 1 << 16
NO_PIECE = -1


class PieceTrie:
    """A byte trie of vocabulary pieces, with lookups vectorized over all start positions in a batch of words."""

    def __init__(self, edges: np.ndarray, piece_ids: np.ndarray):
        self._edges = pd.Index(edges)
        self._piece_at = piece_ids

    @staticmethod
    def tables(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Build the constructor arguments: each non-root node's key, `256 * parent + byte`, and terminal piece id."""
        nodes: dict[int, int] = {}
        terminal_indices = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_indices.append(node - 1)
        piece_ids = np.full(len(nodes), NO_PIECE, np.int32)
        piece_ids[terminal_indices] = np.arange(len(pieces))
        return np.array(list(nodes)), piece_ids

    def lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(indices, arcs)` per batch of words, where `arcs[length - 1, start, word]` is the matching piece id.

        Each word is prefixed with a space, which is how pieces mark the start of a word.
        """
        lengths = pc.binary_length(words).to_numpy()
        for length in np.unique(lengths).tolist():
            group_indices = np.flatnonzero(lengths == length)
            batch_size = 1 + POSITIONS_PER_BATCH // (length + 1)
            for start in range(0, len(group_indices), batch_size):
                indices = group_indices[start : start + batch_size]
                flat_bytes = np.frombuffer(
                    words.take(indices).buffers()[2], np.uint8, len(indices) * length
                )
                byte_matrix = np.insert(
                    flat_bytes.reshape(len(indices), length).T, 0, ord(" "), axis=0
                )
                yield indices, self._arcs(byte_matrix)

    def _arcs(self, byte_matrix: np.ndarray) -> np.ndarray:
        flat_bytes = byte_matrix.ravel()
        n_words = byte_matrix.shape[1]
        starts = np.arange(flat_bytes.size)
        nodes = np.zeros(flat_bytes.size, np.int64)
        layers = []
        while n_in_bounds := np.searchsorted(
            starts, flat_bytes.size - len(layers) * n_words
        ):
            starts = starts[:n_in_bounds]
            edge_ids = self._edges.get_indexer(
                256 * nodes[:n_in_bounds] + flat_bytes[starts + len(layers) * n_words]
            )
            starts = starts[edge_ids >= 0]
            nodes = edge_ids[edge_ids >= 0] + 1
            layers.append(np.full(flat_bytes.size, NO_PIECE, np.int32))
            layers[-1][starts] = self._piece_at[nodes - 1]
        return np.reshape(layers, (len(layers), *byte_matrix.shape))


def log_likelihoods(arcs: np.ndarray, log_probabilities: np.ndarray) -> np.ndarray:
    """Return the natural log of each word's probability, marginalized over all segmentations."""
    return _forward(_arc_weights(arcs, log_probabilities))[-1]


def expected_counts(
    arcs: np.ndarray, log_probabilities: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece over all segmentations, weighted by `word_counts`."""
    weights = _arc_weights(arcs, log_probabilities)
    forward = _forward(weights)
    backward = _backward(weights)
    arc_indices = layers, starts, words = np.nonzero(arcs != NO_PIECE)
    log_joint = (
        forward[starts, words]
        + weights[arc_indices]
        + backward[starts + layers + 1, words]
    )
    return np.bincount(
        arcs[arc_indices],
        np.exp(log_joint - forward[-1, words]) * word_counts[words],
        len(log_probabilities),
    )


def _arc_weights(arcs: np.ndarray, log_probabilities: np.ndarray) -> np.ndarray:
    return np.append(log_probabilities, -np.inf)[arcs]


def _forward(weights: np.ndarray) -> np.ndarray:
    max_piece_length, length, n_words = weights.shape
    log_alpha = np.zeros((length + 1, n_words))
    for end in range(1, length + 1):
        layers = np.arange(min(max_piece_length, end))
        starts = end - 1 - layers
        log_alpha[end] = _log_sum_exp(log_alpha[starts] + weights[layers, starts])
    return log_alpha


def _backward(weights: np.ndarray) -> np.ndarray:
    max_piece_length, length, n_words = weights.shape
    log_beta = np.zeros((length + 1, n_words))
    for start in reversed(range(length)):
        next_log_beta = log_beta[start + 1 : start + 1 + max_piece_length]
        log_beta[start] = _log_sum_exp(
            next_log_beta + weights[: len(next_log_beta), start]
        )
    return log_beta


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp over axis 0. At least one term is always finite, since every single byte is a piece."""
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
