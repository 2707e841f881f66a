"""Subword segmentation lattices over a fixed vocabulary, scored with the forward-backward algorithm."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from reelmill.llm.batches import lengths_to_offsets, range_sums, concat_ranges

# Longer words are scored in chunks of this many bytes to bound the number of sequential steps.
CHUNK_BYTES = 96


class Vocabulary:
    """A trie of subword pieces. All 256 single bytes are included, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = nodes.setdefault(node << 8 | byte, len(nodes))
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(nodes, np.int64))
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def __len__(self) -> int:
        return len(self.pieces)

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file, which has one Base64-encoded piece and its rank per line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple]:
        """Prefix-match each [start, stop) range, yielding (length, indices into `starts`, piece IDs) per length."""
        active = np.arange(len(starts))
        nodes = data[starts].astype(np.int64)
        length = 1
        while len(active):
            piece_ids = self._piece_at[nodes]
            yield length, active[piece_ids >= 0], piece_ids[piece_ids >= 0]
            in_bounds = starts[active] + length < stops[active]
            active = active[in_bounds]
            nodes = self._edges.get_indexer(
                nodes[in_bounds] << 8 | data[starts[active] + length]
            )
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an arc per matching piece.

    Arcs are grouped into layers by start offset within the word, so each step is vectorized across all words.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray
    ) -> None:
        chunk_counts = -(-np.diff(bounds) // CHUNK_BYTES)
        self._stretch_bounds = lengths_to_offsets(chunk_counts)
        starts = (
            np.repeat(bounds[:-1], chunk_counts)
            + concat_ranges(0 * chunk_counts, chunk_counts) * CHUNK_BYTES
        )
        stops = np.minimum(starts + CHUNK_BYTES, np.repeat(bounds[1:], chunk_counts))
        self._first = starts + np.arange(len(starts))
        self._last = stops + np.arange(len(starts))
        self._node_count = len(data) + len(starts)
        self._layers = []
        for offset in range(int((stops - starts).max(initial=0))):
            active = np.flatnonzero(starts + offset < stops)
            for length, matched, piece_ids in vocabulary.matches(
                data, starts[active] + offset, stops[active]
            ):
                self._layers.append(
                    (self._first[active[matched]] + offset, length, piece_ids)
                )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods marginalized over all segmentations, with a row per word and a column per model."""
        return range_sums(
            self._forward(log_probabilities)[self._last], self._stretch_bounds
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the expected piece counts and total log-likelihood of the weighted words under a single model."""
        forward = self._forward(log_probabilities)
        log_marginals = forward[self._last]
        weights = np.repeat(weights, np.diff(self._stretch_bounds))
        backward = np.full(self._node_count, -np.inf)
        backward[self._last] = np.log(weights) - log_marginals
        counts = np.zeros(len(log_probabilities))
        for sources, length, piece_ids in reversed(self._layers):
            arc_scores = backward[sources + length] + log_probabilities[piece_ids]
            backward[sources] = _log_add(backward[sources], arc_scores)
            np.add.at(counts, piece_ids, np.exp(forward[sources] + arc_scores))
        return counts, float(weights @ log_marginals)

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(
            (self._node_count, *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        forward[self._first] = 0
        for sources, length, piece_ids in self._layers:
            arc_scores = forward.take(sources, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            forward[sources + length] = _log_add(
                forward.take(sources + length, axis=0), arc_scores
            )
        return forward


def _log_add(total: np.ndarray, finite_term: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using NumPy functions that have SIMD implementations."""
    return np.maximum(total, finite_term) + np.log(
        1 + np.exp(-np.minimum(np.abs(total - finite_term), 50))
    )
