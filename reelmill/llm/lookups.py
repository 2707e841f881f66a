"""Inverted indexes for exact lookup of word sequences in a batch of texts."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from reelmill.llm.batches import concat_ranges
from reelmill.llm.words import Words

_PREFILTER_SIZE = 1 << 18

# Number of a sequence's rare words that must co-occur. Any value gives full recall; this one has few false positives.
_WITNESSES = 4


@dataclass(frozen=True)
class Postings:
    """An inverted index from 64-bit hashes to rows of integers."""

    keys: np.ndarray
    rows: np.ndarray
    # Membership prefilter on the low bits of each key, which lets most hashes skip the binary search.
    sieve: np.ndarray

    @classmethod
    def of(cls, entries: Sequence[tuple[int, ...]], width: int) -> "Postings":
        """Build an index from entries that each hold a hash followed by `width` integers."""
        entries = sorted(entries)
        keys = np.array([entry[0] for entry in entries], np.uint64)
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[keys.view(np.int64) & _PREFILTER_SIZE - 1] = True
        return cls(
            keys,
            np.array([entry[1:] for entry in entries], np.int64).reshape(-1, width),
            prefilter,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in `hashes` and the row of every matching posting, in ascending position order."""
        positions = np.flatnonzero(
            self.sieve[hashes.view(np.int64) & _PREFILTER_SIZE - 1]
        )
        starts, stops = (
            np.searchsorted(self.keys, hashes[positions], side)
            for side in ("left", "right")
        )
        return (
            positions.repeat(stops - starts),
            self.rows[concat_ranges(starts, stops - starts)],
        )


@dataclass(frozen=True)
class RareWords:
    """A prefix filter that finds all candidate regions where a given fraction of a sequence's words may co-occur.

    A match missing at most m words of its sequence contains at least k of the m + k rarest, so only those are indexed.
    """

    # Per word: sequence ID, bitmask of its rarity ranks in that sequence, minimum hit count, and maximum match span.
    postings: Postings
    # Number of words per lookup batch. Smaller when many sequences share a word, to bound memory usage.
    step: int

    @classmethod
    def of(
        cls, sequences: Mapping[int, list[int]], idf: np.ndarray, coverage: float
    ) -> "RareWords":
        """Index sequences of fewer than 64 words, keyed by ID. A word's rarity is `idf[hash % len(idf)]`."""
        entries = []
        for sequence_id, words in sequences.items():
            min_overlap = next(
                (
                    count
                    for count in range(1, len(words))
                    if count / len(words) >= coverage
                ),
                len(words),
            )
            min_hits, max_span = (
                min(_WITNESSES, min_overlap),
                int(2 * len(words) / max(coverage, 1e-6)) + 1,
            )
            rarest = sorted(words, key=lambda word: -idf[word % len(idf)])[
                : len(words) - min_overlap + min_hits
            ]
            masks: dict[int, int] = defaultdict(int)
            for rank, word in enumerate(rarest):
                masks[word] |= 1 << rank
            entries += [
                (word, sequence_id, mask, min_hits, max_span)
                for word, mask in masks.items()
            ]
        postings = Postings.of(entries, 4)
        max_fanout = np.unique(postings.keys, return_counts=True)[1].max(initial=1)
        return cls(postings, max(500_000 // int(max_fanout), 1))

    def regions(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield candidate regions as (sequence ID, word position in the batch, search radius in words)."""
        lookahead = int(self.postings.rows[:, 3].max(initial=0))
        for start in range(0, len(words.hashes), self.step):
            positions, rows = self.postings.find(
                words.hashes[start : start + self.step + lookahead]
            )
            order = np.argsort(keys := rows[:, 0] << 32 | positions)
            positions, keys, (sequence_ids, masks, min_hits, max_spans) = (
                positions[order],
                keys[order],
                rows[order].T,
            )
            windows = np.column_stack(
                [np.arange(len(keys)), np.searchsorted(keys, keys + max_spans)]
            )
            window_masks = np.bitwise_or.reduceat(np.append(masks, 0), windows.ravel())[
                ::2
            ]
            keep = (np.bitwise_count(window_masks) >= min_hits) & (
                positions < self.step
            )
            yield from zip(
                sequence_ids[keep].tolist(),
                (start + positions[keep]).tolist(),
                max_spans[keep].tolist(),
            )
