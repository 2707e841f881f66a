"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from reelmill.llm.batches import lengths_to_offsets

# Odd 64-bit constants of the SplitMix64 generator: its increment, and the two multipliers of its finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_WORDS_PER_CHUNK = 16_384


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Positions are code point offsets into the concatenated, newline-terminated texts."""

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # One well-mixed, case-insensitive 64-bit hash per word.
    hashes: np.ndarray
    # Text i contains the words in the index range [bounds[i], bounds[i + 1]).
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def span(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return the slice bounds within a text for the batch-level word indices `first` to `last`, inclusive."""
        return int(self.starts[first] - self.text_starts[text_index]), int(
            self.ends[last] - self.text_starts[text_index]
        )


def non_space(character: str) -> int:
    """Return the character's lowercase code point, or 0 (a word separator) for whitespace."""
    return 0 if character.isspace() else ord(character.lower()[0])


def letters(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for any other character."""
    return non_space(character) if unicodedata.category(character)[0] in "LM" else 0


def letters_and_digits(character: str) -> int:
    """Return the lowercase code point of a letter, combining mark or number, or 0 for any other character."""
    return non_space(character) if unicodedata.category(character)[0] in "LMN" else 0


def split_words(texts: Sequence[str], normalize_char: Callable[[str], int]) -> Words:
    """Split texts into words, treating characters that `normalize_char` maps to 0 as separators."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    normalized = map_characters(code_points, normalize_char)
    boundaries = np.flatnonzero(np.diff(normalized != 0, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), _WORDS_PER_CHUNK):
        chunk = slice(first, first + _WORDS_PER_CHUNK)
        hashes[chunk] = _polynomial_hashes(
            normalized[starts[first] : ends[chunk][-1]], starts[chunk] - starts[first]
        )
    return Words(
        code_points,
        text_starts,
        starts,
        ends,
        mix64(hashes),
        np.searchsorted(starts, text_starts),
    )


def map_characters(
    code_points: np.ndarray, char_fn: Callable[[str], int]
) -> np.ndarray:
    """Map code points with `char_fn`, which must return a non-negative integer. Results are cached per character."""
    lookup_table = _get_lookup_table(char_fn)
    mapped = lookup_table.take(code_points)
    if mapped.min(initial=0) < 0:
        misses = np.flatnonzero(np.bincount(code_points[mapped < 0]))
        lookup_table[misses] = [char_fn(chr(code_point)) for code_point in misses]
        mapped = lookup_table.take(code_points)
    return mapped


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash for each n-gram of `length` consecutive words."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(length):
        combined = (
            combined * np.uint64(GOLDEN_RATIO_64) + hashes[offset : offset + count]
        )
    return mix64(combined)


@cache
def _get_lookup_table(_rule: Callable[[str], int]) -> np.ndarray:
    return np.full(0x110000, -1, np.int32)


def _polynomial_hashes(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each word's polynomial hash with base GOLDEN_RATIO_64, modulo 2**64.

    Terms are weighted by their position in the array, then inverse powers cancel out each word's start offset.
    """
    powers, inverses = (
        _default_powers()
        if len(code_points) <= 16 * _WORDS_PER_CHUNK
        else _compute_powers(len(code_points))
    )
    return (
        np.add.reduceat(
            code_points.astype(np.uint64) * powers[: len(code_points)], starts
        )
        * inverses[starts]
    )


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64))
    )


@cache
def _default_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(16 * _WORDS_PER_CHUNK)
