"""Detect license notices by aligning texts against templates with the patience diff algorithm."""

import bisect
import math
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.llm.batches import map_texts, with_fields
from reelmill.llm.license_templates import TEMPLATES, LicenseTemplate
from reelmill.llm.words import letters_and_digits, split_words
from reelmill.operators.skew import ensure_min_parallelism

# Maximum match length as a multiple of the template's word count. Leaves room for names and other insertions.
MAX_SPAN_RATIO = 1.3

_MATCH_TYPE = "struct<license: string, coverage: double, start: long, end: long>"
_FIELDS = f"license string, coverage double, matches array<{_MATCH_TYPE}>"
_BATCH_BYTES = 1024 * 1024


class _Match(NamedTuple):
    """A template match. Sorts best first by cost (missing + inserted - aligned words), then template and position."""

    cost: int
    template: int
    first: int
    last: int
    coverage: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Scan each full text for license notices, adding `matches` and the best match's `license` and `coverage`.

    Coverage is the fraction of a template's words that align, in order, with a span of the text, ignoring case,
    whitespace and punctuation. Each match has a license, coverage, and `start` and `end` character offsets. When
    matches overlap, the lowest-cost one is kept, with ties broken by template order and then by earliest position.

    Texts with no notice, including null and empty texts, get a null license, coverage 0 and no matches. Other columns
    are preserved unless their names collide with an output column. Duplicate rows each get a result, and large inputs
    are not shuffled.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scan = partial(_scan_batch, tuple(templates), min_coverage)
    return with_fields(
        ensure_min_parallelism(documents),
        map_texts(documents.sparkSession, text, scan, _FIELDS, _BATCH_BYTES),
    )


def patience_alignment(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (left, right) index pairs of aligned words, in ascending order on both sides.

    Words that occur exactly once on each side are anchors, and their longest order-preserving subsequence is aligned.
    This repeats within each gap, where more words become unique. A gap's common prefix and suffix align directly.
    """
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        # Only extend from ends adjacent to aligned words, so a coincidental equal word cannot widen the match.
        while (
            left_span
            and right_span
            and left_span.start
            and left[left_span[0]] == right[right_span[0]]
        ):
            pairs.append((left_span[0], right_span[0]))
            left_span, right_span = left_span[1:], right_span[1:]
        while (
            left_span
            and right_span
            and left_span.stop < len(left)
            and left[left_span[-1]] == right[right_span[-1]]
        ):
            pairs.append((left_span[-1], right_span[-1]))
            left_span, right_span = left_span[:-1], right_span[:-1]
        right_unique = _unique_positions(right, right_span)
        common = [
            (i, right_unique[word])
            for word, i in _unique_positions(left, left_span).items()
            if word in right_unique
        ]
        anchors = _longest_increasing_subsequence(common) or _fallback_anchor(
            left, left_span, right, right_span
        )
        if anchors:
            pairs += anchors
            bounds = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
                if a + 1 < c
            ]
    return sorted(pairs)


def _unique_positions(words: Sequence[Hashable], span: range) -> dict:
    counts = Counter(words[span.start : span.stop])
    return {words[i]: i for i in span if counts[words[i]] == 1}


def _fallback_anchor(
    left: Sequence[Hashable],
    left_span: range,
    right: Sequence[Hashable],
    right_span: range,
) -> list[tuple]:
    """Return the first common word, if any, as the anchor for a gap with no unique common words."""
    first_positions = {right[i]: i for i in reversed(right_span)}
    return next(
        (
            [(i, first_positions[left[i]])]
            for i in left_span
            if left[i] in first_positions
        ),
        [],
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Use patience sorting to find a longest subsequence increasing in `j`, given (i, j) pairs sorted by `i`."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        nodes[pile : pile + 1] = [(pair, nodes[pile - 1] if pile else None)]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


class _Scanner:
    """Matcher for dictionary-encoded templates. A lossless word-count prefilter prunes most texts and windows."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        words = split_words(
            [part for template in templates for part in template[1:]],
            letters_and_digits,
        )
        word_ids, vocabulary = pd.factorize(words.hashes)
        parts = np.split(word_ids, words.bounds[1:])
        self.vocabulary = pd.Index(vocabulary)
        self._words = [part.tolist() for part in parts[0:-1:2]]
        self._required = [set(part) for part in parts[1::2]]
        self._needed = np.array(
            [max(math.ceil(min_coverage * len(part) - 1e-9), 1) for part in self._words]
        )
        self._counts = np.zeros((len(vocabulary), len(templates)), np.float32)
        for template_id, part in enumerate(self._words):
            np.add.at(self._counts[:, template_id], part, 1)

    def possible_pairs(
        self, word_ids: np.ndarray, text_ids: np.ndarray, text_count: int
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (text, template) index pairs that share enough words, including all required words."""
        present = np.zeros((text_count, len(self.vocabulary) + 1), np.float32)
        present[text_ids, word_ids] = 1
        for text_id, template_id in np.argwhere(
            present[:, :-1] @ self._counts >= self._needed
        ).tolist():
            if all(present[text_id, word] for word in self._required[template_id]):
                yield text_id, template_id

    def matches(self, word_ids: np.ndarray, template_id: int) -> Iterator[_Match]:
        """Yield matches by aligning a template against each text window that contains enough of its words."""
        words = self._words[template_id]
        min_aligned = self._needed[template_id]
        width = math.ceil(MAX_SPAN_RATIO * len(words))
        starts = np.flatnonzero(np.append(self._counts[:, template_id], 0)[word_ids])
        hits = word_ids[starts]
        stops = np.searchsorted(starts, starts + width)
        upper_bounds = np.zeros(len(starts))
        for word, count in Counter(words).items():
            prefix_counts = np.append(0, np.cumsum(hits == word))
            upper_bounds += np.minimum(prefix_counts[stops] - prefix_counts[:-1], count)
        next_start = 0
        for start in starts[upper_bounds >= min_aligned].tolist():
            pairs = (
                patience_alignment(word_ids[start : start + width].tolist(), words)
                if start >= next_start
                else []
            )
            if len(pairs) >= min_aligned and self._required[template_id] <= {
                words[i] for _, i in pairs
            }:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                num_edits = len(words) + last - first + 1 - 2 * len(pairs)
                yield _Match(
                    num_edits - len(pairs),
                    template_id,
                    first,
                    last,
                    len(pairs) / len(words),
                )
                next_start = next_start if num_edits else last + 1


_get_scanner = lru_cache(maxsize=1)(_Scanner)


def _scan_batch(
    templates: tuple[LicenseTemplate, ...], min_coverage: float, texts: pa.Array
) -> list:
    scanner = _get_scanner(templates, min_coverage)
    words = split_words(texts.to_pylist(), letters_and_digits)
    word_ids = scanner.vocabulary.get_indexer(words.hashes)
    matches_by_text: dict[int, set[_Match]] = {}
    for text_id, template_id in scanner.possible_pairs(
        word_ids, words.owners, len(texts)
    ):
        for match in scanner.matches(
            word_ids[words.bounds[text_id] : words.bounds[text_id + 1]], template_id
        ):
            matches_by_text.setdefault(text_id, set()).add(match)
    results = [(None, 0.0, [])] * len(texts)
    for text_id, matches in matches_by_text.items():
        offset, selected = words.bounds[text_id], []
        covered = np.zeros(words.bounds[text_id + 1] - offset, bool)
        for match in sorted(matches):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                span = words.span(text_id, offset + match.first, offset + match.last)
                selected.append(
                    (templates[match.template].license, match.coverage, *span)
                )
        results[text_id] = (
            *selected[0][:2],
            sorted(selected, key=lambda match: match[2]),
        )
    return list(zip(*results))
