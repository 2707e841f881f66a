"""Detect exact and paraphrased benchmark items in a corpus using latent semantic retrieval and exact verification."""

import itertools
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmill.llm.batches import map_texts, sanitize_text
from reelmill.llm.latent import (
    BATCH_BYTES,
    FEATURES,
    STRIDE,
    Passages,
    hashed_words,
    compute_idf,
    latent_space,
    singular_directions,
)
from reelmill.llm.lookups import Postings, RareWords
from reelmill.llm.words import Words, letters_and_digits, ngram_hashes, split_words
from reelmill.operators.combine import union_all
from reelmill.operators.skew import ensure_min_parallelism
from reelmill.sources.folders import Scratch, materialize
from reelmill.sources.tables import create_local_table

# Approximate size of each benchmark block. Every block gets its own latent space.
BLOCK_CHARACTERS = 100_000

# Longer items are checked in sliding windows (sections) of at most this many words. Any matching section is a leak.
SECTION_WORDS = 96

# Items shorter than this may not fill a document passage, so surrounding words can dilute the cosine similarity.
SHORT_WORDS = 3 * STRIDE

# This many consecutive matching words count as a leak, regardless of coverage.
RUN_WORDS = SHORT_WORDS

# Seed n-gram size. A section with a fifth of its words replaced or deleted still has an intact n-gram this long.
SEED_WORDS = 4

# Maximum number of words between a question and its answer.
ANSWER_DISTANCE = 32

_MATCH_SCHEMA = "item_id long, cosine double, coverage double, answered boolean, start long, end long"


@dataclass(frozen=True)
class SearchConfig:
    """Leak thresholds and candidate retrieval settings.

    A passage is a candidate for an item if their cosine similarity is at least `min_cosine`. Coverage is the fraction
    of the item's words that appear there in order and close together. A match is a leak if it reaches `copy_coverage`,
    or `paraphrase_coverage` when the item's answer is also present. The latent space has `rank` dimensions and is
    fitted to the benchmark and, with equal weight, to every passage of every distinct document. Word frequencies are
    computed over all documents. Each corpus scan handles `blocks_per_pass` benchmark blocks, and each block uses
    about 9 MB per Python worker.

    Items shorter than `SHORT_WORDS` are also looked up by their rarest words, regardless of cosine similarity.
    Other items are also checked wherever `SEED_WORDS` consecutive words match, and `RUN_WORDS` consecutive matching
    words count as a leak regardless of coverage.
    """

    min_cosine: float = 0.5
    copy_coverage: float = 0.8
    paraphrase_coverage: float = 0.6
    min_item_words: int = 6
    rank: int = 128
    blocks_per_pass: int = 8

    def __post_init__(self) -> None:
        if self.blocks_per_pass < 1:
            raise ValueError("a pass must serve at least one block")

    @property
    def least_coverage(self) -> float:
        """The lower of the two coverage thresholds."""
        return min(self.paraphrase_coverage, self.copy_coverage)


class _BenchmarkItem(NamedTuple):
    item_id: int
    words: list[int]
    answer: list[int]

    @property
    def section_sizes(self) -> range:
        """The section lengths produced by splitting the item evenly."""
        num_sections = -(-len(self.words) // SECTION_WORDS)
        return range(
            len(self.words) // num_sections, -(-len(self.words) // num_sections) + 1
        )


class _CorpusModel(NamedTuple):
    """Corpus statistics shared by all latent spaces: IDF weights, total word count and singular directions."""

    idf: np.ndarray
    words: int
    directions: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Index of one benchmark block: passage vectors, with the source item and word offset of each passage."""

    space: np.ndarray
    vectors: np.ndarray
    origins: list[tuple[_BenchmarkItem, int]]
    # Lookup for short items, each identified by the index of its first passage.
    rare_words: RareWords
    # Inverted index from the other items' seed n-grams to a containing passage and the word offset in the item.
    seeds: Postings


class _BatchMatches:
    """Tracks the best match per text and item in a batch. Positions are word offsets into the whole batch."""

    def __init__(self, words: Words, search: SearchConfig) -> None:
        self.words = words
        self.search = search
        self.bounds = words.bounds.tolist()
        self.evidence: list[dict] = [{} for _ in self.bounds[1:]]
        self.ranks: dict[tuple, tuple[float, int]] = defaultdict(lambda: (0, 0))
        self.checked: set[tuple] = set()

    def check_sections(
        self, text: int, item: _BenchmarkItem, cosine: float, pos: int, item_pos: int
    ) -> None:
        """Check every section containing the item's word at `item_pos`, expected near batch position `pos`."""
        for size in item.section_sizes:
            max_offset = len(item.words) - size
            offsets = range(
                min(max(item_pos - size + 1, 0), max_offset),
                min(item_pos, max_offset) + 1,
            )
            # Expected start of the item if the two passages were aligned, and the tolerance around it.
            item_start = pos - item_pos
            slack = 2 * STRIDE + size // 4
            if self.ranks[text, item.item_id] >= (1, slack - item_start - offsets[0]):
                continue
            upper_bound = 1
            if len(offsets) > 1:
                _, region = self._region(
                    text,
                    item_start + offsets[0] - slack,
                    item_start + offsets[-1] + size + slack,
                )
                upper_bound = (
                    longest_common_subsequence(
                        item.words[offsets[0] : offsets[-1] + size], region
                    )[0]
                    / size
                )
            for offset in offsets if upper_bound >= self.search.least_coverage else ():
                start = item_start + offset
                if (key := (text, id(item), size, offset, start)) not in self.checked:
                    self.checked.add(key)
                    section = item.words[offset : offset + size]
                    self.check(
                        text, item, cosine, section, start - slack, start + size + slack
                    )

    def check(
        self,
        text: int,
        item: _BenchmarkItem,
        cosine: float,
        section: list[int],
        first: int,
        stop: int,
    ) -> None:
        """Check one section against the text's words in the range [first, stop)."""
        first, region = self._region(text, first, stop)
        coverage, start, end = _section_coverage(section, region, self.search)
        if coverage:
            self._keep(text, item, cosine, coverage, first + start, first + end)

    def check_run(
        self, text: int, item: _BenchmarkItem, cosine: float, pos: int, item_pos: int
    ) -> None:
        """Check for a long exact match starting at `item_pos` in the item and `pos` in the batch."""
        size = item.section_sizes[0]
        pairs = zip(
            item.words[item_pos : item_pos + size],
            self._region(text, pos, pos + size)[1],
        )
        length = sum(
            itertools.takewhile(
                bool, (item_word == text_word for item_word, text_word in pairs)
            )
        )
        if length >= RUN_WORDS:
            self._keep(
                text, item, cosine, length / size, pos, pos + length, is_run=True
            )

    def _region(self, text: int, first: int, stop: int) -> tuple[int, list[int]]:
        first = max(first, self.bounds[text])
        stop = min(stop, self.bounds[text + 1])
        return first, self.words.hashes[first : max(first, stop)].tolist()

    def _keep(
        self,
        text: int,
        item: _BenchmarkItem,
        cosine: float,
        coverage: float,
        start: int,
        end: int,
        is_run: bool = False,
    ) -> None:
        if (coverage, -start) <= self.ranks[text, item.item_id]:
            return
        answered = _contains_phrase(
            self._region(text, start, end + ANSWER_DISTANCE + len(item.answer))[1],
            item.answer,
        )
        if is_run or coverage >= (
            self.search.paraphrase_coverage if answered else self.search.copy_coverage
        ):
            span = self.words.span(text, start, end - 1)
            self.ranks[text, item.item_id] = coverage, -start
            self.evidence[text][item.item_id] = (
                item.item_id,
                round(cosine, 3),
                coverage,
                answered,
                *span,
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Search every passage of `documents` (doc_id, text) for the items in `benchmark` (item_id, text).

    Returns one row per matching document and item, describing the best match (the earliest on ties): `doc_id`,
    `item_id`, `cosine`, `coverage`, `answered` (whether the answer is present), and the `start` and `end` character
    offsets. Matching ignores case and punctuation. The answer comes from the benchmark's `answer` column, falling
    back to the rarest of the item's last five words. Null and empty texts never match. Neither do items shorter than
    `min_item_words`, which could match by chance. All texts that share an id, including a null id, are treated as one
    document or item, so duplicate rows count once. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = ensure_min_parallelism(
        documents.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
    )
    corpus = _fit_corpus(texts, search.rank)
    leaks = [create_local_table(spark, [], f"doc_id long, {_MATCH_SCHEMA}")]
    with Scratch(spark) as scratch:
        indexes = (
            _build_index(block, corpus, search)
            for block in _iter_benchmark_blocks(benchmark)
        )
        while index_batch := list(itertools.islice(indexes, search.blocks_per_pass)):
            broadcast_indexes = spark.sparkContext.broadcast(index_batch)
            scan = partial(_scan_batch, broadcast_indexes, search)
            matches = map_texts(
                spark,
                "text",
                scan,
                f"leaks array<struct<{_MATCH_SCHEMA}>>",
                BATCH_BYTES,
            )["leaks"]
            leaks.append(
                scratch.store(
                    texts.select("doc_id", F.inline_outer(matches)).dropna(
                        subset="coverage"
                    )
                )
            )
            broadcast_indexes.destroy()
        return materialize(_best_matches(union_all(leaks)))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per `doc_id` with a `contaminated` flag, `n_items`, and the best `item_id` and its `coverage`."""
    best_item = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
        "item_id"
    )
    aggregates = (
        F.count("coverage").alias("n_items"),
        best_item,
        F.max("coverage").alias("coverage"),
    )
    rows = union_all(
        [
            documents.select(F.col("doc_id").cast("long")),
            find_leaks(documents, benchmark, search),
        ]
    )
    flagged = rows.groupBy("doc_id").agg(
        (F.count("coverage") > 0).alias("contaminated"), *aggregates
    )
    return flagged.fillna(0, "coverage")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents in which `find_leaks` finds a match, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are evaluated on their own text.
    """
    join_key = F.coalesce(
        documents["doc_id"].cast("long"), F.xxhash64(documents["text"])
    )
    leaked_ids = find_leaks(
        documents.select(join_key.alias("doc_id"), "text"), benchmark, search
    ).select("doc_id")
    return documents.join(leaked_ids, join_key == leaked_ids["doc_id"], "left_anti")


def longest_common_subsequence(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the LCS length and the length of the shortest prefix of `text` that contains an LCS.

    Uses a bit-parallel algorithm that packs a row of the dynamic programming table into one integer (Hyyrö, 2004).
    """
    masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << pos
    row = full_mask = (1 << len(pattern)) - 1
    length = prefix_length = 0
    for words_read, word in enumerate(text, 1):
        if word in masks:
            matched = row & masks[word]
            if row + matched > full_mask:
                length, prefix_length = length + 1, words_read
            row = (row + matched | row - matched) & full_mask
    return length, prefix_length


def _best_matches(matches: DataFrame) -> DataFrame:
    """Return the highest-coverage match per document and item, breaking ties by earliest position."""
    match_columns = matches.drop("doc_id", "item_id").columns
    best = F.min_by(
        F.struct(*match_columns),
        F.struct(-F.col("coverage"), "start", "end", "answered", "cosine"),
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """Yield the distinct benchmark items in blocks of bounded size."""
    answer = (
        sanitize_text(F.col("answer").cast("string"))
        if "answer" in benchmark.columns
        else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text("text").alias("text"),
        answer.alias("answer"),
    )
    block, size = [], 0
    for item in items.distinct().orderBy(*items.columns).toLocalIterator():
        block.append(item)
        size += len(item.text) + len(item.answer) + STRIDE
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _fit_corpus(texts: DataFrame, rank: int) -> _CorpusModel:
    """Fit the corpus model shared by all benchmark blocks, tokenizing the texts only once."""
    with Scratch(texts.sparkSession) as scratch:
        words = scratch.store(hashed_words(texts))
        idf, word_count = compute_idf(words)
        return _CorpusModel(idf, word_count, singular_directions(words, idf, rank))


def _build_index(
    block: list[Row], corpus: _CorpusModel, search: SearchConfig
) -> _BenchmarkIndex:
    words, answers = (
        split_words([item[name] for item in block], letters_and_digits)
        for name in ("text", "answer")
    )
    passages, idf = Passages.of(words), corpus.idf
    space = latent_space(
        corpus.directions,
        passages,
        max(corpus.words, 1) / max(len(words.hashes), 1),
        idf,
    )

    items = []
    for item, hashes, answer in zip(
        block, *(np.split(part.hashes, part.bounds[1:]) for part in (words, answers))
    ):
        fallback_answer = sorted(
            hashes[-5:].tolist(), key=lambda word: idf[word % FEATURES]
        )[-1:]
        items.append(
            _BenchmarkItem(
                item.item_id, hashes.tolist(), answer.tolist() or fallback_answer
            )
        )
    is_eligible = words.counts[passages.texts] >= max(search.min_item_words, 1)
    origins = list(
        zip(
            (items[item] for item in passages.texts[is_eligible]),
            passages.offsets[is_eligible].tolist(),
        )
    )
    item_words = {
        query: item.words for query, (item, offset) in enumerate(origins) if offset == 0
    }
    short_items = {
        query: hashes
        for query, hashes in item_words.items()
        if len(hashes) < SHORT_WORDS
    }
    rare_words = RareWords.of(short_items, idf[:FEATURES], search.least_coverage)
    seeds = [
        seed
        for query, hashes in item_words.items()
        if query not in short_items
        for seed in _iter_seeds(hashes, query)
    ]
    return _BenchmarkIndex(
        space,
        passages.embed(space)[is_eligible],
        origins,
        rare_words,
        Postings.of(seeds, 2),
    )


def _iter_seeds(item: list[int], first_passage: int) -> Iterator[tuple[int, int, int]]:
    """Yield (hash, passage index, word offset) per seed n-gram, using only the first of any duplicate sections."""
    max_passage_offset = -(-len(item) // STRIDE) - 2
    seen = set()
    for item_pos, key in enumerate(
        ngram_hashes(np.array(item, np.uint64), SEED_WORDS).tolist()
    ):
        if (section := tuple(item[item_pos : item_pos + SECTION_WORDS])) not in seen:
            seen.add(section)
            yield key, first_passage + min(
                item_pos // STRIDE, max_passage_offset
            ), item_pos


def _find_similar_passages(
    vectors: np.ndarray, index: _BenchmarkIndex, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (document passage index, benchmark passage index, cosine) for pairs at or above `min_cosine`."""
    for start in range(0, len(vectors), 1_024):
        cosines = vectors[start : start + 1_024] @ index.vectors.T
        hits = np.flatnonzero(cosines >= min_cosine)
        rows, queries = np.divmod(hits, max(len(index.vectors), 1))
        yield from zip(
            (start + rows).tolist(), queries.tolist(), cosines.take(hits).tolist()
        )


def _scan_batch(shared: Broadcast, search: SearchConfig, texts: pa.Array) -> list:
    words = split_words(texts.to_pylist(), letters_and_digits)
    passages = Passages.of(words)
    seeds = ngram_hashes(words.hashes, SEED_WORDS)
    matches = _BatchMatches(words, search)
    text_indices = passages.texts.tolist()
    starts = (words.bounds[passages.texts] + passages.offsets).tolist()
    for index in shared.value:
        vectors = passages.embed(index.space)
        for passage, query, cosine in _find_similar_passages(
            vectors, index, search.min_cosine
        ):
            item, offset = index.origins[query]
            matches.check_sections(
                text_indices[passage],
                item,
                cosine,
                starts[passage] + STRIDE,
                offset + STRIDE,
            )
        for query, pos, radius in index.rare_words.regions(words):
            passage = bisect_right(starts, pos) - 1
            item = index.origins[query][0]
            cosine = float(vectors[passage] @ index.vectors[query])
            matches.check(
                text_indices[passage],
                item,
                cosine,
                item.words,
                pos - radius,
                pos + radius,
            )
        for pos, (query, item_pos) in zip(
            *(hits.tolist() for hits in index.seeds.find(seeds))
        ):
            passage = bisect_right(starts, pos) - 1
            item = index.origins[query][0]
            cosine = float(vectors[passage] @ index.vectors[query])
            matches.check_run(text_indices[passage], item, cosine, pos, item_pos)
            matches.check_sections(text_indices[passage], item, cosine, pos, item_pos)
    return [[list(text_matches.values()) for text_matches in matches.evidence]]


def _section_coverage(
    section: list[int], region: list[int], search: SearchConfig
) -> tuple[float, int, int]:
    """Return (coverage, start, end) for a section in a region, penalizing matches wider than twice the section."""
    if (
        sum(map(set(region).__contains__, section)) / len(section)
        < search.least_coverage
    ):
        return 0, 0, 0
    length, end = longest_common_subsequence(section, region)
    if length / len(section) < search.least_coverage:
        return 0, 0, 0
    _, width = longest_common_subsequence(section[::-1], region[:end][::-1])
    best = length / max(len(section), width / 2), end - width, end
    if width <= 2 * len(section):
        return best
    # The width penalty for a distant matching word can outweigh its contribution, so try every narrower slice.
    for start in (pos for pos, word in enumerate(region) if word in section):
        length, width = longest_common_subsequence(section, region[start:])
        while length / len(section) > best[0]:
            if (coverage := length / max(len(section), width / 2)) > best[0]:
                best = coverage, start, start + width
            length, width = longest_common_subsequence(
                section, region[start : start + width - 1]
            )
    return best


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[pos : pos + len(phrase)] == phrase
        for pos, word in enumerate(words)
        if word == phrase[0]
    )
