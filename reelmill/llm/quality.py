"""A document quality classifier that uses attention pooling over all passages."""

import string
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm import attention
from reelmill.llm.attention import Bags, Weights
from reelmill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    map_texts,
    range_sums,
    concat_ranges,
    with_fields,
)
from reelmill.llm.words import (
    Words,
    map_characters,
    non_space,
    ngram_hashes,
    split_words,
)
from reelmill.operators.skew import ensure_min_parallelism

PASSAGE_WORDS = 48

# Character classes: one per predicate below, one per ASCII punctuation mark, and one for everything else.
_CHARACTER_TESTS = (
    str.islower,
    str.isupper,
    str.isalpha,
    str.isdigit,
    " ".__eq__,
    "\n".__eq__,
    str.isspace,
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_TESTS) + len(string.punctuation) + 1
# Word length bins: 1, 2, 3, 4-5, 6-8, 9-12, 13-20 and 21+ characters.
_WORD_LENGTH_BINS = np.searchsorted([1, 2, 3, 5, 8, 12, 20], np.arange(22))
_NUM_FEATURES = _NUM_CHARACTER_CLASSES + _WORD_LENGTH_BINS[-1] + 1 + 4

_BATCH_BYTES = 1024 * 1024


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_characters: int = 40_000_000,
) -> Weights:
    """Train on `documents` (doc_id, text) and their `labels` (doc_id, quality), where 1 is good and 0 is poor.

    Whole documents are sampled in id hash order, up to `max_documents` documents or `max_characters` characters in
    total. Null or invalid labels and labels with no matching document are ignored. Conflicting labels resolve to
    the lower one. With no training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    text_sizes = documents.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size")
    )
    examples = (
        text_sizes.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(valid_labels, "doc_id")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    candidates = (
        examples.where(F.col("size") <= max_characters)
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    cumulative_sizes = candidates.withColumn(
        "size", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    sampled_labels = cumulative_sizes.where(F.col("size") <= max_characters).select(
        "doc_id", "label"
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    schema = "passages long, measures binary, word_counts binary, words binary"
    encoded = with_fields(
        sample,
        map_texts(
            documents.sparkSession, "text", _serialize_bags, schema, _BATCH_BYTES
        ),
    )
    table = (
        encoded.drop("text")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("words", "ascending")])
    )
    features, word_counts, words = (
        byte_view(table[name].combine_chunks())[0] for name in table.column_names[-3:]
    )
    features = features.view(np.float16).reshape(-1, _NUM_FEATURES).astype(np.float32)
    bags = Bags(
        table["passages"].to_numpy(),
        features,
        word_counts.astype(np.int64),
        words.view(np.uint16),
    )
    return attention.fit(bags, table["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: Weights, text_col: str = "text"
) -> DataFrame:
    """Add a quality `score` from 0 (poor) to 1 (good) for each full text, and `predicted` (1 if score >= 0.5, else 0).

    `focus_start` and `focus_end` are the character offsets of the passage with the highest attention weight (the
    first on ties). Null, empty or blank text is scored as one empty passage. Input columns are preserved unless they
    share a name with an output column. Duplicate rows are each scored, and large inputs are not shuffled.
    """
    spark = documents.sparkSession
    score_fn = partial(_score_batch, spark.sparkContext.broadcast(model))
    schema = "score double, predicted int, focus_start long, focus_end long"
    return with_fields(
        ensure_min_parallelism(documents),
        map_texts(spark, text_col, score_fn, schema, _BATCH_BYTES),
    )


def encode_passages(words: Words) -> Bags:
    """Split each text into passages of similar length and extract character, word and repetition features."""
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
    positions = concat_ranges(0 * passage_counts, passage_counts)
    bounds = np.append(
        words.bounds[text_ids]
        + positions * words.counts[text_ids] // passage_counts[text_ids],
        words.bounds[-1],
    )
    word_counts = np.diff(bounds)
    passage_starts = np.where(
        positions, np.append(words.starts, 0)[bounds[:-1]], words.text_starts[text_ids]
    )
    character_counts = np.diff(passage_starts, append=len(words.points))

    # Salt the hashes with the text or passage index so equal words only match within the same text or passage.
    text_word_keys = words.hashes + words.owners.astype(np.uint64)
    passage_word_keys = words.hashes + np.repeat(
        np.arange(len(text_ids), dtype=np.uint64), word_counts
    )
    repeats = np.zeros((len(text_word_keys), 3), np.float32)
    repeats[1:, 0] = text_word_keys[1:] == text_word_keys[:-1]
    repeats[:, 1] = pd.Series(passage_word_keys).duplicated()
    repeats[2:, 2] = pd.Series(ngram_hashes(text_word_keys, 3)).duplicated()
    features = [
        _category_fractions(
            map_characters(words.points, _classify_character),
            _NUM_CHARACTER_CLASSES,
            character_counts,
        ),
        _category_fractions(
            _WORD_LENGTH_BINS.take(words.ends - words.starts, mode="clip"),
            _WORD_LENGTH_BINS[-1] + 1,
            word_counts,
        ),
        range_sums(repeats, bounds) / np.maximum(word_counts, 1)[:, None],
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    buckets = (words.hashes & np.uint64(attention.WORD_BUCKETS - 1)).astype(np.uint16)
    return Bags(
        passage_counts,
        np.sqrt(np.hstack(features, dtype=np.float32)),
        word_counts,
        buckets,
    )


def _classify_character(character: str) -> int:
    matches = [
        *(test(character) for test in _CHARACTER_TESTS),
        *(character == mark for mark in string.punctuation),
    ]
    return [*matches, True].index(True)


def _category_fractions(
    categories: np.ndarray, num_categories: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of items in each category, for consecutive groups of the given sizes."""
    flat_indices = (
        np.repeat(np.arange(len(group_sizes)) * num_categories, group_sizes)
        + categories
    )
    counts = np.bincount(
        flat_indices, minlength=len(group_sizes) * num_categories
    ).reshape(-1, num_categories)
    return counts / np.maximum(group_sizes, 1)[:, None]


def _serialize_bags(texts: pa.Array) -> list:
    words = split_words(texts.to_pylist(), non_space)
    bags = encode_passages(words)
    passage_offsets = lengths_to_offsets(bags.passage_counts)
    features = bags.measures.astype(np.float16)
    return [
        bags.passage_counts,
        binary_array(features, passage_offsets * features[0].nbytes),
        binary_array(bags.word_counts.astype(np.uint8), passage_offsets),
        binary_array(bags.words, words.bounds * bags.words.itemsize),
    ]


def _score_batch(model: Broadcast, texts: pa.Array) -> list:
    words = split_words(texts.to_pylist(), non_space)
    bags = encode_passages(words)
    result = attention.forward(model.value, bags)
    # Round off floating-point noise: the low bits of a matrix product depend on the other texts in the batch.
    scores = result.scores.astype(np.float64).round(5)
    top_passages = np.lexsort((-result.attention, result.owners))[
        lengths_to_offsets(bags.passage_counts)[:-1]
    ]
    focus = zip(
        lengths_to_offsets(bags.word_counts)[top_passages].tolist(),
        bags.word_counts[top_passages].tolist(),
    )
    spans = [
        words.span(i, start, start + count - 1) if count else (0, 0)
        for i, (start, count) in enumerate(focus)
    ]
    return [scores, (scores >= 0.5).astype(np.int32), *zip(*spans)]
