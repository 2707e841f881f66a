"""Latent semantic analysis (LSA) of passages: TF-IDF vectors reduced by a distributed randomized SVD.

The passage-by-feature matrix A is never materialized. Each pass multiplies a tall-skinny matrix by A^T A, with each
task handling its own rows (Halko, Martinsson and Tropp, 2011). The tall-skinny matrix is quantized to small integers,
which sum exactly and need far less memory bandwidth than floats.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelmill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    prepare_workers,
    concat_ranges,
    text_batches,
)
from reelmill.llm.words import Words, letters_and_digits, split_words
from reelmill.operators.skew import estimated_bytes
from reelmill.sources.folders import Scratch

FEATURES = 1 << 14

# Sliding window step, in words. Each passage spans two strides.
STRIDE = 12

BATCH_BYTES = 1024 * 1024

_OVERSAMPLING = 8
_FIRST_DIRECTION_WEIGHT = 0.01
# Each task splits its partial product into this many feature bands, which are summed in parallel.
_BANDS = 64
# Maximum probe magnitude for which a sum over the words of two passages cannot overflow int16.
_LARGEST_PROBE = np.iinfo(np.int16).max // (4 * STRIDE)
# Number of matrix rows gathered at a time, small enough to stay in the CPU cache.
_GATHER_CHUNK_SIZE = 4_096
# Approximate number of words per multiplication batch.
_BATCH_WORDS = 560_000
# Target input size per task. Every task emits a full-size partial product, so small tasks are wasteful.
_TASK_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts. Each word belongs to one or two passages."""

    # Feature IDs of the words in each stride, padded with FEATURES past the end of a text.
    strides: np.ndarray
    # Per passage: the index of its first stride, its text index, and its word offset within that text.
    firsts: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Passages":
        """Split full texts into passages. A text with no words produces one empty passage."""
        return cls.of_features(_feature_ids(words), words.counts)

    @classmethod
    def of_features(cls, features: np.ndarray, lengths: np.ndarray) -> "Passages":
        """Build passages from a flat array of feature IDs and the word count of each text."""
        passage_counts = np.maximum(-(-lengths // STRIDE) - 1, 1)
        bounds = lengths_to_offsets(passage_counts + 1)
        padded = np.full(bounds[-1] * STRIDE, FEATURES, np.intp)
        padded[concat_ranges(bounds[:-1] * STRIDE, lengths)] = features
        text_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = concat_ranges(bounds[:-1], passage_counts)
        return cls(
            padded.reshape(-1, STRIDE),
            starts,
            text_ids,
            (starts - bounds[text_ids]) * STRIDE,
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage term counts by `matrix`, which has one row per feature plus a zero padding row."""
        sums = _row_sums(matrix, self.strides)
        return sums[self.firsts] + sums[self.firsts + 1]

    def add_gram_times(self, matrix: np.ndarray, product: np.ndarray) -> np.ndarray:
        """Add C^T C @ `matrix` to `product` in place, given term counts C and a zero-padded small-integer matrix."""
        sums = _row_sums(matrix, np.vstack([self.strides, [FEATURES] * STRIDE]))
        # For each stride, sum the passage it starts and the passage it ends. The last row is zero padding.
        stride_indices = np.full((len(self.strides), 4), len(self.strides))
        stride_indices[self.firsts, :2] = stride_indices[self.firsts + 1, 2:] = (
            self.firsts[:, None] + [0, 1]
        )
        sums = _row_sums(sums, stride_indices)
        features = self.strides.ravel()
        postings = (
            np.argsort(features.astype(np.uint16), kind="stable").astype(np.int32)
            // STRIDE
        )
        counts = np.bincount(features, minlength=FEATURES)[:FEATURES]
        starts = lengths_to_offsets(counts)
        by_count = np.argsort(counts, kind="stable")
        for group in np.split(
            by_count, np.flatnonzero(np.diff(counts[by_count], prepend=0))
        )[1:]:
            product[group] += _row_sums(
                sums,
                postings[starts[group, None] + np.arange(counts[group[0]])],
                np.float32,
            )
        return product

    def embed(self, projection: np.ndarray) -> np.ndarray:
        """Return L2-normalized passage embeddings. An empty passage maps to the zero vector."""
        vectors = self.times(projection)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-30)[:, None]
        return vectors


def hashed_words(texts: DataFrame) -> DataFrame:
    """Hash each `text` to uint16 word `features` and deduplicate with a `count`. Hashed input is returned as is."""
    prepare_workers(texts.sparkSession)
    if texts.columns == ["features", "count"]:
        return texts
    return (
        texts.select("text")
        .mapInArrow(_hash_words, "features binary")
        .groupBy("features")
        .count()
    )


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return stride-level IDF weights and the padded word count of raw texts or `hashed_words` output."""
    partials = hashed_words(texts).mapInArrow(
        _count_features, "feature long, strides long"
    )
    totals = partials.groupBy("feature").sum("strides").toArrow()
    counts = np.zeros(FEATURES + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    weights = np.log((counts[-1] + 1) / (counts + 0.5)).astype(np.float32)
    weights[-1] = 0
    return weights, int(counts[-1]) * STRIDE


def singular_directions(
    texts: DataFrame, idf: np.ndarray, rank: int, power_iterations: int = 1
) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF matrix as columns, each divided by its singular value.

    Duplicate texts count once. The input is scanned on every pass, so prefer materialized `hashed_words` output.
    """
    return _randomized_svd(
        partial(_gram_times, hashed_words(texts)), idf, rank, power_iterations
    )


def latent_space(
    directions: np.ndarray, added: Passages, weight: float, idf: np.ndarray
) -> np.ndarray:
    """Build the projection from term counts to latent vectors for a corpus plus a few weighted `added` passages.

    The corpus is represented by its `singular_directions`, so it is not rescanned.
    The first component, which is common to all passages, is downweighted. Each word vector is then rescaled so that
    its norm equals its IDF, which stops a single word with its own component from dominating cosine similarity.
    """
    factor = directions / (
        idf[:, None] * np.square(directions).sum(axis=0) * weight**0.5 + 1e-30
    )
    vectors = _randomized_svd(
        lambda probe: added.add_gram_times(probe, factor @ (factor.T @ probe)),
        idf,
        factor.shape[1],
    )
    vectors[:, 0] *= _FIRST_DIRECTION_WEIGHT
    return vectors * (idf / (np.linalg.norm(vectors, axis=1) + 1e-30))[:, None]


def _randomized_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    idf: np.ndarray,
    rank: int,
    power_iterations: int = 1,
) -> np.ndarray:
    """Compute the singular directions of IDF-weighted term counts C, given a function that multiplies by C^T C."""
    probe = np.random.default_rng(0).choice(
        np.int8([-1, 1]), (FEATURES + 1, rank + _OVERSAMPLING)
    )
    probe[-1] = 0
    product = gram_matmul(probe)
    for _ in range(power_iterations):
        product *= idf[:, None]
        basis = (
            idf[:, None]
            * product
            @ _inverse_sqrt(
                _inner_products(product, product), probe.shape[1], noise=1e-11
            )
        )
        probe = np.rint(
            basis * (_LARGEST_PROBE / (np.abs(basis).max() + 1e-30))
        ).astype(np.int16)
        product = gram_matmul(probe)
    # The Nystrom approximation of A^T A is valid for any probe, even a quantized one, and needs no extra pass.
    factor = (
        idf[:, None]
        * product
        @ _inverse_sqrt(_inner_products(probe, product), probe.shape[1], noise=1e-6)
    )
    inv_sqrt = _inverse_sqrt(_inner_products(factor, factor), rank, noise=1e-6)
    return factor @ (inv_sqrt * np.linalg.norm(inv_sqrt, axis=0))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in double precision, one band of rows at a time."""
    bands = zip(np.array_split(left, _BANDS), np.array_split(right, _BANDS))
    return sum(
        left_band.T @ right_band.astype(np.float64) for left_band, right_band in bands
    )


def _inverse_sqrt(symmetric: np.ndarray, rank: int, noise: float) -> np.ndarray:
    """Return the top eigenvectors divided by sqrt(eigenvalue), zeroing those within the relative tolerance `noise`."""
    eigvals, eigvecs = (
        part[..., ::-1][..., :rank] for part in np.linalg.eigh(symmetric)
    )
    return (
        eigvecs / np.sqrt(np.where(eigvals > noise * eigvals[0], eigvals, np.inf))
    ).astype(np.float32)


def _gram_times(words: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Compute C^T C @ `matrix` on Spark, where C is the term count matrix of all passages."""
    spark = words.sparkSession
    broadcast_matrix = spark.sparkContext.broadcast(matrix)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(estimated_bytes(words) // _TASK_BYTES, 2**30),
    )
    partials = words.coalesce(num_partitions).mapInArrow(
        partial(_multiply_gram, broadcast_matrix), "band long, cells binary"
    )
    with Scratch(spark) as scratch:
        bands = scratch.store(
            partials.groupBy("band").applyInArrow(_sum_band, partials.schema)
        ).toArrow()
    broadcast_matrix.destroy()
    product = np.zeros(matrix.shape, np.float32)
    cells = byte_view(bands.sort_by("band")["cells"].combine_chunks())[0].view(
        np.float32
    )
    product.reshape(-1)[: len(cells)] = cells
    return product


def _row_sums(
    matrix: np.ndarray, indices: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the matrix rows selected by each row of `indices`. Small integers may need a wider `dtype`."""
    sums = np.zeros((len(indices), matrix.shape[1]), dtype or matrix.dtype)
    # An integer type twice as wide as the input can sum 256 values without overflow.
    width = min(indices.shape[1], 256)
    acc_dtype = f"i{2 * matrix.itemsize}" if dtype else matrix.dtype
    step = _GATHER_CHUNK_SIZE // width
    for row, col in itertools.product(
        range(0, len(indices), step), range(0, indices.shape[1], width)
    ):
        gathered = matrix.take(indices[row : row + step, col : col + width].T, axis=0)
        sums[row : row + step] += gathered.sum(axis=0, dtype=acc_dtype)
    return sums


def _feature_ids(words: Words) -> np.ndarray:
    return words.hashes.astype(np.uint16) & FEATURES - 1


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_batches(batch["text"], BATCH_BYTES):
            words = split_words(texts.to_pylist(), letters_and_digits)
            yield pa.record_batch(
                {
                    "features": binary_array(
                        _feature_ids(words), 2 * words.bounds
                    ).cast(pa.binary())
                }
            )


def _iter_passages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Passages, np.ndarray]]:
    """Yield passages and per-text occurrence counts from `hashed_words` output, one chunk of texts at a time."""
    for batch in batches:
        (data, bounds), text_counts = (
            byte_view(batch["features"]),
            batch["count"].to_numpy(),
        )
        lengths = np.diff(bounds) // 2
        chunk_ids = lengths_to_offsets(lengths + 2 * STRIDE)[:-1] // _BATCH_WORDS
        for start, stop in itertools.pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            features = data[bounds[start] : bounds[stop]].view(np.uint16)
            yield Passages.of_features(features, lengths[start:stop]), text_counts[
                start:stop
            ]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the strides containing each feature. The total stride count is emitted under the sentinel ID FEATURES."""
    counts = np.zeros(FEATURES + 1, np.int64)
    for passages, text_counts in _iter_passages(batches):
        sorted_ids = np.sort(passages.strides.astype(np.int32), axis=1)
        sorted_ids[:, 1:][sorted_ids[:, 1:] == sorted_ids[:, :-1]] = FEATURES
        weights = text_counts.repeat(np.bincount(passages.texts) + 1).astype(np.float64)
        counts[:-1] += np.bincount(
            sorted_ids.ravel(), weights.repeat(STRIDE), FEATURES
        )[:FEATURES].astype(np.int64)
        counts[-1] += int(weights.sum())
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "strides": counts[counts > 0]}
    )


def _multiply_gram(
    matrix: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    product = np.zeros(matrix.value.shape, np.float32)
    for passages, _ in _iter_passages(batches):
        passages.add_gram_times(matrix.value, product)
    if product.any():
        cells = binary_array(
            product[:-1], np.arange(_BANDS + 1) * (product[:-1].nbytes // _BANDS)
        )
        yield pa.record_batch(
            {"band": np.arange(_BANDS), "cells": cells.cast(pa.binary())}
        )


def _sum_band(partials: pa.Table) -> pa.Table:
    cells = (
        byte_view(partials["cells"].combine_chunks())[0]
        .view(np.float32)
        .reshape(len(partials), -1)
    )
    sums = cells.sum(axis=0, dtype=np.float64).astype(np.float32)
    return pa.table({"band": partials["band"][:1], "cells": [sums.tobytes()]})
