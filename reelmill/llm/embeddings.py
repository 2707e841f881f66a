"""Detect near-duplicate vectors, using binary codes to generate candidates and cosine similarity to verify them.

Iterative quantisation (Gong and Lazebnik, CVPR 2011) learns rotations that give centred vectors balanced sign bits
with low quantisation error. Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) splits each code into m
substrings, each with its own hash table. Codes with a Hamming distance below m must collide in at least one table,
and slightly more distant codes collide with high probability.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.batches import prepare_workers
from reelmill.llm.tiles import BLOCK_ITEMS, cluster_linked_items
from reelmill.operators.skew import lookup_join, ensure_min_parallelism
from reelmill.sources.folders import Scratch

# Extra key bits beyond log2 of the vector count, so that unrelated vectors rarely share a bucket.
SPARE_BITS = 7

# Approximate limit on the total number of vector components in a comparison block.
BLOCK_COMPONENTS = 2_000_000

# Maximum shift applied to unit vectors. Centring balances the bits but widens small angles.
MAX_SHIFT = 0.5

_PROBE_PAIRS = 4_000
_ROWS_PER_PRODUCT = 1_024


@dataclass(frozen=True)
class HammingIndex:
    """Encodes unit vectors as the sign bits of their centred and rotated components, with `bits` bits per table."""

    centre: np.ndarray
    rotations: np.ndarray
    tables: int
    bits: int

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key for each hash table."""
        planes = self.rotations[:, : self.tables * self.bits].astype(np.float32)
        keys = np.zeros((len(unit_vectors), self.tables, 8), np.uint8)
        for start in range(0, len(unit_vectors), _ROWS_PER_PRODUCT):
            rows = slice(start, start + _ROWS_PER_PRODUCT)
            code = (unit_vectors[rows] - self.centre).astype(np.float32) @ planes > 0
            packed = np.packbits(
                code.reshape(len(code), self.tables, self.bits),
                axis=2,
                bitorder="little",
            )
            keys[rows, :, : packed.shape[2]] = packed
        return keys.view("<i8")[..., 0]


def cluster_by_embedding(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_size: int = 2_000,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster vectors (vec_id, embedding) by linking pairs with a cosine similarity of at least `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (the number of other vectors linked to it), `component_id` (the
    minimum id in its connected component) and `kept` (whether it has that id). Similarity is computed in double
    precision, and pairs below the threshold are never linked. A pair exactly at the threshold is found with a
    probability of about `recall`, and more similar pairs are far less likely to be missed. The index is fitted on
    `sample_size` distinct vectors and applied to all of them.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked. Vectors that do not
    have the most common dimension are compared exhaustively with all others of the same dimension. Exact duplicates
    are indexed once. Duplicate rows count once, an id with several vectors uses the one that sorts first, and rows
    with a null id are skipped. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    cleaned = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        _valid_vector_or_null(F.col("embedding")).alias("vector"),
    )
    with Scratch(spark) as scratch:
        rows = scratch.store(
            cleaned.dropna(subset="id")
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        groups = (
            rows.dropna()
            .groupBy("vector")
            .agg(F.min("id").alias("item"), F.count("*").alias("copies"))
        )
        items = scratch.store(groups)
        members = scratch.store(
            lookup_join(rows, items, "vector", "left").drop("vector")
        )
        bucket_keys = scratch.store(
            _compute_bucket_keys(items, threshold, recall, sample_size)
        )
        entries = bucket_keys.select(
            "item", "length", F.posexplode("keys").alias("table", "key")
        )
        load = (F.col("length") / BLOCK_COMPONENTS).cast("float")
        buckets = entries.select(
            "item",
            F.xxhash64("length", "table", "key").alias("bucket"),
            load.alias("load"),
        )
        clusters = cluster_linked_items(
            members, buckets, items, partial(_rerank, threshold), block_items
        )
    flagged = clusters.withColumn("kept", F.col("id") == F.col("component"))
    return flagged.withColumnsRenamed({"id": "vec_id", "component": "component_id"})


def learn_rotation(
    centred: np.ndarray, rng: np.random.Generator, tolerance: float = 1e-3
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating sign and rotation updates until convergence."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2)).Q.astype(
        centred.dtype
    )
    objective = 0.0
    while True:
        u, singular_values, vt = np.linalg.svd(
            centred.T @ np.copysign(1, centred @ rotation)
        )
        if singular_values.sum() <= objective * (1 + tolerance):
            return rotation
        rotation = u @ vt
        objective = singular_values.sum()


def fit_index(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> HammingIndex:
    """Fit an index sized for `num_vectors` vectors on a sample of unit vectors.

    Uses as many tables as random hyperplane LSH would need, and enough rotations to fill them. The substrings are
    then shortened until synthetic probe pairs exactly at the threshold collide often enough to meet `recall`.
    """
    rng = np.random.default_rng(0)
    max_bits = math.ceil(math.log2(num_vectors)) + SPARE_BITS
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    # Long substrings need too many tables at low thresholds, so require a collision probability of at least 1/50.
    max_bits = min(max_bits, int(math.log(1 / 50) / math.log(bit_match_prob)))
    num_tables = math.ceil(
        math.log(1 - recall) / math.log(1 - bit_match_prob**max_bits)
    )
    mean = sample.mean(axis=0)
    centre = mean * MAX_SHIFT / max(np.linalg.norm(mean), MAX_SHIFT)
    centred = (sample - centre).astype(np.float32)
    rotations = np.hstack(
        [
            learn_rotation(centred, rng)
            for _ in range(-(-num_tables * max_bits // len(mean)))
        ]
    )

    anchors = sample[rng.integers(len(sample), size=_PROBE_PAIRS)]
    # Perturb half of the probes towards another sampled vector and the rest in a random direction.
    directions = 1e-6 * rng.normal(size=anchors.shape)
    directions[::2] += sample[rng.integers(len(sample), size=_PROBE_PAIRS // 2)]
    orthogonal = _normalize_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    probes = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    for bits in range(max_bits, -1, -1):
        index = HammingIndex(centre, rotations, num_tables, bits)
        if (index.substrings(anchors) == index.substrings(probes)).any(
            axis=1
        ).mean() >= recall:
            break
    return index


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite & F.exists(vector, lambda component: component != 0), vector
    )


def _compute_bucket_keys(
    items: DataFrame, threshold: float, recall: float, sample_size: int
) -> DataFrame:
    """Return each item's `length` and `keys`: one key per table for the most common length, otherwise one constant."""
    with_length = items.select("item", "vector", F.size("vector").alias("length"))
    unindexed = with_length.select(
        "item", "length", F.array(F.lit(0).cast("long")).alias("keys")
    )
    most_common = (
        with_length.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    if most_common is None:
        return unindexed
    is_indexed = F.col("length") == most_common["length"]
    sample = (
        with_length.filter(is_indexed)
        .orderBy(F.xxhash64("item"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    index = fit_index(_to_unit_matrix(sample), most_common["count"], threshold, recall)
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)
    keys = F.arrow_udf(
        lambda vectors: _encode(broadcast_index, vectors), "array<long>"
    )("vector")
    indexed = ensure_min_parallelism(with_length.filter(is_indexed)).select(
        "item", "length", keys.alias("keys")
    )
    return indexed.union(unindexed.filter(~is_indexed))


def _encode(index: Broadcast, vectors: pa.Array) -> pa.Array:
    keys = index.value.substrings(_to_unit_matrix(vectors))
    return pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
    )


def _rerank(threshold: float, tile: pa.Table, pairs: np.ndarray) -> np.ndarray:
    unit_vectors = _to_unit_matrix(tile["vector"].combine_chunks())
    return pairs & (unit_vectors @ unit_vectors.T >= threshold)


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return _normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)
