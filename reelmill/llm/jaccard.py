"""Similarity join on word shingles using a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree in the forest is a trie of labels, where a text's label is a short sequence of MinHash values. Two texts
with Jaccard similarity s share a prefix of length k with probability s ** k. The search for each text starts from its
full labels and shortens the prefix until, given the text's size and MinHash values, a neighbour at the threshold
would be found with the target recall. All candidates are then verified against their full shingle sets.

The tries are partitioned by subtree at the shortest prefix length that any text requires.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    map_texts,
    sanitize_text,
    with_fields,
)
from reelmill.llm.tiles import BLOCK_ITEMS, cluster_linked_items
from reelmill.llm.words import mix64, non_space, ngram_hashes, split_words
from reelmill.operators.skew import lookup_join, ensure_min_parallelism
from reelmill.sources.folders import Scratch, materialize

# Approximate limit on the total number of shingles in a verification block.
BLOCK_SHINGLES = 500_000

_LABEL_TYPE = np.dtype("<u2")
_BATCH_BYTES = 512 * 1024


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity join and index settings. `recall` applies to each individual pair exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999_999
    trees: int = 40
    label_length: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if self.average_miss(1) > (1 - self.recall) / 2:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at so low a threshold"
            )

    def average_miss(self, depth: int) -> float:
        """Return the probability that two texts at the threshold share no prefix of length `depth` in any tree."""
        return (1 - self.threshold**depth) ** self.trees


def cluster_by_jaccard(
    documents: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster documents (doc_id, text) by linking pairs whose shingle sets meet the Jaccard similarity threshold.

    Returns one row per document: `doc_id`, `class_id` (the minimum id in its connected component), `n_links` (the
    number of other documents linked to it) and `kept` (whether it has that minimum id). Texts are lowercased and split
    on whitespace, without truncation. A text shorter than the shingle size forms a single shingle. Null, empty and
    blank texts are never linked. Exact duplicates are indexed once, and are linked to each other and to every match
    of their text. Duplicate rows count once, an id with several texts uses one as its representative, and rows with a
    null id are skipped. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("text")
    ).dropna()
    schema = "fingerprint binary, size long, depth int, labels binary"
    signature_col = map_texts(
        spark, "text", partial(_compute_signatures, forest), schema, _BATCH_BYTES
    )
    signatures = with_fields(ensure_min_parallelism(texts), signature_col)
    with Scratch(spark) as scratch:
        signature = F.struct(
            F.xxhash64("text").alias("version"),
            "fingerprint",
            "size",
            "depth",
            "labels",
        )
        deduped = scratch.store(
            signatures.groupBy("id")
            .agg(F.min(signature).alias("own"))
            .select("id", "own.*")
        )
        representative = F.min(
            F.struct(F.col("id").alias("item"), "version", "size", "depth", "labels")
        )
        groups = deduped.where(F.col("size") > 0).groupBy("fingerprint")
        representatives = groups.agg(
            representative.alias("first"), F.count("*").alias("copies")
        )
        items = scratch.store(
            representatives.select("fingerprint", "copies", "first.*")
        )
        lookup = items.select("fingerprint", "item", "copies")
        members = lookup_join(
            deduped.select("id", "fingerprint"), lookup, "fingerprint", "left"
        ).drop("fingerprint")
        members = scratch.store(members)
        scratch.release(deduped)

        # Match on version to get the text behind the signature. Use XOR, because an equality would become a join key
        # and cause another shuffle.
        versions = texts.select(F.col("id").alias("item"), "text")
        contents = items.join(versions, "item").where(
            F.xxhash64("text").bitwiseXOR(F.col("version")) == 0
        )
        contents = contents.select("item", "copies", "depth", "labels", "text")
        clusters = cluster_linked_items(
            members,
            _subtree_buckets(items, forest),
            contents,
            partial(_verify_candidates, forest),
            block_items,
        )
    is_kept = F.col("id") == F.col("component")
    return clusters.select("id", "component", "n_links", is_kept).toDF(
        "doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep one row with the minimum id from each `cluster_by_jaccard` cluster, preserving all columns.

    If several rows share an id, one with the representative text is kept. All rows with a null id are kept.
    """
    duplicate_ids = (
        cluster_by_jaccard(documents, forest).where(~F.col("kept")).select("doc_id")
    )
    deduped = _deduplicate_by_id(documents)
    return deduped.join(
        duplicate_ids, deduped["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def shingle_sets(texts: Sequence[str], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(texts, non_space)
    shingles = ngram_hashes(words.hashes, shingle_words)
    sets = []
    for start, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if stop - start >= shingle_words:
            hashes = np.sort(shingles[start : stop - shingle_words + 1])
            sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
        else:
            sets.append(ngram_hashes(words.hashes[start:stop], max(stop - start, 1)))
    return sets


def min_hashes(sets: Sequence[np.ndarray], forest: LSHForestConfig) -> np.ndarray:
    """Return 32-bit MinHash values indexed by set, tree and level. Empty sets get 0."""
    sizes = np.array([len(hashes) for hashes in sets])
    shingles = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        mix64(
            np.arange(1, forest.trees * forest.label_length + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    minhashes = np.zeros((len(sets), len(multipliers)), np.uint32)
    permuted = np.empty_like(shingles)
    columns = [
        np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
        for factor in multipliers
    ]
    minhashes[sizes > 0] = np.transpose(columns)
    return minhashes.reshape(len(sets), forest.trees, forest.label_length)


def search_depths(
    minhashes: np.ndarray, sizes: np.ndarray, forest: LSHForestConfig
) -> np.ndarray:
    """Return the prefix length at which each text finds neighbours of equal or larger size with the target recall.

    A neighbour shares a MinHash value if it retains that shingle and adds none with a lower hash. Low values are
    therefore more likely to be shared, and allow a longer prefix. The miss probability is computed for the worst-case
    mix of removed and added shingles that still meets the threshold. Half of the false negative budget goes to this
    per-text bound, and half to the cutoff depth where the average miss probability is low enough for all remaining
    texts to stop.
    """
    max_miss_prob = (1 - forest.recall) / 2
    threshold = forest.threshold
    sizes = np.maximum(sizes, 1)[:, None, None]
    removed = np.round(
        np.floor(sizes * (1 - threshold) / (1 + threshold) + 1e-9)
        * np.linspace(0, 1, 4)
    )
    added = np.floor((sizes - removed) / threshold - sizes + 1e-9)
    log_none_lower = np.log1p(-(minhashes / 2**32)).cumsum(axis=2)
    depths = np.full(len(minhashes), forest.label_length, np.int32)
    active = np.arange(len(minhashes))
    for depth in range(forest.label_length, 1, -1):
        if forest.average_miss(depth) <= max_miss_prob:
            break
        retention_prob = (1 - removed[active] / sizes[active]) ** depth
        collision_prob = retention_prob * np.exp(
            added[active] * log_none_lower[active, :, depth - 1 : depth]
        )
        active = active[(1 - collision_prob).prod(axis=1).max(axis=1) > max_miss_prob]
        depths[active] = depth - 1
    return depths


def trie_neighbours(labels: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the texts that share each text's search prefix in at least one tree.

    `labels` is indexed by text, tree and level. Each trie is stored as sorted labels, so a node is a contiguous range
    of labels with a long enough common prefix.
    """
    levels = labels.transpose(2, 1, 0)
    order = np.lexsort(levels[::-1])
    sorted_labels = np.take_along_axis(levels, order[None], axis=2)
    prefix_lengths = np.zeros(order.shape, np.int8)
    prefix_lengths[:, 1:] = np.logical_and.accumulate(
        sorted_labels[..., 1:] == sorted_labels[..., :-1]
    ).sum(axis=0)
    ranks = order.argsort()
    is_neighbour = np.zeros((len(labels), len(labels)), bool)
    for depth in set(depths.tolist()):
        nodes = np.take_along_axis(
            (prefix_lengths < depth).cumsum(axis=1, dtype=np.int32), ranks, axis=1
        )
        is_neighbour[depths == depth] = (
            nodes[:, depths == depth, None] == nodes[:, None, :]
        ).any(axis=0)
    return is_neighbour


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per non-null id. Duplicate ids are found first, so that only their rows need to be grouped."""
    id_counts = (
        documents.select(F.col("doc_id").alias("id")).dropna().groupBy("id").count()
    )
    duplicate_ids = materialize(id_counts.where(F.col("count") > 1).select("id"))
    if duplicate_ids.isEmpty():
        return documents
    rows = documents.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    representative = F.min_by("row", F.xxhash64(sanitize_text("row.text"))).alias("row")
    deduped = (
        rows.join(duplicate_ids, "id", "left_semi").groupBy("id").agg(representative)
    )
    return rows.join(duplicate_ids, "id", "left_anti").union(deduped).select("row.*")


def _compute_signatures(forest: LSHForestConfig, texts: pa.Array) -> list:
    sets = shingle_sets(texts.to_pylist(), forest.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    minhashes = min_hashes(sets, forest)
    labels = mix64(minhashes.astype(np.uint64)).astype(_LABEL_TYPE)
    fingerprints = [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets]
    label_offsets = np.arange(len(sets) + 1) * labels[0].nbytes
    return [
        fingerprints,
        sizes,
        search_depths(minhashes, sizes, forest),
        binary_array(labels, label_offsets),
    ]


def _subtree_buckets(items: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Assign each item to one bucket per tree, keyed by its label prefix at the minimum search depth of all items."""
    depth = items.agg(F.min("depth")).first()[0] or forest.label_length
    trees = items.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    )
    label_start = F.col("tree") * forest.label_length * _LABEL_TYPE.itemsize + 1
    bucket = F.xxhash64(
        "tree", F.substring("labels", label_start, depth * _LABEL_TYPE.itemsize)
    )
    return trees.select(
        "item",
        bucket.alias("bucket"),
        (F.col("size") / BLOCK_SHINGLES).cast("float").alias("load"),
    )


def _verify_candidates(
    forest: LSHForestConfig, tile: pa.Table, pairs: np.ndarray
) -> np.ndarray:
    """Find candidate pairs in the tile's tries and verify them by exact Jaccard similarity."""
    labels = (
        byte_view(tile["labels"].combine_chunks())[0]
        .view(_LABEL_TYPE)
        .reshape(len(tile), forest.trees, -1)
    )
    is_neighbour = trie_neighbours(labels, tile["depth"].to_numpy())
    sets = shingle_sets(tile["text"].to_pylist(), forest.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    size_filter = (
        np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
        >= forest.threshold
    )
    linked = pairs & (is_neighbour | is_neighbour.T) & size_filter
    codes, uniques = pd.factorize(np.concatenate(sets))
    encoded_sets = np.split(codes, np.cumsum(sizes))
    membership = np.zeros(len(uniques), np.int32)
    for row in np.flatnonzero(linked.any(axis=1)):
        candidates = np.flatnonzero(linked[row])
        membership[encoded_sets[row]] = 1
        hits = membership.take(
            np.concatenate(
                [encoded_sets[candidate] for candidate in candidates.tolist()]
            )
        )
        membership[encoded_sets[row]] = 0
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int32
        )
        linked[row, candidates] = (
            overlap / (sizes[row] + sizes[candidates] - overlap) >= forest.threshold
        )
    return linked
