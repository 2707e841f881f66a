"""Tests for the Jaccard similarity join on shingles, validated against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmill.llm.jaccard import (
    LSHForestConfig,
    cluster_by_jaccard,
    min_hashes,
    search_depths,
    shingle_sets,
    trie_neighbours,
)
from reelmill.llm.queries import text_duplicates
from reelmill.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    brute_force_components,
    make_documents,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)


def assert_equals_brute_force(result_df, texts: dict[int, str | None]) -> None:
    words_by_id = {
        doc_id: (text or "").lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        n: {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, 1))
            if words
        }
        for n, words in words_by_id.items()
    }

    def is_linked(left, right):
        overlap = len(shingles[left] & shingles[right])
        return overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    actual = collect_by_key(result_df)
    expected = brute_force_components(list(texts), is_linked)
    assert {
        doc_id: (row.n_links, row.class_id) for doc_id, row in actual.items()
    } == expected
    assert all(row.kept == (row.class_id == doc_id) for doc_id, row in actual.items())


def test_clusters_match_brute_force_across_many_blocks(spark, nothing_is_small):
    rng = random.Random(1)
    base = random_text(rng, 120)
    chain = random_text(rng, 400).split()
    long_text = random_text(rng, 20_000)
    unique_words = [f"w{i}" for i in range(14)]
    texts = [
        *(replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(70)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(unique_words[:length]) for length in (11, 12, 14)),
        *[
            long_text,
            replace_random_words(rng, long_text, 50),
            f"{long_text[:60_000]} {random_text(rng, 10_000)}",
            "Two  words",
            "two WORDS",
            "two",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    docs_df = create_local_table(
        spark,
        [*enumerate(texts), *enumerate(texts[:30]), (None, base)],
        "doc_id long, text string",
    )
    result_df = cluster_by_jaccard(
        with_conflicting_columns(docs_df, "id", "item", "size", "kept"), block_items=12
    )
    assert_equals_brute_force(result_df, dict(enumerate(texts)))


def test_handles_skew_from_duplicate_and_empty_texts(spark, nothing_is_small):
    text = F.expr(
        "CASE id % 3 WHEN 0 THEN 'the same few words' WHEN 1 THEN '' ELSE string(id) END"
    )
    clusters_df = cluster_by_jaccard(
        spark.range(45_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    counts_df = clusters_df.groupBy(F.col("doc_id") % 3, "n_links").agg(
        F.count_if("kept")
    )
    assert sorted(counts_df.collect()) == [
        (0, 14_999, 1),
        (1, 0, 15_000),
        (2, 0, 15_000),
    ]


def test_clusters_match_brute_force_on_sample_documents(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }
    assert_equals_brute_force(text_duplicates(spark, small_data), texts)


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(make_documents(spark, [])).isEmpty()


def test_trie_neighbours_returns_all_prefix_matches():
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=(40, 3, 5))
    depths = rng.integers(1, 6, size=40)
    expected = [
        [(a[:, :depth] == b[:, :depth]).all(axis=1).any() for b in labels]
        for a, depth in zip(labels, depths)
    ]
    assert trie_neighbours(labels, depths).tolist() == expected


@pytest.mark.parametrize(("lost", "added"), [(0, 22), (10, 10)])
def test_search_depth_is_reduced_only_until_target_recall_is_met(lost, added):
    config = LSHForestConfig(recall=0.9, trees=12, label_length=12)
    shingles = np.random.default_rng(2).integers(
        2**64, size=(3_000, 90 + added), dtype=np.uint64
    )
    signatures = min_hashes(shingles[:, :90], config)
    neighbour_signatures = min_hashes(shingles[:, lost:], config)
    depths = search_depths(signatures, np.full(len(signatures), 90), config)
    longest_match = (
        np.logical_and.accumulate(signatures == neighbour_signatures, axis=2)
        .sum(axis=2)
        .max(axis=1)
    )
    assert len(set(depths)) > 1
    assert (
        np.mean(longest_match >= depths + 3) < 0.9 <= np.mean(longest_match >= depths)
    )


def test_uses_full_search_depth_when_only_exact_duplicates_can_match():
    shingles = shingle_sets(["one two three four five six"], 5)
    assert (
        search_depths(
            min_hashes(shingles, LSHForestConfig()), np.array([2]), LSHForestConfig()
        )
        == LSHForestConfig().label_length
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(threshold=0.1)
