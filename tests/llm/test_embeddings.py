"""Tests for embedding near-duplicate clustering, validated against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from reelmill.llm.embeddings import cluster_by_embedding, fit_index, learn_rotation
from reelmill.sources.tables import create_local_table
from tests.llm.samples import (
    collect_by_key,
    brute_force_components,
    with_conflicting_columns,
)

COLUMNS = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(
    rng, base_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=base_vectors.shape)
    orthogonal = l2_normalize(
        noise - base_vectors * (noise * base_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_match_brute_force_across_many_blocks(spark, nothing_is_small):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(150, 24)))
    chain = [
        base[0] * math.cos(step / 5) + base[1] * math.sin(step / 5)
        for step in range(1, 8)
    ]
    cluster = random_vectors_at_cosine(rng, base[[2] * 60], 0.98)
    near_threshold = [
        random_vectors_at_cosine(rng, base[3:13], 0.949_999),
        random_vectors_at_cosine(rng, base[13:23], 0.950_001),
    ]
    valid = [
        *np.vstack(
            [base, chain, cluster, *near_threshold, base[[2, 2, 30]], base[[31]] * 1e-3]
        ).tolist()
    ]
    valid += [[1, 0], [1, 0.1], [0, 1], [5]]
    invalid = [None, [], [0.0] * 24, [None, 1.0], [math.nan] * 24, [math.inf, 1.0]] * 2
    vectors = dict(enumerate([*valid, *invalid]))

    def is_linked(left, right):
        comparable = max(left, right) < len(valid) and len(vectors[left]) == len(
            vectors[right]
        )
        return (
            comparable
            and l2_normalize(np.array(vectors[left]))
            @ l2_normalize(np.array(vectors[right]))
            >= 0.95
        )

    vectors_df = create_local_table(
        spark, [*vectors.items(), (2, vectors[2]), (None, vectors[2])], COLUMNS
    )
    clusters_df = cluster_by_embedding(
        with_conflicting_columns(vectors_df, "id", "vector", "kept"),
        recall=0.9999,
        block_items=15,
    )
    actual = collect_by_key(clusters_df, "vec_id")
    expected = brute_force_components(list(vectors), is_linked)
    assert {n: row[1:] for n, row in actual.items()} == {
        n: (*fields, fields[1] == n) for n, fields in expected.items()
    }


def test_heavily_duplicated_vector_is_salted_and_indexed_once(spark, nothing_is_small):
    vectors_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1F, float(greatest(2 - id, 0))) AS embedding"
    )
    counts_df = (
        cluster_by_embedding(vectors_df).groupBy("component_id", "n_links").count()
    )
    assert sorted(counts_df.collect()) == [(0, 0, 1), (1, 0, 1), (2, 19_997, 19_998)]


@pytest.mark.parametrize(
    ("vectors", "links"), [([], []), ([[1e300], [1e-300], [-2.0]], [1, 1, 0])]
)
def test_handles_empty_input_and_extreme_1d_vectors(spark, vectors, links):
    actual = sorted(
        cluster_by_embedding(
            create_local_table(spark, list(enumerate(vectors)), COLUMNS)
        ).collect()
    )
    assert [row.n_links for row in actual] == links


@pytest.mark.parametrize("shift", [0, 0.6, 3])
def test_recall_at_threshold_on_held_out_vectors(shift):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(
        rng.normal(size=(3_000, 32)) * np.linspace(0.3, 2, 32) + shift
    )
    index = fit_index(vectors[:1_000], 3_000, threshold=0.95, recall=0.99)
    keys = index.substrings(vectors[1_000:])
    assert (
        keys == index.substrings(random_vectors_at_cosine(rng, vectors[1_000:], 0.95))
    ).any(axis=1).mean() > 0.97
    assert shift > 1 or (keys[1:] == keys[:-1]).any(axis=1).mean() < 0.01


def test_learned_rotation_reduces_quantization_loss_and_balances_bits():
    rng = np.random.default_rng(3)
    centred = rng.normal(size=(2_000, 16)) * np.geomspace(0.1, 3, 16)
    learned = learn_rotation(centred, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    losses = [
        np.square(np.sign(centred @ rotation) - centred @ rotation).sum()
        for rotation in (learned, random_rotation)
    ]
    assert (
        learned @ learned.T == pytest.approx(np.eye(16), abs=1e-9)
        and losses[0] < 0.97 * losses[1]
    )
    assert (centred @ learned > 0).mean(axis=0) == pytest.approx([0.5] * 16, abs=0.05)
