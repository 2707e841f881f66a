"""Tests for the quality classifier: gradients, attention focus and held-out accuracy."""

import random

import numpy as np
import pytest

from reelmill.llm import attention
from reelmill.llm.quality import encode_passages, score_quality, train_quality_model
from reelmill.llm.queries import quality_scores, read_corpus_table
from reelmill.llm.words import non_space, split_words
from reelmill.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    random_text,
    with_conflicting_columns,
)

# Synthetic advertisement used as a low-quality passage.
SPAM_TEXT = " ".join(["BUY!! NOW!!"] * 30)


def make_corpus(seed: int, count: int) -> list[str]:
    """Generate random texts, inserting one spam passage into each even-indexed text."""
    rng = random.Random(seed)
    parts = [
        (random_text(rng, rng.randint(0, 400)), random_text(rng, rng.randint(20, 400)))
        for _ in range(count)
    ]
    return [
        f"{prefix} {'' if i % 2 else SPAM_TEXT} {suffix}"
        for i, (prefix, suffix) in enumerate(parts)
    ]


def make_labels(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id long, quality int"), "text", "label"
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(120)),
        (0, 1),
        (1, None),
        (3, 7),
        (999, 0),
        (None, 1),
        (120, 1),
    ]
    return train_quality_model(
        make_documents(spark, [*make_corpus(1, 120), None], "quality", "size"),
        make_labels(spark, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = encode_passages(split_words([*make_corpus(2, 3), ""], non_space))
    targets = np.array([0, 1, 0, 1])
    initial_weights = attention.init_weights(bags.measures.shape[1], rng)
    weights = {
        name: rng.normal(0, 0.4, value.shape) for name, value in initial_weights.items()
    }

    def compute_loss(name, delta):
        scores = attention.forward(weights | {name: weights[name] + delta}, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(weights, bags, targets).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_locates_spam_passage_in_unseen_documents(spark, model):
    texts = [*make_corpus(3, 40), f"{random_text(random.Random(4), 3_000)} {SPAM_TEXT}"]
    for doc_id, row in collect_by_key(
        score_quality(make_documents(spark, texts), model)
    ).items():
        assert row.predicted == doc_id % 2
        assert doc_id % 2 or "BUY!!" in row.text[row.focus_start : row.focus_end]


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS, "score", "predicted")
    scored = score_quality(docs_df.union(docs_df), model).collect()
    assert len(scored) == 2 * len(set(scored)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) and row["odd.name"]
        for row in scored
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()
    assert score_quality(make_documents(spark, [None]), model).first().focus_end == 0


@pytest.mark.parametrize(("known", "max_characters"), [([], 100), ([(0, 0)], 3)])
def test_score_is_one_half_without_training_examples(spark, known, max_characters):
    docs_df = make_documents(spark, ["some text"])
    untrained_model = train_quality_model(
        docs_df, make_labels(spark, known), max_characters=max_characters
    )
    assert score_quality(docs_df, untrained_model).select(
        "score", "predicted"
    ).first() == (0.5, 1)


def test_held_out_accuracy_on_sample_documents(spark, small_data):
    scored_df = quality_scores(spark, small_data).join(
        read_corpus_table(spark, small_data, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").select("quality", "predicted").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in held_out
                    if quality == label
                ]
            )
            > 0.9
        )
