"""Tests for language identification: lattice results against brute-force segmentation, and held-out accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmill.llm.batches import byte_view
from reelmill.llm.language import identify_languages, train_language_model
from reelmill.llm.lattice import Lattice, Vocabulary
from reelmill.llm.queries import (
    LANGUAGE_VOCABULARY,
    document_languages,
    read_corpus_table,
)
from reelmill.llm.tokens import tokenizer_file
from reelmill.sources.tables import create_local_table
from tests.llm.samples import SYLLABLES, collect_by_key, make_documents, random_text


def segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [n, *rest]
            for n, piece in prefixes
            for rest in segmentations(word[len(piece) :], pieces)
        ]
        if word
        else [[]]
    )


def train_test_model(spark, rows, **options):
    vocabulary = Vocabulary.from_rank_file(tokenizer_file(LANGUAGE_VOCABULARY))
    return train_language_model(
        create_local_table(spark, rows, "text string, lang string"),
        vocabulary,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    return train_test_model(
        spark,
        [*rows, *rows[:1] * 50, (None, "aa"), ("ka lo", None), ("123", "zz")],
        texts_per_language=20,
    )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbbb", "é".encode()])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary)))
    words = [b"a", b"ababab", b"bbb", "éaba".encode(), b"bbbbba"]
    weights = np.array([1, 2, 3, 4, 5])
    marginals = []
    expected_counts = np.zeros(len(vocabulary))
    for word, weight in zip(words, weights):
        paths = segmentations(word, vocabulary.pieces)
        marginals.append(sum(probabilities[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                weight * probabilities[path].prod() / marginals[-1],
            )
    lattice = Lattice(vocabulary, *byte_view(pa.array(words)))
    assert lattice.log_likelihoods(
        np.log(probabilities)[:, None]
    ).ravel() == pytest.approx(np.log(marginals))
    counts, log_likelihood = lattice.expected_counts(np.log(probabilities), weights)
    assert counts == pytest.approx(expected_counts) and log_likelihood == pytest.approx(
        weights @ np.log(marginals)
    )


def test_classifies_unseen_texts_using_all_words(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 10
    texts = [
        *(random_text(rng, 6, language) for language in languages),
        f"{random_text(rng, 9_000)} {random_text(rng, 20_000, 'bb')}",
    ]
    predictions = collect_by_key(
        identify_languages(make_documents(spark, texts), model)
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [predictions[doc_id].lang_pred for doc_id in range(len(texts))] == [
        *languages,
        "bb",
    ]


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    docs_df = make_documents(
        spark, [None, "", " 12 !", "\u0301", "KALO" * 50_000], "score", "lang_pred"
    )
    invalid_utf8_df = docs_df.limit(1).withColumns(
        {"doc_id": F.lit(-1), "text": F.lit(b"\xff").cast("string")}
    )
    docs_df = docs_df.union(docs_df).union(invalid_utf8_df)
    predictions = sorted(
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score", "`odd.name`")
        .collect()
    )
    assert [row[1:] for row in predictions] == [("und", 0, "given")] * 9 + [
        ("aa", predictions[9].score, "given")
    ] * 2
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_ties_resolve_to_first_language_and_untrained_model_returns_undetermined(spark):
    tied_model = train_test_model(spark, [("ka lo", "y"), ("ka lo", "x")])
    prediction = identify_languages(make_documents(spark, ["mi"]), tied_model).first()
    assert prediction.lang_pred == "x" and math.isclose(prediction.score, 0.5)
    assert (
        identify_languages(make_documents(spark, ["mi"]), train_test_model(spark, []))
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_documents(spark, small_data):
    predictions_df = document_languages(spark, small_data).join(
        read_corpus_table(spark, small_data, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert (
        200 < len(held_out) < 300
        and np.mean([lang == predicted for lang, predicted in held_out]) > 0.98
    )
