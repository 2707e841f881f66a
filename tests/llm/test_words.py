"""Tests for word tokenization, word hashing and text batching."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.batches import text_batches
from reelmill.llm.words import letters_and_digits, non_space, split_words


@settings(deadline=None)
@given(st.lists(st.text("abAB1é É.,\n\u3000語\U0001f3ac", max_size=30), max_size=6))
def test_words_and_spans_match_regex_reference(texts):
    words = split_words(texts, letters_and_digits)
    expected = [
        (text_index, match)
        for text_index, text in enumerate(texts)
        for match in regex.finditer(r"[\pL\pN]+", text)
    ]
    spans = [
        (text_index, words.span(text_index, word_index, word_index))
        for word_index, text_index in enumerate(words.owners)
    ]
    assert spans == [(text_index, match.span()) for text_index, match in expected]
    lowercase_words = [match[0].lower() for _, match in expected]
    assert (
        len(set(lowercase_words))
        == len(set(words.hashes))
        == len(set(zip(lowercase_words, words.hashes)))
    )


def test_word_hash_is_independent_of_position_and_case():
    hashes = split_words(["x" * 400_000 + " ab ba" * 20_000], non_space).hashes
    assert (
        set(hashes[1:]) == set(split_words(["BA", "Ab"], non_space).hashes)
        and len(set(hashes)) == 3
    )


def test_batching_limits_size_without_splitting_texts():
    batches = [
        batch.to_pylist()
        for batch in text_batches(
            pa.array(["abc", None, "x" * 50, "d", "e"]), max_bytes=10
        )
    ]
    assert batches == [["abc", "", "x" * 50], ["d", "e"]]
    assert not list(text_batches(pa.array([], pa.string())))
