"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from reelmill.llm import tokens
from reelmill.llm.queries import PACKING_TOKENIZER, RECORD_TOKENIZER
from reelmill.llm.tokens import Encoder, tokenizer_file

FRAGMENTS = [
    *" \n\t\r.,!'_1a\x00\x1c\x85\xa0\u2003\u3000\u0301éΣİ語\U0001f3ac",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
]


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=7).to_pylist()
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@pytest.mark.parametrize("name", [RECORD_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_full_text_tokenization(name, texts):
    assert_same_ids(*loaded(name), texts)


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 100)
    for _ in range(2):
        assert_same_ids(
            *loaded(PACKING_TOKENIZER), [" ".join(f"word{i}" for i in range(700))]
        )


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert_same_ids(Encoder(tokenizer.to_str()), tokenizer, ["e e e"])
