"""Tokenization with a `tokenizers` file. Token ids are packed as binary values of little-endian uint32."""

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmill.llm.batches import binary_array, lengths_to_offsets, byte_view

ID_TYPE = np.dtype("<u4")

# Each worker caches words and their token ids, and clears the cache once it exceeds this size.
MEMORY_BYTES = 64 * 1024 * 1024
_CACHE_SLOTS = 1 << 23
_WORDS_PER_CALL = 256
_SPACED_WORD = r"^[ \n]\S*[\pL\pN\pP\pS]$"

# Synthetic text with whitespace that tokenizers handle differently, used to check that per-word encoding is safe.
_SPACING_PROBE = " It's  12 o'clock,\n\n\tsaid the café's owner .\r\n No   way!\n1 2\n  é ́x of the end \n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encoder that produces the same ids as `Tokenizer.encode`, but caches them per distinct word.

    Per-word encoding is exact for tokenizers that split on whitespace and punctuation before merging. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probes = [_SPACING_PROBE]
        probes += [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._splits_words = self._word_by_word(
            pa.array(probes)
        ).to_pylist() == self._ask(probes)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode non-null texts without adding special tokens, and append `end_id` to each."""
        ids = (
            self._word_by_word(texts)
            if self._splits_words
            else self._ask(texts.to_pylist())
        )
        suffix, separator = (
            pa.scalar(value, pa.large_binary())
            for value in (np.array(end_id, ID_TYPE).tobytes(), b"")
        )
        return pc.binary_join_element_wise(
            pa.array(ids, pa.large_binary()), suffix, separator
        )

    def _ask(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for encodings in encoded_batches
            for encoding in encodings
        ]

    def _ask_in_a_row(self, words: list[str]) -> pa.Array:
        """Encode words with leading whitespace by concatenating them. Gives the ids of `_ask` at half the cost."""
        ids, id_starts = array("I"), []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            word_starts = lengths_to_offsets(list(map(len, batch)))[:-1]
            id_starts.append(
                len(ids)
                + np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            )
            ids.fromlist(encoding.ids)
        return binary_array(
            ids.tobytes(), np.concatenate([*id_starts, [len(ids)]]) * ID_TYPE.itemsize
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = byte_view(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = byte_view(self._recall(words.dictionary).take(words.indices))
        return binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses.

        The cache holds millions of words, so it uses flat arrays instead of a dict.
        """
        if self._words.size + self._ids.size > MEMORY_BYTES:
            self._forget()
        slots = (
            np.fromiter(
                map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
            )
            % _CACHE_SLOTS
        )
        rows = self._row_at[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)
        )
        can_concat = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _SPACED_WORD
        ).to_numpy(False)
        for indices, encode_fn in (
            (misses[can_concat], self._ask_in_a_row),
            (misses[~can_concat], self._ask),
        ):
            new_words = words.take(indices)
            new_ids = pa.array(
                encode_fn(
                    new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
                ),
                pa.large_binary(),
            )
            self._ids.append(new_ids)
            rows[indices] = self._row_at[slots[indices]] = self._words.append(new_words)
        return self._ids.take(rows)

    def _forget(self) -> None:
        self._words, self._ids, self._row_at = (
            _BinaryList(),
            _BinaryList(),
            np.zeros(_CACHE_SLOTS, np.int32),
        )


class _BinaryList:
    """Append-only list of binary values in one contiguous, growable buffer. Index 0 holds an empty value."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("i", [0, 0])

    @property
    def size(self) -> int:
        """The size of the data and offsets in bytes."""
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def append(self, values: pa.Array) -> np.ndarray:
        """Append values and return their indices."""
        data, offsets = byte_view(values)
        indices = len(self._bounds) - 1 + np.arange(len(values))
        self._bounds.frombytes(
            (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()
        return indices

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return a copy of the values at the given indices."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._bounds) - 1, buffers).take(
            indices
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder for a tokenizer, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split UTF-8 texts before whitespace, and between an ASCII letter and a period or comma."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        (data[:-1] | 0x20) - ord("a") < 26
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
