"""Tests for token records: lossless round trips, the on-disk format and corruption detection."""

import random
import shutil
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from reelmill.llm.checksums import crc32c
from reelmill.llm.queries import RECORD_TOKENIZER, token_record_digests
from reelmill.llm.records import read_shuffled, read_token_records, write_token_records
from reelmill.llm.tokens import tokenizer_file
from reelmill.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

RNG = random.Random(1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(RNG, RNG.randint(1, 300)) for _ in range(40)),
    random_text(RNG, 30_000),
]
ROWS = [
    *zip(RNG.sample(range(-50, 10**12, 997), len(TEXTS)), TEXTS),
    (5, "twice"),
    (5, "twice"),
    (5, "other"),
]


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def expected_records(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(RECORD_TOKENIZER))
    records = []
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        records.append((doc_id, np.array(ids, "<u4").tobytes(), start))
        start += len(ids)
    return records


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space"
    docs_df = with_conflicting_columns(
        create_local_table(spark, [*ROWS, (None, "no id")], "doc_id long, text string"),
        "ids",
        "start",
    )
    write_token_records(
        docs_df,
        str(path),
        tokenizer_file(RECORD_TOKENIZER),
        end_id=1,
        shard_bytes=2_000,
    )
    return path


def test_crc32c_matches_reference_implementation():
    values = [b"123456789", *(RNG.randbytes(size) for size in [*range(140), 5_000])]
    assert crc32c(pa.array(values)).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, values[1:]),
    ]


def test_documents_round_trip_in_order(spark, folder):
    assert_same_rows(read_token_records(spark, str(folder)), expected_records(ROWS))


def test_shards_can_be_parsed_from_record_framing_alone(folder):
    def masked_crc32c(data: bytes) -> int:
        checksum = bitwise_crc32c(data)
        return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32

    doc_ids = []
    for path in sorted(folder.glob("*.records")):
        data, offset, index = path.read_bytes(), 0, []
        while offset < len(data):
            length, length_checksum = struct.unpack_from("<QI", data, offset)
            payload, payload_checksum = struct.unpack_from(
                f"<{length}sI", data, offset + 12
            )
            assert (length_checksum, payload_checksum) == (
                masked_crc32c(data[offset : offset + 8]),
                masked_crc32c(payload),
            )
            assert offset < 2_000
            doc_ids += struct.unpack_from("<q", payload)
            index += [offset, length + 16]
            offset += length + 16
        assert np.fromfile(path.with_suffix(".index"), "<u8").tolist() == index
    assert doc_ids == sorted(doc_id for doc_id, _ in ROWS)


def test_shuffled_read_is_a_deterministic_permutation_per_seed(spark, folder):
    baseline, same_seed, different_seed = (
        list(map(tuple, read_shuffled(spark, str(folder), seed).collect()))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert_same_rows(baseline, [record[:2] for record in expected_records(ROWS)])


@pytest.mark.parametrize(
    ("kind", "place"), [("records", 3), ("records", 21), ("index", 8)]
)
def test_detects_single_bit_corruption(spark, folder, tmp_path, kind, place):
    corrupt_dir = shutil.copytree(folder, tmp_path / "copy")
    path = min(corrupt_dir.glob(f"*.{kind}"))
    # Flip one bit to simulate corruption.
    data = bytearray(path.read_bytes())
    data[place] ^= 1
    path.write_bytes(data)
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, str(corrupt_dir)).collect()


def test_rejects_overwrites_and_reads_of_incomplete_output(spark, folder, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_records(
            make_documents(spark, []),
            str(folder),
            tokenizer_file(RECORD_TOKENIZER),
            end_id=1,
        )
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_token_id_exceeding_uint16(spark, tmp_path, texts):
    write_token_records(
        make_documents(spark, texts),
        str(tmp_path),
        tokenizer_file(RECORD_TOKENIZER),
        end_id=70_000,
    )
    assert_same_rows(
        read_token_records(spark, str(tmp_path)),
        [(0, struct.pack("<I", 70_000), 0)] * len(texts),
    )


def test_digests_match_reference_on_sample_documents(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    ]
    digests = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, ids, start in expected_records(rows)
    ]
    assert_same_rows(token_record_digests(spark, small_data), digests)
