"""Read and write token ids as length-delimited, checksummed records, with an offset index for shuffled reads.

A dataset is a folder of shards. All numbers are little-endian.

    NAME.records   one record per document, using TFRecord framing:
                   uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload
                   The payload is int64 doc_id | uint8 bytes per id (2 if all ids fit, else 4) | the ids.
    NAME.index     per record: uint64 frame offset | uint64 frame size
    manifest/      Parquet, one row per shard. It is committed last, and readers ignore shards it does not list.

With shards sorted by name, documents are in ascending id order within and across shards.
"""

import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    prepare_workers,
    text_batches,
    sanitize_text,
)
from reelmill.llm.checksums import masked_crc32c
from reelmill.llm.tokens import ID_TYPE, encoder_for, broadcast_tokenizer
from reelmill.session import setting, shuffle_parallelism
from reelmill.sources import folders

SHARD_BYTES = 64 * 1024 * 1024
MANIFEST_SCHEMA = "shard string, records long, tokens long, bytes long"

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<qB")
_FRAME_HEAD_BYTES = _LENGTH.size + _CHECKSUM.size


class CorruptRecord(ValueError):
    """Raised when a file does not match its checksums, its index or the manifest."""


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and write the records to a new folder. Return the manifest.

    Each text becomes one record regardless of length, and null or empty text encodes to just `end_id`. Rows with a
    null `doc_id` are dropped; rows with duplicate ids are written consecutively. Empty input gives an empty manifest.

    Each task writes one id range. Shards are renamed to their final paths only when complete, and task retries are
    idempotent, so an executor failure never exposes partial output to readers.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    if folders.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    rows = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).dropna(subset="doc_id")
    ordered = rows.repartitionByRange(
        shuffle_parallelism(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    write_partition = partial(
        _write_range,
        folders.qualify_path(spark, folder),
        tokenizer,
        end_id,
        shard_bytes,
    )
    with setting(spark, folders.SHUFFLE_CLEANUP_SETTING, "true"):
        folders.overwrite_writer(
            ordered.mapInArrow(write_partition, MANIFEST_SCHEMA)
        ).parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed dataset's manifest: one row per shard with its `records`, `tokens` and `bytes` counts."""
    if not folders.is_committed(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no finished token records")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate all records, returning `doc_id`, `ids` (32-bit integers) and `start` (global token offset)."""
    prepare_workers(spark)
    token_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards = read_manifest(spark, folder).withColumn("start", token_offset)
    scan = partial(_scan_shards, folders.qualify_path(spark, folder))
    return shards.repartition(shuffle_parallelism(spark)).mapInArrow(
        scan, "doc_id long, ids binary, start long"
    )


def read_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `shard`, `offset` and `size` from the index."""
    prepare_workers(spark)
    shards = read_manifest(spark, folder).repartition(shuffle_parallelism(spark))
    list_offsets = partial(_list_offsets, folders.qualify_path(spark, folder))
    return shards.mapInArrow(list_offsets, "shard string, offset long, size long")


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read each record's `doc_id` and `ids` in a random order determined by `seed`. Only the index is shuffled."""
    index = read_offsets(spark, folder).withColumn(
        "draw", F.xxhash64(F.lit(seed), "shard", "offset")
    )
    ordered = index.repartitionByRange(
        shuffle_parallelism(spark), "draw"
    ).sortWithinPartitions("draw", "shard", "offset")
    return ordered.mapInArrow(
        partial(_fetch_records, folders.qualify_path(spark, folder)),
        "doc_id long, ids binary",
    )


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    return [
        b"".join(parts)
        for parts in zip(lengths, _checksums(lengths), payloads, _checksums(payloads))
    ]


def unframe_records(frames: list[bytes]) -> list[bytes]:
    """Extract the payloads from complete frames, validating their lengths and checksums."""
    payloads = [frame[_FRAME_HEAD_BYTES : -_CHECKSUM.size] for frame in frames]
    if frame_records(payloads) != frames:
        raise CorruptRecord("a record does not match its length or its checksums")
    return payloads


def _checksums(values: list[bytes]) -> list[bytes]:
    return [
        _CHECKSUM.pack(value)
        for value in masked_crc32c(pa.array(values, pa.large_binary())).tolist()
    ]


def _serialize(doc_id: int, ids: bytes) -> bytes:
    token_ids = np.frombuffer(ids, ID_TYPE)
    width = 2 if token_ids.max() < 1 << 16 else 4
    return _PAYLOAD_HEAD.pack(doc_id, width) + token_ids.astype(f"<u{width}").tobytes()


def _deserialize(frames: list[bytes]) -> dict[str, pa.Array]:
    doc_ids, ids = [], []
    for payload in unframe_records(frames):
        doc_id, width = _PAYLOAD_HEAD.unpack_from(payload)
        doc_ids.append(doc_id)
        ids.append(
            np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEAD.size)
            .astype(ID_TYPE)
            .tobytes()
        )
    return {"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(ids, pa.binary())}


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI (local mount, HDFS, S3, GCS or Azure) to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}"
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _write_range(
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(uri)
    file_system.create_dir(folder)
    records = _encode_records(tokenizer, end_id, batches)
    for shard_number, first_record in enumerate(records):
        shard = f"part-{TaskContext.get().partitionId():07d}-{shard_number:05d}"
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        sizes, num_tokens = [], 0
        with file_system.open_output_stream(
            f"{temp_path}.records", buffer_size=BATCH_BYTES
        ) as stream:
            for frame, count in itertools.chain([first_record], records):
                sizes.append(stream.write(frame))
                num_tokens += count
                if stream.tell() >= shard_bytes:
                    break
        with file_system.open_output_stream(f"{temp_path}.index") as stream:
            stream.write(
                np.column_stack([lengths_to_offsets(sizes)[:-1], sizes])
                .astype("<u8")
                .tobytes()
            )
        for extension in ("records", "index"):
            file_system.move(
                f"{temp_path}.{extension}", f"{folder}/{shard}.{extension}"
            )
        yield pa.record_batch(
            {
                "shard": [shard],
                "records": [len(sizes)],
                "tokens": [num_tokens],
                "bytes": [sum(sizes)],
            }
        )


def _encode_records(
    tokenizer: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each document's framed record and token count."""
    encoder = encoder_for(tokenizer.value)
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in text_batches(batch["text"]):
            encoded = encoder.encode(texts, end_id).to_pylist()
            frames = frame_records([_serialize(next(doc_ids), ids) for ids in encoded])
            yield from zip(frames, (len(ids) // ID_TYPE.itemsize for ids in encoded))


def _read_index(
    file_system: FileSystem, folder: str, shard: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Read a shard's frame offsets and sizes, validating that they are contiguous and match the manifest."""
    with file_system.open_input_stream(f"{folder}/{shard['shard']}.index") as stream:
        entries = stream.read()
    offsets, sizes = (
        np.frombuffer(entries, "<i8", len(entries) // 16 * 2).reshape(-1, 2).T
    )
    if len(sizes) != shard["records"] or not np.array_equal(
        lengths_to_offsets(sizes), [*offsets, shard["bytes"]]
    ):
        raise CorruptRecord(
            f"the index of {shard['shard']} does not match the manifest"
        )
    return offsets, sizes


def _split_record_batches(sizes: np.ndarray) -> list[np.ndarray]:
    """Split record indices into consecutive batches small enough to fit in memory."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // BATCH_BYTES)) + 1,
    )


def _scan_shards(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(uri)
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        _, sizes = _read_index(file_system, folder, shard)
        start = shard["start"]
        with file_system.open_input_stream(
            f"{folder}/{shard['shard']}.records", buffer_size=BATCH_BYTES
        ) as stream:
            for indices in _split_record_batches(sizes):
                columns = _deserialize(
                    [stream.read(size) for size in sizes[indices].tolist()]
                )
                starts = start + lengths_to_offsets(
                    pc.binary_length(columns["ids"]).to_numpy() // ID_TYPE.itemsize
                )
                start = starts[-1]
                yield pa.record_batch({**columns, "start": starts[:-1]})


def _list_offsets(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(uri)
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        offsets, sizes = _read_index(file_system, folder, shard)
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard["shard"], len(sizes)),
                "offset": offsets,
                "size": sizes,
            }
        )


def _fetch_records(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(uri)
    for batch in batches:
        shards, offsets, sizes = (
            batch[name].to_pylist() for name in ("shard", "offset", "size")
        )
        for indices in _split_record_batches(np.array(sizes)):
            frames = {}
            for shard, record_indices in itertools.groupby(
                sorted(indices, key=shards.__getitem__), shards.__getitem__
            ):
                with file_system.open_input_file(f"{folder}/{shard}.records") as file:
                    frames.update(
                        {i: file.read_at(sizes[i], offsets[i]) for i in record_indices}
                    )
            yield pa.record_batch(_deserialize([frames[i] for i in indices]))
