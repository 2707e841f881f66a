"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    map_texts,
    concat_ranges,
)
from reelmill.llm.packing_plan import find_best_plan
from reelmill.llm.tokens import ID_TYPE, encoder_for, broadcast_tokenizer
from reelmill.operators.skew import SALTS_PER_PARTITION, ensure_min_parallelism
from reelmill.session import shuffle_parallelism
from reelmill.sources.folders import materialize
from reelmill.sources.tables import create_local_table

CAPACITY = 2048

# Candidate thresholds between small and large pieces, as fractions of the capacity.
SMALL_SHARES = (1 / 4, 1 / 3, 2 / 5)

_PLAN_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, per_sequence long, offset long"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian 32-bit integers). Only a document's first piece can be shorter than the capacity. A null or
    empty text produces one piece containing only `end_id`. Duplicate rows and rows with a null `doc_id` are kept.
    """
    spark = documents.sparkSession
    split_fn = partial(
        _split_batch, broadcast_tokenizer(spark, tokenizer_path), end_id, capacity
    )
    pieces = map_texts(
        spark, "text", split_fn, "pieces array<struct<start: long, ids: binary>>"
    )["pieces"]
    input_df = ensure_min_parallelism(documents.select("doc_id", "text"))
    exploded_df = input_df.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "content")
    )
    length = (F.length("content.ids") / ID_TYPE.itemsize).cast("long")
    return exploded_df.select(
        "doc_id", "piece", "content.start", length.alias("length"), "content.ids"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    num_groups: int = 256,
    small_shares: Sequence[float] = SMALL_SHARES,
) -> DataFrame:
    """Bin-pack pieces contiguously into sequences, assigning each a `sequence_id` and an `offset`.

    The input needs `doc_id`, `piece` and a `length` between 1 and `capacity`; other columns are preserved. Only the
    length histogram is collected to the driver, and the broadcast plan (see `plan_packing`) is similarly small, so
    the whole corpus is packed globally. Pieces of equal length are assigned in a deterministic order. Duplicate rows
    each get their own slot, and empty input produces no rows.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        materialized_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    plan_df = create_local_table(
        pieces.sparkSession,
        find_best_plan(histogram, capacity, num_groups, small_shares),
        _PLAN_SCHEMA,
    )
    slot = F.col("rank") - F.col("first_rank")
    joined_df = _rank_by_length(materialized_df, histogram).join(
        F.broadcast(plan_df), "length"
    )
    return joined_df.filter((slot >= 0) & (slot < F.col("pieces"))).select(
        "row.*",
        (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias(
            "sequence_id"
        ),
        (F.col("offset") + slot % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with concatenated `ids` and their `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _rank_by_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign each piece a zero-based rank within its length, salting frequent lengths to avoid skew.

    There is at most one salt bucket per length plus a few per shuffle partition, so their offsets can be broadcast.
    """
    bucket_size = (
        sum(histogram.values())
        // (shuffle_parallelism(pieces.sparkSession) * SALTS_PER_PARTITION)
        + 1
    )
    num_salts = {
        length: count // bucket_size + 1
        for length, count in histogram.items()
        if count >= bucket_size
    }
    salt_map = F.map_from_arrays(
        *(
            F.lit(list(part)).cast("array<long>")
            for part in (num_salts, num_salts.values())
        )
    )
    salt = F.zeroifnull(
        F.pmod(F.xxhash64("doc_id", "piece"), salt_map[F.col("length")])
    )
    salted_df = pieces.select(F.struct("*").alias("row"), "length", salt.alias("slice"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    counts_df = salted_df.groupBy("length", "slice").count()
    offsets_df = counts_df.select(
        "length", "slice", (running_total - F.col("count")).alias("base")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece")
    )
    joined_df = salted_df.join(F.broadcast(offsets_df), ["length", "slice"])
    return joined_df.select(
        "row", "length", (F.col("base") + local_rank - 1).alias("rank")
    )


def _split_batch(
    tokenizer: Broadcast, end_id: int, capacity: int, texts: pa.Array
) -> list[pa.Array]:
    data, bounds = byte_view(encoder_for(tokenizer.value).encode(texts, end_id))
    lengths = np.diff(bounds) // ID_TYPE.itemsize
    piece_counts = -(-lengths // capacity)
    starts = np.maximum(
        np.repeat(lengths, piece_counts)
        + concat_ranges(-piece_counts, piece_counts) * capacity,
        0,
    )
    byte_offsets = np.append(
        np.repeat(bounds[:-1], piece_counts) + starts * ID_TYPE.itemsize, len(data)
    )
    pieces = pa.StructArray.from_arrays(
        [starts, binary_array(data, byte_offsets).cast(pa.binary())], ["start", "ids"]
    )
    return [pa.ListArray.from_arrays(lengths_to_offsets(piece_counts), pieces)]
