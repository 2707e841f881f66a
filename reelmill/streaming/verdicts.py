"""Streaming jobs that track verdicts per critic and title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelmill.functions.critics import FRESH, ROTTEN, has_verdict, is_fresh, is_rotten
from reelmill.ingest.messages import decode
from reelmill.operators.skew import (
    SALTS_PER_PARTITION,
    explode_salts,
    lookup_join,
    repeat_rows,
)
from reelmill.schemas import LINK, with_columns
from reelmill.session import cached, shuffle_parallelism
from reelmill.sources.tables import (
    BATCH_ID,
    empty_table,
    read_partitions,
    overwrite_batch,
)
from reelmill.streaming.outlet import LiveTable, Outlet

_KEY_COLUMNS = (LINK, "critic_name")

# Target number of verdict pairs per salt bucket for a single critic and title.
PAIRS_PER_SLICE = 100_000


def latest_verdicts(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Upsert the latest verdict per critic and title. A late message never overwrites a newer one."""
    latest = F.max(F.struct("msg_time", "msg_partition", "msg_offset", "review_type"))
    current_verdicts = (
        _decode_keyed_verdicts(messages)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            latest["review_type"].alias("review_type"),
            latest["msg_time"].alias("msg_time"),
            F.count("*").alias("message_count"),
        )
    )
    return outlet.upserts("latest_verdicts", current_verdicts, _KEY_COLUMNS)


def verdict_changes(
    messages: DataFrame, outlet: Outlet, within_minutes: int = 30
) -> LiveTable:
    """Append an alert for each pair of opposite verdicts by a critic on a title at most `within_minutes` apart.

    The verdict log is partitioned into time slots of that length, and each micro-batch is compared against its own
    and the adjacent slots. Reversals are rare, so this is several times cheaper than keeping every message in the
    state of a stream-stream join, and it never drops late data.
    """
    name = "verdict_changes"
    log_path = outlet.path("verdict_log")
    max_gap_micros = within_minutes * 60_000_000
    slot = F.floor(F.unix_micros("msg_time") / max_gap_micros).alias("slot")
    verdicts = _decode_keyed_verdicts(messages).select(
        *_KEY_COLUMNS, "review_type", "msg_time", slot
    )
    log_schema = with_columns(verdicts.schema, batch_id=LongType())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            overwrite_batch(cached_batch, log_path, "slot", batch_id)
            slots = {
                row.slot + delta
                for row in cached_batch.select("slot").distinct().collect()
                for delta in (-1, 0, 1)
            }
        candidates = read_partitions(outlet.spark, log_path, log_schema, "slot", slots)
        with cached(_find_conflicting_verdicts(candidates, batch_id)) as conflicts:
            outlet.store.append_batch(
                name, _find_reversals(conflicts, max_gap_micros), batch_id
            )

    schema = _find_reversals(
        _find_conflicting_verdicts(empty_table(outlet.spark, log_schema), 0),
        max_gap_micros,
    ).schema
    query = outlet.start(name, verdicts.writeStream.foreachBatch(process_batch))
    return LiveTable(query, lambda: outlet.store.read_all_batches(name, schema))


def _decode_keyed_verdicts(messages: DataFrame) -> DataFrame:
    return decode(messages).filter(
        (F.col(LINK) != "") & (F.col("critic_name") != "") & has_verdict()
    )


def _find_conflicting_verdicts(verdict_log: DataFrame, batch_id: int) -> DataFrame:
    """Return the verdicts of (title, critic) keys that have both verdict types and at least one row in this batch.

    Duplicates are aggregated into one row: `copies` is their count, `old` is the count from earlier batches, and
    `slices` is the number of salt buckets for the key.
    """
    pair_count = F.count_if(is_fresh()).cast("double") * F.count_if(is_rotten())
    max_salts = shuffle_parallelism(verdict_log.sparkSession) * SALTS_PER_PARTITION
    num_salts = F.least(F.ceil(pair_count / PAIRS_PER_SLICE), F.lit(max_salts))
    keys = (
        verdict_log.groupBy(*_KEY_COLUMNS)
        .agg(F.when(F.max(BATCH_ID) == batch_id, num_salts).alias("slices"))
        .filter("slices > 0")
    )
    grouped = lookup_join(verdict_log, keys, _KEY_COLUMNS).groupBy(
        *_KEY_COLUMNS, "slices", "slot", "review_type", "msg_time"
    )
    return grouped.agg(
        F.count("*").alias("copies"),
        F.count_if(F.col(BATCH_ID) < batch_id).alias("old"),
    )


def _find_reversals(conflicts: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return opposite verdict pairs within the maximum gap that this batch completes, so each is emitted exactly once."""
    return repeat_rows(_count_reversals(conflicts, max_gap_micros), "copies").drop(
        "copies"
    )


def _count_reversals(conflicts: DataFrame, max_gap_micros: int) -> DataFrame:
    def prepare_join_side(
        verdict: str, alias: str, slot: Column, salt: Column
    ) -> DataFrame:
        salted = (
            conflicts.filter(F.col("review_type") == verdict)
            .withColumn("slot", slot)
            .withColumn("slice", salt)
        )
        value_struct = F.struct("msg_time", "copies", "old").alias(alias)
        return salted.select(*join_keys, value_struct).repartition(
            shuffle_parallelism(conflicts.sparkSession), *join_keys
        )

    join_keys = [*_KEY_COLUMNS, "slot", "slice"]
    slot = F.col("slot")
    fresh = prepare_join_side(
        FRESH, "fresh", slot, F.pmod(F.xxhash64("msg_time"), "slices")
    )
    rotten = prepare_join_side(
        ROTTEN,
        "rotten",
        F.explode(F.sequence(slot - 1, slot + 1)),
        explode_salts("slices"),
    )
    gap_micros = F.unix_micros("fresh.msg_time") - F.unix_micros("rotten.msg_time")
    pairs = fresh.join(rotten.hint("shuffle_merge"), join_keys).filter(
        F.abs(gap_micros).between(1, max_gap_micros)
    )
    return pairs.select(
        *_KEY_COLUMNS,
        F.least("fresh.msg_time", "rotten.msg_time").alias("first_time"),
        F.greatest("fresh.msg_time", "rotten.msg_time").alias("second_time"),
        F.when(gap_micros > 0, FRESH).otherwise(ROTTEN).alias("new_type"),
        (
            F.col("fresh.copies") * F.col("rotten.copies")
            - F.col("fresh.old") * F.col("rotten.old")
        ).alias("copies"),
    )
