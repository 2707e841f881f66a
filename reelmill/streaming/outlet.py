"""Output tables and checkpoints for streaming jobs. All sinks here handle replayed batches idempotently."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from reelmill.operators.upserts import UpsertTable
from reelmill.schemas import with_columns
from reelmill.session import SHUFFLE_PARTITIONS, cached, setting, shuffle_partitions
from reelmill.sources.folders import Scratch, resolve_output_folder
from reelmill.sources.stores import FolderStore, Store
from reelmill.sources.tables import BATCH_ID, empty_table

BATCHES_PER_COMPACTION = 50
POLL_SECONDS = 0.1

Transform = Callable[[DataFrame], DataFrame]

# Reads a table's state before the current batch. The argument is a predicate used to avoid scanning old upserts.
StateLookup = Callable[[Column], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def viewed(self, transform: Transform) -> "LiveTable":
        """Return a view of this table that applies a transform, such as a sort, on every read."""
        return LiveTable(self.query, lambda: transform(self.read()))

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        await_all([self])
        return self.read()


def await_all(tables: Iterable[LiveTable], one_trigger: bool = False) -> None:
    """Wait for all queries to terminate or, with `one_trigger`, stop them once each has completed a batch.

    If any query fails or the wait is interrupted, all queries are stopped.
    """

    def is_done(query: StreamingQuery) -> bool:
        return query.awaitTermination(POLL_SECONDS) or (
            one_trigger and query.lastProgress is not None
        )

    running = queries = [table.query for table in tables]
    try:
        while running:
            running = [query for query in running if not is_done(query)]
    finally:
        for query in queries:
            query.stop()


class Outlet:
    """Manages a shared folder for tables and checkpoints, and the trigger for the jobs that write to it.

    Report snapshots are written to `store` (for example, a database) if one is given. If `keep_history` is false,
    each snapshot replaces the previous one. With a trigger `interval` such as "30 seconds", a job runs until
    stopped; without one, it processes all available messages and terminates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        store: Store | None = None,
        interval: str | None = None,
        keep_history: bool = True,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.store = store or FolderStore(spark, self.folder)
        self.interval = interval
        self.keep_history = keep_history

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this sink's trigger and the named checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # Spark never coalesces state partitions, so each extra partition writes more files on every trigger.
        with setting(
            self.spark, SHUFFLE_PARTITIONS, str(shuffle_partitions(self.spark))
        ):
            return (
                writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
                .trigger(**trigger)
                .start()
            )

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> LiveTable:
        """Append finalized rows to a Parquet table. Its commit log guarantees exactly-once output."""
        writer = rows.writeStream.format("parquet").option("path", self.path(name))
        query = self.start(
            name, writer.partitionBy(*partition_by) if partition_by else writer
        )
        return LiveTable(
            query, lambda: self.spark.read.schema(rows.schema).parquet(self.path(name))
        )

    def snapshots(
        self, name: str, report: DataFrame, finish: Transform | None = None
    ) -> LiveTable:
        """Append an aggregation's full result on every trigger, tagged with its batch ID. Reads return the latest."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if finish is None:
                self.store_snapshot(name, batch_df, batch_id)
                return
            # State is committed only when the batch is fully consumed, which a join with an empty table would skip.
            with cached(batch_df) as cached_df:
                cached_df.write.format("noop").mode("append").save()
                self.store_snapshot(name, finish(cached_df), batch_id)

        schema = (
            finish(empty_table(self.spark, report.schema)).schema
            if finish
            else report.schema
        )
        query = self.start(
            name, report.writeStream.outputMode("complete").foreachBatch(write_batch)
        )
        return LiveTable(query, lambda: self.store.read_last_batch(name, schema))

    def store_snapshot(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Write one trigger's snapshot, then clear the previous one unless `keep_history` is set."""
        self.store.append_batch(
            name, rows, batch_id, retire=None if self.keep_history else batch_id - 1
        )

    def upserts(self, name: str, report: DataFrame, key: Sequence[str]) -> LiveTable:
        """Upsert an aggregation's latest row per key. Each trigger writes only the keys that changed."""
        table = self._keyed_table(name, report.schema, key)
        writer = report.writeStream.outputMode("update").foreachBatch(
            lambda rows, batch: _upsert(table, rows, batch)
        )
        return LiveTable(self.start(name, writer), lambda: table.read().drop(BATCH_ID))

    def merges(
        self,
        name: str,
        rows: DataFrame,
        reduce_batch: Transform,
        merge: Callable[[DataFrame, StateLookup], DataFrame],
        schema: StructType,
        key: Sequence[str],
    ) -> LiveTable:
        """Merge a stream into a table that serves as its own state, writing only changed rows on each trigger.

        Each batch is reduced and materialized, then `merge` computes the changed rows from it and the previous
        state. That state excludes the current batch's own writes, so a replay produces the same rows.
        """
        table = self._keyed_table(name, schema, key)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_prior_batch = F.col(BATCH_ID) < batch_id
            if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
                table.compact(is_prior_batch)
            with Scratch(self.spark) as scratch:
                incoming_df = scratch.store(reduce_batch(batch_df))
                updates_df = merge(
                    incoming_df,
                    lambda predicate: table.read(is_prior_batch & predicate).drop(
                        BATCH_ID
                    ),
                )
                table.upsert(
                    updates_df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
                )

        return LiveTable(
            self.start(name, rows.writeStream.foreachBatch(write_batch)),
            lambda: table.read().drop(BATCH_ID),
        )

    def derived_upserts(
        self,
        name: str,
        aggregates: DataFrame,
        tally_key: Sequence[str],
        derive: Transform,
        key: Sequence[str],
        cumulative: bool = False,
    ) -> LiveTable:
        """Maintain a report that streaming cannot express, such as a ranking, by deriving it from upserted aggregates.

        `tally_key` and `key` must start with the same period column. Each trigger recomputes the report from the
        earliest changed period onward, without reading older aggregates. A `cumulative` report must have the same
        columns as its aggregates, and its last unchanged period summarizes all earlier ones. Deletes are not
        supported, so a row emitted by `derive` must never disappear from later results.
        """
        period_col = key[0]
        agg_table = self._keyed_table(f"{name}_tallies", aggregates.schema, tally_key)
        report_table = self._keyed_table(
            name, derive(empty_table(self.spark, aggregates.schema)).schema, key
        )

        def write_batch(updates_df: DataFrame, batch_id: int) -> None:
            _upsert(agg_table, updates_df, batch_id)
            start_period = (
                agg_table.upserted_rows()
                .filter(F.col(BATCH_ID) == batch_id)
                .agg(F.min(period_col))
                .scalar()
            )
            recent_df = agg_table.read(F.col(period_col) >= start_period)
            if cumulative:
                prev_period = (
                    report_table.upserted_rows(F.col(period_col) < start_period)
                    .agg(F.max(period_col))
                    .scalar()
                )
                recent_df = recent_df.unionByName(
                    report_table.read(F.col(period_col) == prev_period)
                )
            _upsert(
                report_table,
                derive(recent_df).filter(F.col(period_col) >= start_period),
                batch_id,
            )

        query = self.start(
            name, aggregates.writeStream.outputMode("update").foreachBatch(write_batch)
        )
        return LiveTable(query, lambda: report_table.read().drop(BATCH_ID))

    def _keyed_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self.path(name),
            with_columns(schema, batch_id=LongType()),
            key,
            [BATCH_ID],
        )


def _upsert(table: UpsertTable, rows: DataFrame, batch_id: int) -> None:
    table.upsert(rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long")))
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        table.compact()
