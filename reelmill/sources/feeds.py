"""The critic review feed, backed by a Kafka topic or a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmill.schemas import MESSAGES
from reelmill.sources.tables import stream_path

KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka-backed feed; requires Spark's Kafka connector. Writes are at-least-once: retried tasks resend their rows.

    `options` are passed to the connector, for example `startingOffsets`, `maxOffsetsPerTrigger` or `minPartitions`.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self) -> DataFrame:
        """Stream messages from the earliest offset, splitting the few topic partitions so decoding uses all cores."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.topic, startingOffsets="earliest"
        )
        reader = reader.option(
            "minPartitions", self.spark.sparkContext.defaultParallelism
        )
        return messages_from_kafka(reader.options(**self._connection).load())

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends each `payload` as one message without a key."""
        records = payloads.select(F.col("payload").alias("value"))
        return (
            records.writeStream.format("kafka")
            .option("topic", self.topic)
            .options(**self._connection)
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderFeed:
    """A file-backed feed with exactly-once writes. `options` configure the file source (e.g. `maxFilesPerTrigger`)."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""
        reader = self.spark.readStream.schema(MESSAGES).options(**self.options)
        return _with_partition_offsets(
            reader.parquet(stream_path(self.spark, self.path))
        )

    def read(self) -> DataFrame:
        """Return all messages published so far as a batch DataFrame."""
        return _with_partition_offsets(
            self.spark.read.schema(MESSAGES).parquet(self.path)
        )

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return a stream writer that stores each `payload` as one message with the current timestamp."""
        messages = payloads.select(
            F.current_timestamp().alias("msg_time"), F.col("payload").cast("binary")
        )
        return messages.writeStream.format("parquet").option("path", self.path)


Feed = KafkaFeed | FolderFeed


def open_feed(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Feed:
    """Open the feed at a `kafka://host:port[,host:port]/topic` URI or a directory path."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderFeed(spark, uri, options or {})
    servers, _, topic = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {uri!r}")
    return KafkaFeed(spark, servers, topic, options or {})


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema that all streaming jobs expect."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").alias("payload"),
    )


def _with_partition_offsets(messages: DataFrame) -> DataFrame:
    """Fill null partitions with a hash of the file name, and null offsets with the row index within the file."""
    return messages.select(
        F.coalesce("msg_partition", F.xxhash64("_metadata.file_name")).alias(
            "msg_partition"
        ),
        F.coalesce("msg_offset", "_metadata.row_index").alias("msg_offset"),
        "msg_time",
        "payload",
    )
