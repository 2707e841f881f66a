"""Record-level streaming jobs that decode, archive or deduplicate reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.dates import format_utc
from reelmill.functions.rows import fingerprint
from reelmill.ingest.intake import QUARANTINED, with_status
from reelmill.ingest.messages import decode, extract_valid_reviews, parse_messages
from reelmill.schemas import CRITIC_REVIEWS
from reelmill.streaming.outlet import LiveTable, Outlet

# Duplicates of a review are partially deduplicated across up to this many tasks before the final deduplication.
DEDUPLICATION_SALT_BUCKETS = 64


def decoded_reviews(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Append each message as a typed review. Malformed ones have null fields but keep partition, offset and time."""
    return outlet.append("decoded_reviews", decode(messages))


def archive_messages(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Store reviews under `status=accepted` and broken payloads under `status=quarantined`, by UTC hour.

    One commit covers both, so every message is in exactly one of them.
    """
    validated = with_status(
        parse_messages(messages), F.col("broken"), original="payload"
    ).drop("broken")
    with_hour = validated.withColumn(
        "hour", format_utc(F.col("msg_time"), "yyyy-MM-dd-HH")
    )
    return outlet.append("message_archive", with_hour, partition_by=["status", "hour"])


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Summarize the counts, sizes and offset range of `archive_messages` output per hour and topic partition."""
    is_quarantined = F.col("status") == QUARANTINED
    return archive.groupBy(
        F.window("msg_time", "1 hour")["start"].alias("hour_start"), "msg_partition"
    ).agg(
        F.count_if(~is_quarantined).alias("archived_count"),
        F.count_if(is_quarantined).alias("quarantined_count"),
        F.coalesce(F.sum(F.length("review_content")), F.lit(0)).alias("content_chars"),
        F.coalesce(F.sum(F.length("payload")), F.lit(0)).alias("quarantined_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def distinct_reviews(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Append the first occurrence of each review, dropping duplicates regardless of delay or payload formatting."""
    return outlet.append(
        "distinct_reviews",
        decode_and_deduplicate(messages).select(*CRITIC_REVIEWS.names),
    )


def decode_and_deduplicate(messages: DataFrame) -> DataFrame:
    """Return the deduplicated stream of valid reviews, each with a `digest` of its fields.

    State holds digests rather than review text. Deduplicating per salt bucket first avoids skew from hot keys.
    """
    reviews = extract_valid_reviews(messages).select(
        "*",
        fingerprint(CRITIC_REVIEWS.names).alias("digest"),
        F.pmod(
            F.hash("msg_partition", "msg_offset"), F.lit(DEDUPLICATION_SALT_BUCKETS)
        ).alias("lane"),
    )
    return reviews.dropDuplicates(["digest", "lane"]).dropDuplicates(["digest"])
