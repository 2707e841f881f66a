"""Streaming jobs that process all available messages and then stop.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes only new messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.ingest.messages import parse_messages
from reelmill.plans import _inputs as inputs
from reelmill.schemas import CRITIC_REVIEWS
from reelmill.sources.feeds import FolderFeed
from reelmill.sources.tables import stream_table
from reelmill.streaming import (
    producer,
    reports,
    scores,
    scoring,
    tracking,
    verdicts,
    windows,
)
from reelmill.streaming.outlet import Outlet


def publish_critic_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each critic review as a JSON message, and read the messages back from the feed."""
    sink = Outlet(spark, output_dir)
    feed = FolderFeed(spark, sink.path("feed"))
    producer.publish_reviews(
        stream_table(spark, data_dir, "critic_reviews"), feed, sink
    ).awaitTermination()
    return parse_messages(feed.read()).select(
        F.col("payload").cast("string"), *CRITIC_REVIEWS.names
    )


def critic_feed_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the delivered CSV files to the feed, then consume it to build the per-title report."""
    sink = Outlet(spark, output_dir)
    feed = FolderFeed(spark, sink.path("delivery_feed"))
    producer.publish_files(
        stream_table(spark, data_dir, "critic_files"), feed, sink
    ).awaitTermination()
    return reports.critic_text_per_title(
        feed.subscribe(), sink, inputs.read_catalog(spark, data_dir)
    ).result()


def decode_critic_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the messages into typed critic reviews, keeping malformed messages as null rows."""
    return tracking.decoded_reviews(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def top_critic_reviews_by_publisher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count of top-critic reviews per publisher."""
    messages = inputs.read_message_stream(spark, data_dir)
    return reports.top_critic_reviews_by_publisher(
        messages, Outlet(spark, output_dir)
    ).result()


def top_critic_reviews_by_critic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count of reviews with a numeric score for each top critic."""
    messages = inputs.read_message_stream(spark, data_dir)
    return reports.top_critic_reviews_by_critic(
        messages, Outlet(spark, output_dir)
    ).result()


def critic_reviews_per_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count of reviews per catalog title."""
    messages = inputs.read_message_stream(spark, data_dir)
    catalog = inputs.read_catalog(spark, data_dir)
    return reports.critic_reviews_per_title(
        messages, Outlet(spark, output_dir), catalog
    ).result()


def fresh_reviews_per_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take the first 10 counts by sliding window and verdict, then publish only the Fresh rows."""
    return reports.fresh_reviews_per_window(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def newest_fresh_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 10 latest sliding windows with their Fresh review counts."""
    return reports.newest_fresh_windows(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a snapshot of the publisher report as of the end of each hour."""
    return windows.publisher_history(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the review count and average score per sliding window and verdict."""
    return windows.sliding_counts(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each sliding window's verdict counts once, when the window closes."""
    return windows.closed_windows(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_approx_active_critics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate distinct counts of critics and titles per 10-minute window."""
    return windows.active_critics(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_fresh_share_by_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the hourly share of Fresh reviews for each reviewed genre."""
    messages = inputs.read_message_stream(spark, data_dir)
    catalog = inputs.read_catalog(spark, data_dir)
    return windows.fresh_share_by_genre(
        messages, Outlet(spark, output_dir), catalog
    ).result()


def stream_trending_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five most reviewed titles per 10-minute window."""
    messages = inputs.read_message_stream(spark, data_dir)
    catalog = inputs.read_catalog(spark, data_dir)
    return windows.trending_titles(
        messages, Outlet(spark, output_dir), catalog
    ).result()


def stream_publisher_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each publisher's messages, starting a new session after more than five minutes of inactivity."""
    return windows.publisher_sessions(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_archive_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the messages by hour, quarantine malformed ones, and return a summary of both."""
    archive = tracking.archive_messages(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    )
    return tracking.summarize_archive(archive.result())


def stream_distinct_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reviews that were sent more than once."""
    return tracking.distinct_reviews(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_latest_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest verdict per critic and title."""
    return verdicts.latest_verdicts(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_verdict_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a critic reverses their verdict on a title within 30 minutes."""
    return verdicts.verdict_changes(
        inputs.read_message_stream(spark, data_dir), Outlet(spark, output_dir)
    ).result()


def stream_verdict_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a Fresh/Rotten text classifier on the landed reviews, then score each review in the stream."""
    messages = inputs.read_message_stream(spark, data_dir)
    landed_reviews = inputs.critic_reviews(spark, data_dir)
    return scoring.verdict_scores(
        messages, Outlet(spark, output_dir), landed_reviews
    ).result()


def live_title_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current critic score per title, combining the landed reviews with the feed."""
    messages = inputs.read_message_stream(spark, data_dir)
    landed_reviews = inputs.critic_reviews(spark, data_dir)
    return scores.title_scores(
        messages,
        Outlet(spark, output_dir),
        landed_reviews,
        inputs.read_catalog(spark, data_dir),
    ).result()
