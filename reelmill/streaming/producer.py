"""Producers that publish critic reviews to the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.ingest.intake import parse_critic_files
from reelmill.ingest.messages import encode
from reelmill.schemas import CRITIC_REVIEWS
from reelmill.sources.feeds import Feed
from reelmill.streaming.outlet import Outlet


def publish_reviews(
    critic_reviews: DataFrame, feed: Feed, sink: Outlet
) -> StreamingQuery:
    """Publish each review in a stream as a message without a key.

    The sink's checkpoint tracks processed source files, so a restart publishes only new files.
    """
    return sink.start("published_reviews", feed.writer(encode(critic_reviews)))


def publish_files(critic_files: DataFrame, feed: Feed, sink: Outlet) -> StreamingQuery:
    """Publish records from a stream of incoming CSV files, dropping records with missing fields."""
    valid_df = parse_critic_files(critic_files).filter(
        F.col("field_count") >= len(CRITIC_REVIEWS)
    )
    return sink.start("published_files", feed.writer(encode(valid_df)))
