"""Data quality checks for the source tables, deliveries and message feed."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import quality
from reelmill.ingest.messages import recover_malformed_messages
from reelmill.plans import _inputs as inputs
from reelmill.schemas import LINK
from reelmill.sources.tables import read_table


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that cleaning and reports would silently drop, skip or double-count."""
    sources = _read_tables(
        spark, data_dir, "reviews", "movies", "movie_catalog", "critic_reviews"
    )
    return quality.source_quality_report(*sources.values())


def unmatched_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched join keys: reviews of unknown movies or titles, and movies or titles with no reviews."""
    unmatched_movie_ids = quality.unmatched_keys(
        "movie_id", _read_tables(spark, data_dir, "reviews", "movies")
    )
    unmatched_links = quality.unmatched_keys(
        LINK, _read_tables(spark, data_dir, "critic_reviews", "movie_catalog")
    )
    return unmatched_movie_ids.unionByName(unmatched_links)


def infer_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in all delivered JSON to detect schema drift before it breaks a report."""
    return quality.infer_json_fields(
        _read_tables(spark, data_dir, "review_lines", "movie_lines")
    )


def reconcile_feed_with_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against the landed file, reporting missing and extra critic reviews per title."""
    return quality.reconcile_feed_with_file(
        inputs.critic_reviews(spark, data_dir), inputs.read_messages(spark, data_dir)
    )


def feed_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed lateness and completeness to determine the watermark delay that windows need."""
    return quality.feed_lateness_audit(inputs.read_messages(spark, data_dir))


def recover_broken_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover critic reviews that the stream fails to parse because of a single invalid JSON escape sequence."""
    return recover_malformed_messages(inputs.read_messages(spark, data_dir))


def _read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
