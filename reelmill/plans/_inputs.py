"""Readers that load and prepare the input tables for jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.ingest.cleaning import clean_movies, clean_reviews, drop_sparse_rows
from reelmill.sources.tables import read_table, stream_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the user reviews."""
    return clean_reviews(read_table(spark, data_dir, "reviews"))


def read_reviews_with_raw_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as `reviews`, keeping the raw spoiler flag: true, false or null."""
    return drop_sparse_rows(read_table(spark, data_dir, "reviews"))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the movies."""
    return clean_movies(read_table(spark, data_dir, "movies"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the critics' catalog of titles."""
    return read_table(spark, data_dir, "movie_catalog")


def critic_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested critic reviews."""
    return read_table(spark, data_dir, "critic_reviews")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all critic messages received so far as a batch DataFrame."""
    return read_table(spark, data_dir, "critic_messages")


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the critic messages as a streaming DataFrame."""
    return stream_table(spark, data_dir, "critic_messages")
