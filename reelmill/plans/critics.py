"""Analyses of the ingested critic reviews, and comparisons with user reviews."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import critics, genres, linking, networks
from reelmill.plans import _inputs as inputs


def normalize_critic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize critics' fractional scores and letter grades to a scale from 0 to 1."""
    return critics.normalize_critic_scores(inputs.critic_reviews(spark, data_dir))


def audience_vs_critics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's critic and top-critic approval with its audience approval."""
    return critics.audience_vs_critics(
        inputs.critic_reviews(spark, data_dir), inputs.read_catalog(spark, data_dir)
    )


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's reviews, critics, top critics, titles and Fresh share."""
    return critics.publisher_scorecard(inputs.critic_reviews(spark, data_dir))


def critic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each critic agrees with the majority of a title's other critics."""
    return critics.critic_agreement(inputs.critic_reviews(spark, data_dir))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the critical reception of each director's titles and identify the best received."""
    return critics.director_track_record(
        inputs.critic_reviews(spark, data_dir), inputs.read_catalog(spark, data_dir)
    )


def weighted_critic_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approval score per title, giving more weight to consistent critics."""
    return networks.weighted_critic_consensus(inputs.critic_reviews(spark, data_dir))


def critic_publisher_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of publishers linked by shared critics."""
    return networks.critic_publisher_networks(inputs.critic_reviews(spark, data_dir))


def match_movies_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match movies from the user dataset to the critics' catalog by release date, running time and genres."""
    return linking.match_movies_to_catalog(
        inputs.movies(spark, data_dir), inputs.read_catalog(spark, data_dir)
    )


def user_vs_critic_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user and critic ratings by genre."""
    return genres.user_vs_critic_by_genre(
        inputs.reviews(spark, data_dir),
        inputs.movies(spark, data_dir),
        inputs.critic_reviews(spark, data_dir),
        inputs.read_catalog(spark, data_dir),
    )


def user_vs_critic_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and critic ratings, and the gap between them, for each movie matched across both sources."""
    return linking.user_vs_critic_by_movie(
        inputs.reviews(spark, data_dir),
        inputs.movies(spark, data_dir),
        inputs.critic_reviews(spark, data_dir),
        inputs.read_catalog(spark, data_dir),
    )
