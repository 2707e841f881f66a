"""Analyses of user reviews: movies, users, genres and review text."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import (
    campaigns,
    estimates,
    genres,
    movies,
    networks,
    users,
    wording,
)
from reelmill.plans import _inputs as inputs
from reelmill.sources.stores import open_store


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with review count, mean rating and active period."""
    return users.reviews_per_user(inputs.reviews(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention in the years after their first review."""
    return users.reviewer_retention(inputs.reviews(spark, data_dir))


def best_and_worst_review_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's lowest- and highest-rated review."""
    return movies.best_and_worst_review_per_movie(inputs.reviews(spark, data_dir))


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listed movie's reach, rating distribution and spoiler share."""
    return movies.movie_scorecard(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly, rolling twelve-month and cumulative rating."""
    return movies.movie_rating_trend(inputs.reviews(spark, data_dir))


def reviews_since_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track review volume, ratings and spoilers in the weeks after release."""
    return movies.reviews_since_release(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily review volume, such as campaigns or review bombing."""
    return movies.review_bursts(inputs.reviews(spark, data_dir))


def review_burst_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a movie's review volume and rating in the year after a burst with a baseline of comparable movies."""
    return campaigns.review_burst_impact(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def genre_popularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by review count for each year."""
    return genres.genre_popularity_by_year(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten movies by rating, damped so that a few high ratings cannot dominate."""
    return genres.top_movies_per_genre(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def review_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and mean ratings for every dashboard filter on genre, year and spoiler flag."""
    return genres.review_dashboard_cube(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def spoiler_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of spoiler and non-spoiler reviews by genre."""
    return genres.spoiler_rating_effect(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def forecast_genre_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each genre's monthly review count for the next year from the trend of the last three years."""
    return genres.forecast_genre_reviews(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )


def spoiler_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how strongly each word is associated with spoiler reviews."""
    return wording.spoiler_words(inputs.read_reviews_with_raw_flag(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams without keeping a count for every bigram."""
    return wording.approx_frequent_phrases(inputs.reviews(spark, data_dir))


def approx_reviewers_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct user count in bounded memory."""
    return estimates.approx_reviewers_per_movie(inputs.reviews(spark, data_dir))


def approx_genre_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store a distinct-user sketch per genre and year, and estimate yearly and all-time reach from the sketches."""
    sketches = estimates.genre_audience_sketches(
        inputs.reviews(spark, data_dir), inputs.movies(spark, data_dir)
    )
    return estimates.genre_reach(
        open_store(spark, target).replace("genre_audience_sketches", sketches)
    )


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of review length by year, for spoiler and non-spoiler reviews."""
    return estimates.review_length_quantiles(inputs.reviews(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten most similar movies by audience overlap."""
    return networks.similar_movies(inputs.reviews(spark, data_dir))


def movies_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs and triples of movies that at least five users all rate 8 or higher."""
    return networks.movies_liked_together(inputs.reviews(spark, data_dir))


def bias_adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie ratings adjusted for each user's rating bias."""
    return networks.bias_adjusted_movie_ratings(inputs.reviews(spark, data_dir))


def movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's centrality in the bipartite graph of users and the movies they review."""
    return networks.movie_centrality(inputs.reviews(spark, data_dir))
