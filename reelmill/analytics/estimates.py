"""Distinct reviewer estimates and review length statistics from mergeable sketches and histograms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    filter_dated_reviews,
    filter_not_null,
    movie_genres,
    total,
)
from reelmill.functions.dates import written_date
from reelmill.functions.sketches import distinct_estimate, distinct_sketch

LENGTH_PERCENTILES = (50, 90, 99)


def approx_reviewers_per_movie(reviews: DataFrame) -> DataFrame:
    """Return each movie's exact review count and approximate distinct user count."""
    per_movie = filter_not_null(reviews, "movie_id").groupBy("movie_id")
    estimate = distinct_estimate(F.col("user_id"))
    return per_movie.agg(
        F.count("*").alias("review_count"), estimate.alias("reviewer_estimate")
    )


def genre_audience_sketches(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the review count and `audience`, a mergeable HLL sketch of user IDs, per genre and review year."""
    per_movie = (
        filter_dated_reviews(filter_not_null(reviews, "user_id"))
        .groupBy("movie_id", F.year("review_day").alias("review_year"))
        .agg(
            F.count("*").alias("review_count"),
            distinct_sketch(F.col("user_id")).alias("audience"),
        )
    )
    per_genre = per_movie.join(movie_genres(movies), "movie_id").groupBy(
        "genre", "review_year"
    )
    return per_genre.agg(
        total("review_count"), F.hll_union_agg("audience").alias("audience")
    )


def genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and year from `genre_audience_sketches`. A null year means all years."""
    grouped = sketches.groupingSets(
        [["genre", "review_year"], ["genre"]], "genre", "review_year"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("audience"))
    return grouped.agg(total("review_count"), estimate.alias("reviewer_estimate"))


def review_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute the median and upper percentiles of review length by year and spoiler flag.

    Lengths are small integers, so a histogram gives exact quantiles and can be aggregated in parallel.
    Quantile sketches would have to be merged in a single task per group.
    """
    group_cols = ("review_year", "is_spoiler")
    review_lengths = filter_not_null(reviews, "review_text").withColumns(
        {
            "review_year": F.year(written_date(F.col("review_date"))),
            "length": F.length("review_text"),
        }
    )
    length_window = Window.partitionBy(*group_cols).orderBy("length")
    histogram = review_lengths.groupBy(*group_cols, "length").count()
    cumulative_dist = histogram.withColumn(
        "percent",
        100
        * F.sum("count").over(length_window)
        / F.sum("count").over(Window.partitionBy(*group_cols)),
    )
    quantiles = [
        F.min(F.when(F.col("percent") >= p, F.col("length"))).alias(f"p{p}")
        for p in LENGTH_PERCENTILES
    ]
    return cumulative_dist.groupBy(*group_cols).agg(
        F.sum("count").alias("review_count"), *quantiles
    )
