"""The nine dashboard reports, plus more convenient variants of the same metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.facts import filter_not_null, with_numeric_rating
from reelmill.functions.dates import release_year
from reelmill.functions.durations import lenient_minutes, strict_minutes
from reelmill.functions.numbers import ceil_to_multiple, decimal_number
from reelmill.operators.ranking import top_rows
from reelmill.operators.skew import lookup_join, repeat_rows

DURATION_GROUP_MINUTES = 15


def spoiler_share(reviews: DataFrame) -> DataFrame:
    """Return a single row with the fraction of reviews (0 to 1) flagged as spoilers."""
    return reviews.agg(F.avg("is_spoiler").alias("spoiler_share"))


def rating_by_spoiler(reviews: DataFrame) -> DataFrame:
    """Return the mean rating by spoiler flag."""
    return with_numeric_rating(reviews).groupBy("is_spoiler").agg(_avg_rating())


def user_activity(reviews: DataFrame) -> DataFrame:
    """Return one row per review with its user and that user's review count, or 0 if the user is null.

    A user's output rows are identical, so reviews are aggregated per user and the result is replicated. This avoids
    the skew of a window, which would shuffle all of a very active user's reviews into one task.
    """
    user_counts = reviews.groupBy("user_id").agg(
        F.count("user_id").alias("user_count"), F.count("*").alias("copies")
    )
    return repeat_rows(user_counts, "copies").drop("copies")


def rating_extremes(reviews: DataFrame) -> DataFrame:
    """Return one row per review with its movie's running min and max rating, in both numeric and string order.

    The max is the review's own rating, and the min is the movie's lowest. String order sorts `10` before `2`.
    The window runs over a movie's distinct ratings rather than its individual reviews.
    """
    rating_counts = reviews.groupBy("movie_id", "rating").agg(
        F.count("*").alias("copies")
    )

    def build_min_max_cols(rating: Column, suffix: str) -> list[Column]:
        min_rating = F.when(
            rating.isNotNull(), F.min(rating).over(Window.partitionBy("movie_id"))
        )
        return [min_rating.alias(f"worst_{suffix}"), rating.alias(f"best_{suffix}")]

    rating_text = F.col("rating")
    min_max_cols = [
        *build_min_max_cols(decimal_number(rating_text), "rating"),
        *build_min_max_cols(rating_text, "text"),
    ]
    return repeat_rows(
        rating_counts.select("movie_id", *min_max_cols, "copies"), "copies"
    ).drop("copies")


def reviews_per_movie(reviews: DataFrame) -> DataFrame:
    """Return each movie's mean rating and review count. Null movie IDs are grouped into one row with a count of 0."""
    per_movie = with_numeric_rating(reviews).groupBy("movie_id")
    return per_movie.agg(_avg_rating(), F.count("movie_id").alias("comment_count"))


def most_reviewed_movies(reviews: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top rows of `reviews_per_movie` by review count, ranked in `place`; ties go to the lowest ID."""
    return top_rows(
        reviews_per_movie(reviews), [F.desc("comment_count"), "movie_id"], top_n
    )


def rating_by_year(movies: DataFrame) -> DataFrame:
    """Return the mean listed rating per release year. Unparseable dates are grouped under a null year."""
    return movies.groupBy(release_year(F.col("release_date")).alias("year")).agg(
        _avg_rating()
    )


def rating_by_duration(movies: DataFrame) -> DataFrame:
    """Return the mean listed rating per 15-minute runtime bucket, for durations with both hours and minutes."""
    return _rating_by_duration_bucket(movies, strict_minutes(F.col("duration"))).drop(
        "rated_count"
    )


def rating_by_duration_lenient(movies: DataFrame) -> DataFrame:
    """Like `rating_by_duration`, but also accept `2h` and `45min`, and include each bucket's rating count."""
    return _rating_by_duration_bucket(movies, lenient_minutes(F.col("duration")))


def rating_by_genre(movies: DataFrame) -> DataFrame:
    """Return the mean listed rating per genre. A movie is counted once per element of its genre array."""
    return (
        movies.select(F.explode("genre").alias("genre"), "rating")
        .groupBy("genre")
        .agg(_avg_rating())
    )


def review_vs_listed_rating(
    reviews: DataFrame, movies: DataFrame, per_movie: DataFrame | None = None
) -> DataFrame:
    """Compare the mean review rating with the listed rating for each listing of a reviewed movie.

    Pass a materialized `reviews_per_movie(reviews)` result as `per_movie` to avoid rescanning the reviews.
    """
    if per_movie is None:
        per_movie = reviews_per_movie(reviews)
    review_ratings = per_movie.select(
        "movie_id", F.col("avg_rating").alias("avg_review_rating")
    )
    listings = filter_not_null(movies, "movie_id").select(
        "movie_id", F.col("rating").alias("listed_rating")
    )
    return lookup_join(listings, review_ratings, "movie_id").select(
        "movie_id", "avg_review_rating", "listed_rating"
    )


def _avg_rating() -> Column:
    return F.avg("rating").alias("avg_rating")


def _rating_by_duration_bucket(movies: DataFrame, minutes: Column) -> DataFrame:
    buckets = movies.groupBy(
        ceil_to_multiple(minutes, DURATION_GROUP_MINUTES).alias("duration_group")
    )
    return buckets.agg(F.count("rating").alias("rated_count"), _avg_rating()).dropna()
