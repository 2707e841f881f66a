"""Impact of review bursts, measured against a control group of same-genre movies with no bursts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import merge_rating_aggs, movie_genres
from reelmill.analytics.movies import detect_bursts, daily_rating_totals
from reelmill.functions.numbers import ratio_of_sums
from reelmill.sources.folders import materialize


def review_burst_impact(
    reviews: DataFrame, movies: DataFrame, window_days: int = 365
) -> DataFrame:
    """Return the movie's review count and mean rating before and after each burst, along with expected values.

    Expected values apply the change seen in the control group: all reviews of movies that share a genre with the
    movie and have no bursts. Movies are pre-aggregated by genre set, so the cost scales with the number of genre
    combinations rather than the number of movies.
    """
    daily_totals = materialize(daily_rating_totals(reviews))
    genre_sets = (
        movie_genres(movies)
        .groupBy("movie_id")
        .agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    )
    bursts = materialize(
        detect_bursts(daily_totals)
        .select("movie_id", "review_day")
        .join(genre_sets, "movie_id", "left")
    )

    non_burst_totals = daily_totals.join(bursts, "movie_id", "left_anti").join(
        genre_sets.toDF("movie_id", "other_genres"), "movie_id"
    )
    non_burst_totals = materialize(
        non_burst_totals.groupBy("other_genres", "review_day").agg(*merge_rating_aggs())
    )
    genre_set_pairs = (
        _explode_genres(bursts, "genres")
        .join(_explode_genres(non_burst_totals, "other_genres"), "genre")
        .drop("genre")
        .distinct()
    )
    control_totals = (
        genre_set_pairs.join(non_burst_totals, "other_genres")
        .groupBy("genres", "review_day")
        .agg(*merge_rating_aggs())
    )
    control_trends = _before_after_stats(
        bursts, control_totals, "genres", window_days
    ).select(
        "genres",
        "review_day",
        F.try_divide("after_count", "before_count").alias("growth"),
        (F.col("after_rating") - F.col("before_rating")).alias("drift"),
    )

    burst_stats = bursts.join(
        _before_after_stats(bursts, daily_totals, "movie_id", window_days),
        ["movie_id", "review_day"],
    )
    return burst_stats.join(control_trends, ["genres", "review_day"], "left").select(
        "movie_id",
        "review_day",
        "before_count",
        "after_count",
        (F.col("before_count") * F.col("growth")).alias("expected_count"),
        "before_rating",
        "after_rating",
        (F.col("before_rating") + F.col("drift")).alias("expected_rating"),
    )


def _explode_genres(df: DataFrame, genres_col: str) -> DataFrame:
    return df.select(genres_col).distinct().withColumn("genre", F.explode(genres_col))


def _before_after_stats(
    bursts: DataFrame, daily_totals: DataFrame, key: str, window_days: int
) -> DataFrame:
    """Compute the review count and mean rating in the windows before and after each burst day, per key."""
    period = F.floor(F.unix_date("review_day") / window_days)
    candidate_periods = F.explode(F.sequence(period - 1, period + 1))
    burst_periods = (
        bursts.select(key, "review_day")
        .distinct()
        .withColumn("period", candidate_periods)
    )
    joined = burst_periods.join(
        daily_totals.withColumn("period", period).withColumnRenamed(
            "review_day", "day"
        ),
        [key, "period"],
    )
    agg_exprs = []
    for prefix, direction in (("before", -1), ("after", 1)):
        in_window = (F.datediff("day", "review_day") * direction).between(
            1, window_days
        )
        agg_exprs.append(
            F.sum(F.when(in_window, F.col("review_count")).otherwise(0)).alias(
                f"{prefix}_count"
            )
        )
        rating_sum, rating_count = (
            F.when(in_window, F.col(name)) for name in ("rating_sum", "rating_count")
        )
        agg_exprs.append(
            ratio_of_sums(rating_sum, rating_count).alias(f"{prefix}_rating")
        )
    return joined.groupBy(key, "review_day").agg(*agg_exprs)
