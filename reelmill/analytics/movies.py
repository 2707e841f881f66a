"""Per-movie user review metrics, overall and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    filter_dated_reviews,
    filter_not_null,
    mean_rating,
    mean_rating_over,
    filter_rated_reviews,
    partial_rating_aggs,
    total,
    with_numeric_rating,
)
from reelmill.functions.dates import iso_date, month_index
from reelmill.functions.numbers import ratio_of_sums


def best_and_worst_review_per_movie(reviews: DataFrame) -> DataFrame:
    """Return each movie's lowest- and highest-rated review. Break ties by user, then summary, ascending, nulls last."""

    def first_review_by(sort_key: Column) -> Column:
        user = F.col("user_id")
        summary = F.col("review_summary")
        return F.min(
            F.struct(
                sort_key.alias("rank"),
                user.isNull(),
                user,
                summary.isNull(),
                summary,
                "rating",
            )
        )

    def flatten_review(struct_col: str) -> list[Column]:
        aliases = {
            "rating": "rating",
            "user_id": "user_id",
            "review_summary": "summary",
        }
        return [
            F.col(struct_col)[field].alias(f"{struct_col}_{name}")
            for field, name in aliases.items()
        ]

    per_movie = filter_rated_reviews(filter_not_null(reviews, "movie_id")).groupBy(
        "movie_id"
    )
    extremes = per_movie.agg(
        first_review_by(F.col("rating")).alias("worst"),
        first_review_by(-F.col("rating")).alias("best"),
    )
    return extremes.select(
        "movie_id", *flatten_review("worst"), *flatten_review("best")
    )


def movie_scorecard(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Return review and reviewer counts, rating statistics and spoiler share per listed movie, even if unreviewed.

    Grouping sets aggregate by movie, (movie, user) and (movie, rating) in a single pass. The second set counts
    distinct reviewers. The third is a histogram that gives the exact median without buffering every rating.
    """
    facts = with_numeric_rating(filter_not_null(reviews, "movie_id"))
    grouping_sets = [["movie_id"], ["movie_id", "user_id"], ["movie_id", "rating"]]
    group_stats = facts.groupingSets(
        grouping_sets, "movie_id", "user_id", "rating"
    ).agg(
        ((F.grouping("user_id") == 1) & (F.grouping("rating") == 1)).alias(
            "is_whole_movie"
        ),
        F.count("*").alias("review_count"),
        F.sum("is_spoiler").alias("spoiler_count"),
        F.stddev_samp("rating").alias("rating_stddev"),
    )

    def get_movie_level_value(value: Column) -> Column:
        return F.max(F.when(F.col("is_whole_movie"), value))

    count = F.col("review_count")
    rating = F.col("rating")
    movie_stats = group_stats.groupBy("movie_id").agg(
        get_movie_level_value(count).alias("review_count"),
        F.count("user_id").alias("reviewer_count"),
        ratio_of_sums(rating * count, F.when(rating.isNotNull(), count)).alias(
            "avg_rating"
        ),
        F.percentile(rating, 0.5, count).alias("median_rating"),
        get_movie_level_value(F.col("rating_stddev")).alias("rating_stddev"),
        get_movie_level_value(F.col("spoiler_count") / count).alias("spoiler_share"),
    )
    listed_ratings = (
        filter_not_null(movies, "movie_id")
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("listed_rating"))
    )
    return listed_ratings.join(movie_stats, "movie_id", "left").fillna(
        0, ["review_count", "reviewer_count"]
    )


def movie_rating_trend(reviews: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Return each movie's monthly, rolling and cumulative mean rating. The rolling window uses calendar months."""
    facts = with_numeric_rating(
        filter_dated_reviews(filter_not_null(reviews, "movie_id"))
    )
    monthly_totals = facts.groupBy(
        "movie_id", F.trunc("review_day", "month").alias("review_month")
    ).agg(*partial_rating_aggs())
    month_window = Window.partitionBy("movie_id").orderBy("month_index")
    return monthly_totals.withColumn(
        "month_index", month_index(F.col("review_month"))
    ).select(
        "movie_id",
        "review_month",
        "review_count",
        F.try_divide("rating_sum", "rating_count").alias("month_rating"),
        mean_rating_over(month_window.rangeBetween(1 - trailing_months, 0)).alias(
            "trailing_rating"
        ),
        mean_rating_over(month_window.rangeBetween(Window.unboundedPreceding, 0)).alias(
            "to_date_rating"
        ),
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days when a movie's review count reaches both `min_reviews` and `factor` times its trailing daily mean."""
    return detect_bursts(
        daily_rating_totals(reviews), min_reviews, factor, lookback_days
    )


def daily_rating_totals(reviews: DataFrame) -> DataFrame:
    """Compute `partial_rating_aggs` per movie and `review_day`."""
    facts = with_numeric_rating(
        filter_dated_reviews(filter_not_null(reviews, "movie_id"))
    )
    return facts.groupBy("movie_id", "review_day").agg(*partial_rating_aggs())


def detect_bursts(
    daily_totals: DataFrame,
    min_reviews: int = 10,
    factor: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Compute `review_bursts` from the output of `daily_rating_totals`."""
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_index")
        .rangeBetween(-lookback_days, -1)
    )
    daily_stats = daily_totals.withColumn(
        "day_index", F.unix_date("review_day")
    ).select(
        "movie_id",
        "review_day",
        F.col("review_count").alias("day_count"),
        F.coalesce(F.sum("review_count").over(lookback_window), F.lit(0)).alias(
            "prior_count"
        ),
        F.try_divide("rating_sum", "rating_count").alias("day_rating"),
        mean_rating_over(lookback_window).alias("prior_rating"),
    )
    day_count = F.col("day_count")
    return daily_stats.filter(
        (day_count >= min_reviews)
        & (lookback_days * day_count >= factor * F.col("prior_count"))
    )


def reviews_since_release(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate review metrics by week since a movie's earliest full release date; pre-release weeks are negative."""
    releases = movies.groupBy("movie_id").agg(
        F.min(iso_date(F.col("release_date"))).alias("release_day")
    )
    per_day = with_numeric_rating(filter_dated_reviews(reviews)).groupBy(
        "movie_id", "review_day"
    )
    daily_totals = per_day.agg(
        *partial_rating_aggs(), F.sum("is_spoiler").alias("spoiler_count")
    )
    week_no = F.floor(F.datediff("review_day", "release_day") / 7).cast("int")
    return (
        daily_totals.join(filter_not_null(releases, "release_day"), "movie_id")
        .groupBy(week_no.alias("week_no"))
        .agg(
            total("review_count"),
            F.count_distinct("movie_id").alias("movie_count"),
            ratio_of_sums("spoiler_count", "review_count").alias("spoiler_share"),
            mean_rating().alias("avg_rating"),
        )
    )
