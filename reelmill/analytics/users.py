"""Per-user review activity and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    filter_dated_reviews,
    filter_not_null,
    with_numeric_rating,
)
from reelmill.functions.dates import written_date


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """Return each user's review count, distinct movies, mean rating, spoiler share, and first and last valid date."""
    facts = with_numeric_rating(filter_not_null(reviews, "user_id")).withColumn(
        "day", written_date(F.col("review_date"))
    )
    return facts.groupBy("user_id").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg("is_spoiler").alias("spoiler_share"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Compute yearly retention for user cohorts defined by the year of their first review."""
    active_years = F.collect_set(F.year("review_day")).alias("years")
    years_per_user = (
        filter_dated_reviews(filter_not_null(reviews, "user_id"))
        .groupBy("user_id")
        .agg(active_years)
    )
    cohort_activity = (
        years_per_user.select(
            F.array_min("years").alias("cohort_year"), F.explode("years").alias("year")
        )
        .groupBy(
            "cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_later")
        )
        .agg(F.count("*").alias("active_users"))
    )
    # The whole cohort is active in its first year, so the maximum active user count is the cohort size.
    cohorts = cohort_activity.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_year"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )
