"""Shared report helpers: typed views of reviews, partial aggregates, and genre lookups for movies and titles.

Reports pre-aggregate reviews per movie before joining, so heavily reviewed movies do not cause join skew.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from reelmill.functions.critics import has_verdict, is_fresh
from reelmill.functions.dates import written_date
from reelmill.functions.numbers import decimal_number, ratio_of_sums
from reelmill.functions.rows import evaluate_once
from reelmill.functions.text import comma_list
from reelmill.schemas import LINK


def with_numeric_rating(reviews: DataFrame) -> DataFrame:
    """Parse `rating` as a number, setting unparseable values to null."""
    return reviews.withColumn("rating", decimal_number(F.col("rating")))


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Parse `rating` as a number and drop reviews without a parseable rating."""
    return _with_non_null_column(reviews, "rating", decimal_number(F.col("rating")))


def filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Parse `review_date` into `review_day` and drop reviews without a parseable date."""
    return _with_non_null_column(
        reviews, "review_day", written_date(F.col("review_date"))
    )


def _with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return filter_not_null(df.withColumn(name, evaluate_once(expr)), name)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def partial_rating_aggs() -> list[Column]:
    """Return mergeable partial aggregates for reviews with a numeric `rating` column."""
    return [
        F.count("*").alias("review_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    ]


def merge_rating_aggs() -> list[Column]:
    """Return aggregate expressions that merge the results of `partial_rating_aggs`."""
    return [total(name) for name in ("review_count", "rating_count", "rating_sum")]


def total(name: str) -> Column:
    """Sum a column, keeping its name and defaulting to 0 if there are no non-null values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def mean_rating() -> Column:
    """Aggregate `partial_rating_aggs` results into the mean of the underlying ratings."""
    return ratio_of_sums("rating_sum", "rating_count")


def mean_rating_over(window: WindowSpec) -> Column:
    """Compute the mean of the underlying ratings over a window of `partial_rating_aggs` results."""
    return F.try_divide(
        F.sum("rating_sum").over(window), F.sum("rating_count").over(window)
    )


def partial_verdict_aggs() -> list[Column]:
    """Return mergeable partial aggregates for critic reviews that have a verdict."""
    return [
        F.count("*").alias("verdict_count"),
        F.count_if(is_fresh()).alias("fresh_count"),
    ]


def verdicts_per_title(critic_reviews: DataFrame) -> DataFrame:
    """Compute `partial_verdict_aggs` for each link with at least one verdict."""
    return (
        filter_not_null(critic_reviews, LINK)
        .filter(has_verdict())
        .groupBy(LINK)
        .agg(*partial_verdict_aggs())
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (`movie_id`, `genre`) pairs across all rows for each movie."""
    return filter_not_null(
        movies.select("movie_id", F.explode("genre").alias("genre")),
        "movie_id",
        "genre",
    ).distinct()


def title_genres(catalog: DataFrame) -> DataFrame:
    """Return the distinct (link, `genre`) pairs across all rows for each title."""
    return (
        filter_not_null(catalog, LINK)
        .select(LINK, F.explode(comma_list(F.col("genres"))).alias("genre"))
        .distinct()
    )


def deduplicate_titles(catalog: DataFrame) -> DataFrame:
    """Return one `movie_title` per link, keeping the lexicographically smallest."""
    return catalog.groupBy(LINK).agg(F.min("movie_title").alias("movie_title"))
