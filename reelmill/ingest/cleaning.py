"""Row-level cleaning rules for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.numbers import decimal_number
from reelmill.functions.rows import null_count
from reelmill.schemas import UNDECLARED

MAX_NULLS = 2


def is_sparse(columns: Sequence[str], max_nulls: int = MAX_NULLS) -> Column:
    """Check whether a row has more than `max_nulls` nulls across `columns`."""
    return null_count(columns) > max_nulls


def drop_sparse_rows(
    df: DataFrame, max_nulls: int = MAX_NULLS, undeclared_count: int = 0
) -> DataFrame:
    """Drop rows with more than `max_nulls` nulls across all columns, including the dataset's undeclared columns."""
    num_nulls = null_count([name for name in df.columns if name != UNDECLARED])
    if undeclared_count:
        num_nulls += undeclared_count - F.coalesce(
            F.array_size(F.array_compact(F.map_values(UNDECLARED))), F.lit(0)
        )
    return df.filter(num_nulls <= max_nulls)


def recode_spoiler_flag(reviews: DataFrame) -> DataFrame:
    """Cast `is_spoiler` to 1 or 0, treating null as 0, so that it can be summed and averaged."""
    return reviews.withColumn(
        "is_spoiler", F.coalesce(F.col("is_spoiler").cast("int"), F.lit(0))
    )


def clean_reviews(reviews: DataFrame, undeclared_count: int = 0) -> DataFrame:
    """Drop sparse reviews before recoding the spoiler flag, so that a missing flag counts toward the null limit."""
    return recode_spoiler_flag(
        drop_sparse_rows(reviews, undeclared_count=undeclared_count)
    )


def clean_movies(movies: DataFrame) -> DataFrame:
    """Parse `rating` as a double. Movies with an invalid rating are kept, with the rating set to null."""
    return movies.withColumn("rating", decimal_number(F.col("rating")))
