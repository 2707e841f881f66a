"""History of each movie's listed rating as validity periods (SCD Type 2), updated incrementally from deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.analytics.facts import (
    filter_not_null,
    mean_rating,
    partial_rating_aggs,
    total,
    with_numeric_rating,
)
from reelmill.ingest.cleaning import clean_movies
from reelmill.ingest.intake import parse_lines
from reelmill.operators.upserts import UpsertTable
from reelmill.schemas import MOVIES
from reelmill.sources import folders
from reelmill.sources.tables import overwrite_table

_CHANGE_LOG_SCHEMA = (
    "movie_id string, valid_from date, line_id long, listed_rating double"
)
_HISTORY_SCHEMA = "movie_id string, lines long, periods array<struct<valid_from: date, valid_to: date, listed_rating: double>>"


class RatingHistory:
    """An append-only log of rating updates and the per-movie validity periods derived from it.

    Each delivery recomputes the periods of only the affected movies from their full change log, so deliveries can be
    replayed or arrive out of order. The line count is the upsert version: periods built from the most lines are latest.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._log = f"{base_dir}/listed_rating_log"
        path = f"{base_dir}/listed_rating_history"
        self._history = UpsertTable(
            spark, path, StructType.fromDDL(_HISTORY_SCHEMA), ["movie_id"], ["lines"]
        )

    def exists(self) -> bool:
        """Return whether the history table has been initialized."""
        return folders.is_committed(self._spark, self._history.path)

    def start(self, movies: DataFrame) -> None:
        """Initialize the history with each cleaned movie's maximum rating and a null `valid_from`."""
        ratings = (
            filter_not_null(movies, "movie_id")
            .groupBy("movie_id")
            .agg(F.max("rating").alias("listed_rating"))
        )
        null_cols = {
            "valid_from": F.lit(None).cast("date"),
            "line_id": F.lit(None).cast("long"),
        }
        overwrite_table(
            _build_validity_periods(
                overwrite_table(ratings.withColumns(null_cols), self._log)
            ),
            self._history.path,
        )

    def extend(self, movie_lines: DataFrame) -> None:
        """Apply delivered lines. The last line per movie and day sets the rating from that day on, even if null."""
        movies = filter_not_null(
            clean_movies(parse_lines(movie_lines, MOVIES)), "movie_id"
        )
        updates = movies.select("movie_id", "delivery_date", "line_id", "rating")
        with folders.Scratch(self._spark) as scratch:
            staged_updates = scratch.store(
                updates.toDF(*StructType.fromDDL(_CHANGE_LOG_SCHEMA).names)
            )
            staged_updates.write.parquet(self._log, mode="append")
            change_log = self._spark.read.schema(_CHANGE_LOG_SCHEMA).parquet(self._log)
            affected_ids = staged_updates.select("movie_id").distinct()
            self._history.upsert(
                _build_validity_periods(
                    change_log.join(affected_ids, "movie_id", "left_semi")
                )
            )

    def read(self) -> DataFrame:
        """Return one row per period of unchanged `listed_rating`. `valid_from` is inclusive, `valid_to` exclusive."""
        return self._history.read().select("movie_id", F.inline("periods"))


def reviews_per_period(periods: DataFrame, delivered_reviews: DataFrame) -> DataFrame:
    """Add the `review_count` and `avg_review_rating` of the movie's reviews delivered within each period."""
    by_day = with_numeric_rating(delivered_reviews).groupBy(
        F.col("movie_id").alias("reviewed"), "delivery_date"
    )
    day = F.col("delivery_date")
    is_outside = F.coalesce(
        (day < F.col("valid_from")) | (day >= F.col("valid_to")), F.lit(False)
    )
    joined = periods.join(
        by_day.agg(*partial_rating_aggs()),
        (F.col("movie_id") == F.col("reviewed")) & ~is_outside,
        "left",
    )
    return joined.groupBy(*periods.columns).agg(
        total("review_count"), mean_rating().alias("avg_review_rating")
    )


def _build_validity_periods(change_log: DataFrame) -> DataFrame:
    last_rating = F.max(F.struct("line_id", "listed_rating"))["listed_rating"].alias(
        "listed_rating"
    )
    daily = change_log.groupBy("movie_id", "valid_from").agg(
        last_rating, F.count_distinct("line_id").alias("lines")
    )
    movie_window = Window.partitionBy("movie_id").orderBy("valid_from")
    is_unchanged = F.col("listed_rating").eqNullSafe(
        F.lag("listed_rating").over(movie_window)
    )
    changes = daily.withColumns(
        {
            "is_change": (F.row_number().over(movie_window) == 1) | ~is_unchanged,
            "lines": F.sum("lines").over(Window.partitionBy("movie_id")),
        }
    ).filter("is_change")
    period = F.struct(
        "valid_from",
        F.lead("valid_from").over(movie_window).alias("valid_to"),
        "listed_rating",
    )
    per_movie = changes.withColumn("period", period).groupBy("movie_id", "lines")
    return per_movie.agg(F.collect_list("period").alias("periods"))
