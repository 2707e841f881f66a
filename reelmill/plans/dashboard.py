"""Cleaning and dashboard report jobs. Each job overwrites its table in `target`, a directory or a `jdbc:` URL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import dashboard
from reelmill.lake.accounts import audit_reports, audit_report_columns
from reelmill.lake.publishing import REPORTS, publish_dashboard, publish_reports
from reelmill.lake.zones import CleanedZone
from reelmill.operators.combine import run_concurrently
from reelmill.plans import _inputs as inputs
from reelmill.sources.folders import resolve_output_folder
from reelmill.sources.stores import RenamingStore, open_store
from reelmill.sources.tables import read_table

# Per-report mapping from internal column names to the names that existing dashboards expect.
DASHBOARD_COLUMNS = {
    "spoiler_share": {"spoiler_share": "avg(is_spoiler)"},
    "rating_by_year": {"avg_rating": "avg(rating)"},
    "rating_by_duration": {"avg_rating": "avg(rating)"},
    "rating_by_genre": {"avg_rating": "avg(rating)"},
    "review_vs_listed_rating": {
        "avg_review_rating": "avg(professional_rating)",
        "listed_rating": "client_rating",
    },
    "top_critic_reviews_by_publisher": {"review_count": "NumOfTopCriticsPublisher"},
    "critic_reviews_per_title": {"review_count": "NumberOfCritics"},
    "newest_fresh_windows": {"window_json": "window", "review_count": "count"},
}


def curate_reviews(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Overwrite the cleaned reviews table, dropping sparse rows and recoding the spoiler flag as 0 or 1."""
    return CleanedZone(spark, resolve_output_folder(spark, cleaned_dir)).load(
        "reviews", read_table(spark, data_dir, "reviews")
    )


def curate_movies(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Overwrite the cleaned movies table, keeping all rows and casting the listed rating to a number."""
    return CleanedZone(spark, resolve_output_folder(spark, cleaned_dir)).load(
        "movies", read_table(spark, data_dir, "movies")
    )


def publish_batch_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Build the cleaned zone once, overwrite all nine report tables from it, and return their control totals."""
    cleaned_zone = _build_cleaned_zone(spark, data_dir, cleaned_dir)
    return audit_reports(
        publish_reports(cleaned_zone, open_store(spark, target, jdbc_options))
    )


def publish_dashboard_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str | None = None,
    tables: Mapping[str, str] | None = None,
    columns: Mapping[str, Mapping[str, str]] = DASHBOARD_COLUMNS,
) -> DataFrame:
    """Publish the batch and streaming reports under the names existing dashboards expect, and profile each column."""
    output_path = resolve_output_folder(spark, output_dir)
    store = RenamingStore(
        open_store(spark, target or f"{output_path}/reports"), tables or {}, columns
    )
    sources = inputs.read_message_stream(spark, data_dir), inputs.read_catalog(
        spark, data_dir
    )
    cleaned_zone = _build_cleaned_zone(spark, data_dir, f"{output_path}/cleaned")
    return audit_report_columns(
        publish_dashboard(cleaned_zone, *sources, store, output_path)
    )


def _build_cleaned_zone(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None
) -> CleanedZone:
    cleaned_zone = CleanedZone(spark, resolve_output_folder(spark, cleaned_dir))
    run_concurrently(
        spark,
        lambda name: cleaned_zone.load(name, read_table(spark, data_dir, name)),
        ["reviews", "movies"],
    )
    return cleaned_zone


def spoiler_share(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the fraction of user reviews flagged as spoilers."""
    return _publish("spoiler_share", spark, data_dir, target)


def rating_by_spoiler(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the average rating of spoiler and non-spoiler reviews."""
    return _publish("rating_by_spoiler", spark, data_dir, target)


def user_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one row per review with its author's review count, most active authors first."""
    return _publish("user_activity", spark, data_dir, target)


def rating_extremes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each movie's running minimum and maximum rating up to each review's rating, highest first."""
    return _publish("rating_extremes", spark, data_dir, target)


def reviews_per_movie(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the review count and average rating per movie, most reviewed first."""
    return _publish("reviews_per_movie", spark, data_dir, target)


def rating_by_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the average listed rating by release year, earliest first."""
    return _publish("rating_by_year", spark, data_dir, target)


def rating_by_duration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the average listed rating per 15-minute duration bucket, longest first."""
    return _publish("rating_by_duration", spark, data_dir, target)


def rating_by_genre(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """The mean listed rating by genre."""
    return _publish("rating_by_genre", spark, data_dir, target)


def review_vs_listed_rating(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each reviewed movie's average review rating alongside its listed rating."""
    return _publish("review_vs_listed_rating", spark, data_dir, target)


def most_reviewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most reviewed movies as a preview of the per-movie report."""
    return dashboard.most_reviewed_movies(inputs.reviews(spark, data_dir))


def rating_by_duration_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average listed rating by duration bucket, including hours-only and minutes-only durations."""
    report = dashboard.rating_by_duration_lenient(inputs.movies(spark, data_dir))
    return report.orderBy("duration_group", ascending=False)


def _publish(
    name: str, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    """Publish one report. Cleaning its input inline is cheaper than materializing a cleaned zone for one reader."""

    def read_cleaned(table: str) -> DataFrame:
        return {"reviews": inputs.reviews, "movies": inputs.movies}[table](
            spark, data_dir
        )

    report = REPORTS[name]
    return report.in_order(report.publish(read_cleaned, open_store(spark, target)))
