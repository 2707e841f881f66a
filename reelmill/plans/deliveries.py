"""Jobs that parse, validate and merge the daily deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.ingest import intake
from reelmill.lake import deliveries
from reelmill.lake.history import RatingHistory, reviews_per_period
from reelmill.lake.versions import ReportVersions
from reelmill.lake.zones import CleanedZone
from reelmill.plans import _inputs as inputs
from reelmill.schemas import CRITIC_REVIEWS, REVIEWS, UNDECLARED
from reelmill.sources.folders import resolve_output_folder
from reelmill.sources.stores import open_store
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming.outlet import Outlet

_LINE_TABLES = {"reviews": "review_lines", "movies": "movie_lines"}


def read_review_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered review lines. Malformed lines are flagged and quarantined with their raw text."""
    records = intake.parse_lines(read_table(spark, data_dir, "review_lines"), REVIEWS)
    path = f"{resolve_output_folder(spark, output_dir)}/review_lines"
    written_df = intake.write_with_quarantine(
        records, F.col("broken"), "line_text", path
    )
    return written_df.select("line_id", *REVIEWS.names, "broken")


def read_critic_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV files. Ragged rows are flagged and quarantined with their raw text."""
    records = intake.parse_critic_files(read_table(spark, data_dir, "critic_files"))
    path = f"{resolve_output_folder(spark, output_dir)}/critic_records"
    written_df = intake.write_with_quarantine(
        records, F.col("ragged"), "record_text", path
    )
    return written_df.select("file_id", *CRITIC_REVIEWS.names, "ragged")


def upsert_movie_deliveries(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated movies into the cleaned movies table."""
    return _merge_deliveries(spark, data_dir, cleaned_dir, "movies").drop(
        "plot_summary"
    )


def merge_review_deliveries(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated reviews into the cleaned reviews table."""
    return _merge_deliveries(spark, data_dir, cleaned_dir, "reviews").drop(
        "review_summary", "review_text"
    )


def incremental_reviews_per_movie(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the per-movie report from the deliveries. Only the first run reads the review history."""
    report = deliveries.IncrementalMovieReport(open_store(spark, target))
    if not report.exists():
        report.build(inputs.reviews(spark, data_dir))
    report.update(read_table(spark, data_dir, "review_lines"))
    return report.read()


def append_reviews_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the deliveries into a table partitioned by review year, and return counts per partition."""
    lines = stream_table(spark, data_dir, "review_lines")
    written_df = deliveries.append_by_year(
        inputs.reviews(spark, data_dir), lines, Outlet(spark, output_dir)
    ).result()
    return written_df.groupBy("review_year").agg(
        F.count("*").alias("row_count"),
        F.count("line_id").alias("delivered_count"),
        F.sum("is_spoiler").alias("spoiler_count"),
    )


def daily_report_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Merge each day's deliveries, publish a dated version of the nine reports, and return totals per version.

    The first day is merged in a separate run to show that the job can resume between the merge and publish steps.
    """
    output_path = resolve_output_folder(spark, output_dir)
    cleaned_zone = _prepare_cleaned_zone(
        spark, data_dir, f"{output_path}/cleaned", *_LINE_TABLES
    )
    lines_by_table = {
        table: read_table(spark, data_dir, name) for table, name in _LINE_TABLES.items()
    }
    versions = ReportVersions(open_store(spark, target or f"{output_path}/reports"))
    versions.run(cleaned_zone, lines_by_table, stop_after_merge=True)
    versions.run(cleaned_zone, lines_by_table)
    return versions.account()


def listed_rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the listed rating history (SCD Type 2) and summarize the reviews delivered in each validity period."""
    history = RatingHistory(spark, resolve_output_folder(spark, output_dir))
    if not history.exists():
        history.start(inputs.movies(spark, data_dir))
    history.extend(read_table(spark, data_dir, "movie_lines"))
    return reviews_per_period(
        history.read(),
        deliveries.parse_delivered_reviews(read_table(spark, data_dir, "review_lines")),
    )


def _prepare_cleaned_zone(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None, *tables: str
) -> CleanedZone:
    cleaned_zone = CleanedZone(spark, resolve_output_folder(spark, cleaned_dir))
    for table in tables:
        if not cleaned_zone.holds(table):
            cleaned_zone.load(table, read_table(spark, data_dir, table))
    return cleaned_zone


def _merge_deliveries(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None, table: str
) -> DataFrame:
    cleaned_zone = _prepare_cleaned_zone(spark, data_dir, cleaned_dir, table)
    merged_df = deliveries.merge_deliveries(
        cleaned_zone, table, read_table(spark, data_dir, _LINE_TABLES[table])
    )
    return merged_df.drop("delivery_date", UNDECLARED)
