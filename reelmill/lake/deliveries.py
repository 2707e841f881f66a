"""Load daily deliveries into stored tables incrementally, without rescanning history. Every job is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    merge_rating_aggs,
    partial_rating_aggs,
    with_numeric_rating,
)
from reelmill.functions.dates import written_date
from reelmill.functions.rows import null_count
from reelmill.ingest.cleaning import clean_movies, is_sparse, recode_spoiler_flag
from reelmill.ingest.intake import parse_lines
from reelmill.lake.zones import DELIVERY_KEYS, CleanedZone
from reelmill.schemas import REVIEWS, TABLES
from reelmill.sources import folders
from reelmill.sources.stores import Store
from reelmill.sources.tables import BATCH_ID, overwrite_batch
from reelmill.streaming.outlet import LiveTable, Outlet

HISTORY_BATCH = -1


def merge_deliveries(
    cleaned_zone: CleanedZone, dataset: str, lines: DataFrame
) -> DataFrame:
    """Upsert delivered lines into the cleaned `reviews` or `movies` table, and return the table.

    Malformed lines, records with a null key column and sparse reviews are written to `<dataset>_quarantine`
    with a rejection reason. Each line is stored once, in the table or in quarantine, even if it is redelivered.
    """
    table = cleaned_zone.mergeable(dataset)
    reason = F.when(F.col("broken"), "broken").when(
        null_count(DELIVERY_KEYS[dataset]) > 0, "missing_key"
    )
    if dataset == "reviews":
        reason = reason.when(is_sparse(REVIEWS.names), "sparse")
    validation_columns = {
        "reason": reason,
        "line_text": F.when(reason.isNotNull(), F.col("line_text")),
    }
    with folders.Scratch(cleaned_zone.spark) as scratch:
        records = scratch.store(
            parse_lines(lines, TABLES[dataset], undeclared=True).withColumns(
                validation_columns
            )
        )
        rejected_df = records.filter(F.col("reason").isNotNull()).select(
            *lines.columns, "reason"
        )
        quarantine_path = cleaned_zone.path(f"{dataset}_quarantine")
        if folders.exists(cleaned_zone.spark, quarantine_path):
            rejected_df = _filter_new_records(
                rejected_df,
                cleaned_zone.spark.read.schema(rejected_df.schema).parquet(
                    quarantine_path
                ),
                lines,
            )
        rejected_df.write.parquet(quarantine_path, mode="append")

        valid_df = _filter_new_records(
            records.filter(F.col("reason").isNull()), table.upserted_rows(), lines
        )
        table.upsert(
            recode_spoiler_flag(valid_df)
            if dataset == "reviews"
            else clean_movies(valid_df)
        )
    return table.read()


def _filter_new_records(
    records: DataFrame, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return records whose `line_id` is not stored yet. The minimum incoming ID lets the scan skip older deliveries."""
    recent_df = existing_df.filter(
        F.col("line_id") >= incoming_df.agg(F.min("line_id")).scalar()
    )
    return records.join(recent_df, "line_id", "left_anti")


def parse_delivered_reviews(lines: DataFrame) -> DataFrame:
    """Parse and clean reviews from a batch or stream of delivered lines, keeping `line_id` and `delivery_date`."""
    valid_df = parse_lines(lines, REVIEWS).filter(~is_sparse(REVIEWS.names))
    return recode_spoiler_flag(
        valid_df.select(*REVIEWS.names, "line_id", "delivery_date")
    )


class IncrementalMovieReport:
    """Per-movie report maintained incrementally as running sums and counts.

    Each update writes one batch to two tables: first the unprocessed lines to the ledger, then a new snapshot
    to the totals. The second write commits the batch, so an update that fails between the two can safely be
    retried. Only the two latest snapshots of the totals are retained.
    """

    TOTALS, LEDGER = "reviews_per_movie_totals", "reviews_per_movie_ledger"

    def __init__(self, store: Store):
        self.store = store

    def exists(self) -> bool:
        """Check whether the report has been built."""
        return self.store.last_batch_id(self.TOTALS) is not None

    def build(self, reviews: DataFrame) -> None:
        """Initialize the totals from the cleaned review history."""
        if self.exists():
            raise ValueError(
                "The report is already built; update it, or build a new one in another store."
            )
        history_df = reviews.withColumn("delivery_date", F.lit(None).cast("date"))
        self.store.append_batch(self.TOTALS, self._tally(history_df), 0)

    def update(self, lines: DataFrame) -> None:
        """Add delivered lines to the totals, skipping any `line_id` that has already been processed."""
        last_batch_id = self._last_batch()
        new_reviews = parse_delivered_reviews(lines).select(
            "line_id", "delivery_date", "movie_id", "rating"
        )
        if last_batch_id > 0:
            processed_df = self.store.read(self.LEDGER).filter(
                F.col(BATCH_ID) <= last_batch_id
            )
            new_reviews = _filter_new_records(new_reviews, processed_df, lines)
        self.store.append_batch(self.LEDGER, new_reviews, last_batch_id + 1)

        batch_totals = self._tally(
            self.store.read_batch(self.LEDGER, last_batch_id + 1, new_reviews.schema)
        )
        combined_df = self.store.read_batch(
            self.TOTALS, last_batch_id, batch_totals.schema
        ).unionByName(batch_totals)
        totals = combined_df.groupBy("movie_id").agg(
            *merge_rating_aggs(), F.max("last_delivery").alias("last_delivery")
        )
        self.store.append_batch(
            self.TOTALS,
            totals,
            last_batch_id + 1,
            retire=last_batch_id - 1 if last_batch_id else None,
        )

    def read(self) -> DataFrame:
        """Return the current report: `movie_id`, `avg_rating`, `comment_count` and `last_delivery`."""
        return self.store.read_batch(self.TOTALS, self._last_batch()).select(
            "movie_id",
            F.try_divide("rating_sum", "rating_count").alias("avg_rating"),
            F.when(F.col("movie_id").isNull(), 0)
            .otherwise(F.col("review_count"))
            .alias("comment_count"),
            "last_delivery",
        )

    def _last_batch(self) -> int:
        last_batch_id = self.store.last_batch_id(self.TOTALS)
        if last_batch_id is None:
            raise ValueError("The report has not been built yet.")
        return last_batch_id

    @staticmethod
    def _tally(reviews: DataFrame) -> DataFrame:
        reviews_by_movie = with_numeric_rating(reviews).groupBy("movie_id")
        return reviews_by_movie.agg(
            *partial_rating_aggs(), F.max("delivery_date").alias("last_delivery")
        )


def append_by_year(history_df: DataFrame, lines: DataFrame, sink: Outlet) -> LiveTable:
    """Write cleaned reviews partitioned by review year: backfill the history once, then stream delivered lines.

    Each year is subpartitioned by batch. A replayed batch overwrites only its own partitions, so other batches
    are never rewritten and no duplicates are created. Only delivered rows have a non-null `line_id`.
    """
    table_name = "reviews_by_year"
    spark, path = sink.spark, sink.path(table_name)
    review_year = F.year(written_date(F.col("review_date")))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch_df, path, "review_year", batch_id)

    review_stream = parse_delivered_reviews(lines).withColumn(
        "review_year", review_year
    )
    backfill_marker_path = f"{path}/_history_stored"
    if not folders.exists(spark, backfill_marker_path):
        null_delivery_columns = {
            "line_id": F.lit(None).cast("long"),
            "delivery_date": F.lit(None).cast("date"),
        }
        write_batch(
            history_df.withColumns(
                {**null_delivery_columns, "review_year": review_year}
            ),
            HISTORY_BATCH,
        )
        folders.write_metadata_file(spark, backfill_marker_path, "")
    query = sink.start(table_name, review_stream.writeStream.foreachBatch(write_batch))
    return LiveTable(
        query, lambda: spark.read.schema(review_stream.schema).parquet(path)
    )
