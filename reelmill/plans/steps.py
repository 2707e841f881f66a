"""The individual transformations behind the dashboard reports, each applied to a full table.

Reports show only aggregates. When one looks wrong, use these views to inspect a step's row-level output: which
durations failed to parse, which scores became null, and which reviews a join dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.analytics import dashboard
from reelmill.analytics.facts import filter_not_null, with_numeric_rating
from reelmill.functions.critics import is_top_critic, unit_score
from reelmill.functions.dates import release_year, window_json
from reelmill.functions.durations import strict_minutes, split_duration_strict
from reelmill.functions.numbers import ceil_to_multiple, decimal_number, whole_number
from reelmill.ingest import cleaning
from reelmill.ingest.messages import decode, extract_valid_reviews, parse_messages
from reelmill.operators.ranking import salted_sort, top_rows
from reelmill.operators.skew import lookup_join
from reelmill.plans import _inputs as inputs
from reelmill.schemas import CRITIC_REVIEWS, LINK, MOVIES
from reelmill.sources import files
from reelmill.sources.feeds import FolderFeed
from reelmill.sources.folders import resolve_output_folder
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming.outlet import Outlet
from reelmill.streaming.producer import publish_reviews
from reelmill.streaming.reports import review_count, sliding_window

_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def export_movies_as_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the movies as JSON Lines and read them back."""
    path = f"{resolve_output_folder(spark, output_dir)}/movies.json"
    files.write_json_lines(read_table(spark, data_dir, "movies"), path)
    return files.read_json_lines(spark, path, MOVIES)


def export_critic_reviews_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the critic reviews as CSV with a header row and read them back."""
    path = f"{resolve_output_folder(spark, output_dir)}/critic_reviews.csv"
    files.write_csv(inputs.critic_reviews(spark, data_dir), path)
    return files.read_csv(spark, path, CRITIC_REVIEWS)


def genre_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 rows of the genre report without publishing it."""
    return (
        dashboard.rating_by_genre(inputs.movies(spark, data_dir))
        .orderBy("genre")
        .limit(20)
    )


def listed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ID and listed rating, as used in the comparison with user reviews."""
    return inputs.movies(spark, data_dir).select(
        "movie_id", F.col("rating").alias("listed_rating")
    )


def reviews_kept_by_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that pass the sparse-row filter, with their raw values."""
    return cleaning.drop_sparse_rows(read_table(spark, data_dir, "reviews"))


def recoded_spoiler_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw and recoded spoiler flag."""
    flags = read_table(spark, data_dir, "reviews").withColumn(
        "given_flag", F.col("is_spoiler")
    )
    return cleaning.recode_spoiler_flag(flags).select(
        "movie_id", "user_id", "given_flag", "is_spoiler"
    )


def numeric_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw rating and its parsed numeric value."""
    rating_col = decimal_number(F.col("rating")).alias("rating_value")
    return read_table(spark, data_dir, "reviews").select(
        "movie_id", "user_id", "rating", rating_col
    )


def genre_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre array into one row per entry, as the genre report counts them."""
    return inputs.movies(spark, data_dir).select(
        "movie_id", F.explode("genre").alias("genre"), "rating"
    )


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release date and the year extracted from it."""
    year_col = release_year(F.col("release_date")).alias("year")
    return inputs.movies(spark, data_dir).select("movie_id", "release_date", year_col)


def duration_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's duration string and the hour and minute tokens split from it."""
    hours, minutes = split_duration_strict(F.col("duration"))
    token_cols = [hours.alias("hours_text"), minutes.alias("minutes_text")]
    return inputs.movies(spark, data_dir).select("movie_id", "duration", *token_cols)


def running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's duration string and its parsed value in minutes."""
    return _movies_with_duration(spark, data_dir).select(
        "movie_id", "duration", "minutes"
    )


def duration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's duration in minutes and its 15-minute bucket."""
    return _movies_with_duration(spark, data_dir).select(
        "movie_id", "minutes", "duration_group"
    )


def timed_and_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with a non-null ID, duration bucket and rating."""
    return (
        _movies_with_duration(spark, data_dir)
        .select("movie_id", "duration_group", "rating")
        .dropna("any")
    )


def overall_review_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall average review rating as a baseline for the group averages."""
    return with_numeric_rating(inputs.reviews(spark, data_dir)).agg(
        F.avg("rating").alias("avg_rating")
    )


def review_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review rating per movie, before the join drops IDs missing from the movies table."""
    return dashboard.reviews_per_movie(inputs.reviews(spark, data_dir)).select(
        "movie_id", "avg_rating"
    )


def landed_reviews_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed critic reviews per link, for comparison with the streaming counts."""
    return inputs.critic_reviews(spark, data_dir).groupBy(LINK).agg(review_count())


def scores_per_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each verdict, count the landed reviews with a score and average the scores that have a known scale."""
    by_verdict = inputs.critic_reviews(spark, data_dir).groupBy("review_type")
    avg_score = F.avg(unit_score(F.col("review_score")))
    return by_verdict.agg(
        F.count("review_score").alias("scored_count"), avg_score.alias("avg_score")
    )


def landed_reviews_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the catalog to the landed review counts. This is the batch equivalent of the per-title report."""
    titles = inputs.read_catalog(spark, data_dir).select(LINK, "movie_title")
    return lookup_join(titles, landed_reviews_per_link(spark, data_dir), LINK)


def lowest_ratings_up_to_own(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's running minimum rating up to each review's rating, as a number and as a string."""
    return dashboard.rating_extremes(inputs.reviews(spark, data_dir)).select(
        "movie_id", "worst_rating", "worst_text"
    )


def highest_ratings_up_to_own(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's running maximum rating up to each review's rating, as a number and as a string."""
    rating_cols = decimal_number(F.col("rating")).alias("best_rating"), F.col(
        "rating"
    ).alias("best_text")
    return inputs.reviews(spark, data_dir).select("movie_id", *rating_cols)


def reviews_with_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review with its author's review count, or 0 if the author is null."""
    reviews = read_table(spark, data_dir, "reviews").select("user_id", "movie_id")
    counts = reviews.groupBy("user_id").agg(F.count("*").alias("user_count"))
    return lookup_join(reviews, counts, "user_id", "left").fillna(0)


def movies_by_listed_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all movies by listed rating in descending order, nulls last."""
    return salted_sort(listed_ratings(spark, data_dir), [F.desc("listed_rating")])


def best_listed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by listed rating, breaking ties by ascending movie ID."""
    return top_rows(
        listed_ratings(spark, data_dir),
        [F.desc("listed_rating"), F.asc_nulls_last("movie_id")],
        10,
    )


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's fields as strings, with a flag for malformed payloads."""
    return parse_messages(inputs.read_messages(spark, data_dir)).select(
        *_POSITION_COLUMNS, *CRITIC_REVIEWS.names, "broken"
    )


def message_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each of a message's two sliding windows, with the window bounds as columns."""
    windowed_df = inputs.read_messages(spark, data_dir).select(
        *_POSITION_COLUMNS, sliding_window()
    )
    return windowed_df.select(*_POSITION_COLUMNS, "window.*").toDF(
        *_POSITION_COLUMNS, "window_start", "window_end"
    )


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per sliding window, labeled with the JSON string used in the report tables."""
    counts = (
        inputs.read_messages(spark, data_dir)
        .groupBy(sliding_window())
        .agg(review_count())
    )
    return counts.select(
        window_json(F.col("window")).alias("window_json"), "review_count"
    )


def whole_critic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed review's raw score and the integer the stream would parse from it."""
    score_col = whole_number(F.col("review_score")).alias("whole_score")
    return inputs.critic_reviews(spark, data_dir).select(
        LINK, "critic_name", "review_score", score_col
    )


def top_critic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages classified as top-critic reviews."""
    top_critic_reviews = decode(inputs.read_messages(spark, data_dir)).filter(
        is_top_critic()
    )
    return top_critic_reviews.select(
        *_POSITION_COLUMNS, "critic_name", "publisher_name"
    )


def scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose score is non-null after conversion to an integer."""
    scored_reviews = filter_not_null(
        decode(inputs.read_messages(spark, data_dir)), "review_score"
    )
    return scored_reviews.select(*_POSITION_COLUMNS, "critic_name", "review_score")


def trial_publication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed critic reviews to a test feed, and count the valid reviews read back per publisher."""
    sink = Outlet(spark, f"{resolve_output_folder(spark, output_dir)}/trial")
    feed = FolderFeed(spark, sink.path("feed"))
    publish_reviews(
        stream_table(spark, data_dir, "critic_reviews"), feed, sink
    ).awaitTermination()
    return (
        extract_valid_reviews(feed.read()).groupBy("publisher_name").agg(review_count())
    )


def message_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the feed and record each message's partition, offset, timestamp and payload size."""
    messages = FolderFeed(spark, f"{data_dir}/critic_messages.parquet").subscribe()
    message_metadata = messages.select(
        *_POSITION_COLUMNS, "msg_time", F.length("payload").alias("payload_bytes")
    )
    return (
        Outlet(spark, output_dir).append("message_receipts", message_metadata).result()
    )


def titles_last_seen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the message count and latest message timestamp for each catalog title that has messages."""
    by_link = decode(inputs.read_message_stream(spark, data_dir)).groupBy(LINK)
    titles = (
        inputs.read_catalog(spark, data_dir)
        .groupBy(LINK)
        .agg(F.min("movie_title").alias("movie_title"))
    )
    title_stats = by_link.agg(
        review_count(), F.max("msg_time").alias("last_time")
    ).join(titles, LINK)
    return (
        Outlet(spark, output_dir)
        .upserts("titles_last_seen", title_stats, key=[LINK])
        .result()
    )


def verdict_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running message count per raw verdict value, to show how many messages the reports exclude."""
    counts = (
        decode(inputs.read_message_stream(spark, data_dir))
        .groupBy("review_type")
        .agg(review_count())
    )
    return Outlet(spark, output_dir).snapshots("verdict_spellings", counts).result()


def feed_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure feed throughput as the message count per sliding window, regardless of payload."""
    counts = (
        inputs.read_message_stream(spark, data_dir)
        .groupBy(sliding_window())
        .agg(review_count())
    )
    throughput = counts.select(
        F.col("window.start").alias("window_start"), "review_count"
    )
    return (
        Outlet(spark, output_dir)
        .upserts("feed_rate", throughput, key=["window_start"])
        .result()
    )


def busiest_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 10 links by running message count, including links missing from the catalog."""
    counts = (
        filter_not_null(decode(inputs.read_message_stream(spark, data_dir)), LINK)
        .groupBy(LINK)
        .agg(review_count())
    )
    table = Outlet(spark, output_dir).snapshots(
        "busiest_links",
        counts,
        finish=lambda df: top_rows(df, [F.desc("review_count"), LINK], 10),
    )
    return table.result()


def _movies_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = inputs.movies(spark, data_dir).withColumn(
        "minutes", strict_minutes(F.col("duration"))
    )
    return movies.withColumn(
        "duration_group",
        ceil_to_multiple(F.col("minutes"), dashboard.DURATION_GROUP_MINUTES),
    )
