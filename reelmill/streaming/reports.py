"""Live dashboard reports. Each keeps all-time counts and appends a snapshot, tagged by batch ID, on every trigger."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.critics import is_fresh, is_top_critic
from reelmill.functions.dates import format_utc, window_json
from reelmill.ingest.messages import decode
from reelmill.operators.combine import union_all
from reelmill.operators.skew import lookup_join
from reelmill.schemas import LINK
from reelmill.session import cached
from reelmill.streaming.outlet import LiveTable, Outlet, Transform

WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WINDOWS_SHOWN = 10

# Output table names for the reports started by `start_dashboard`.
LIVE_REPORTS = {
    "publisher": "top_critic_reviews_by_publisher",
    "title": "critic_reviews_per_title",
    "window": "newest_fresh_windows",
}


def sliding_window() -> Column:
    """Assign each message to two overlapping windows. Windows are epoch-aligned and end-exclusive."""
    return F.window("msg_time", WINDOW_LENGTH, WINDOW_SLIDE)


def review_count() -> Column:
    """Return an aggregate expression that counts messages, including duplicates and late arrivals."""
    return F.count("*").alias("review_count")


def top_critic_reviews_by_publisher(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Count top-critic reviews per publisher, sorted by descending count."""
    return _top_critic_ranking(
        "top_critic_reviews_by_publisher", decode(messages), "publisher_name", outlet
    )


def top_critic_reviews_by_critic(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Count reviews with a numeric score per top critic, sorted by descending count."""
    scored_reviews = decode(messages).filter(F.col("review_score").isNotNull())
    return _top_critic_ranking(
        "top_critic_reviews_by_critic", scored_reviews, "critic_name", outlet
    )


def _top_critic_ranking(
    name: str, reviews: DataFrame, group_col: str, outlet: Outlet
) -> LiveTable:
    table = outlet.snapshots(
        name, reviews.filter(is_top_critic()).groupBy(group_col).agg(review_count())
    )
    return table.viewed(
        lambda counts: counts.orderBy(F.desc("review_count"), group_col)
    )


def critic_reviews_per_title(
    messages: DataFrame, outlet: Outlet, catalog: DataFrame
) -> LiveTable:
    """Count reviews per link and join the count to every matching catalog row.

    Aggregating before the join avoids skew: even a heavily reviewed title joins the catalog as a single row.
    """
    counts = decode(messages).groupBy(LINK).agg(review_count())
    return outlet.snapshots(
        "critic_reviews_per_title",
        counts,
        _make_title_join(catalog, "review_count", LINK, "movie_title"),
    )


def critic_text_per_title(
    messages: DataFrame, outlet: Outlet, catalog: DataFrame
) -> LiveTable:
    """Like `critic_reviews_per_title`, with the characters of review text as proof that it arrived whole."""
    content_chars = F.coalesce(F.sum(F.length("review_content")), F.lit(0)).alias(
        "content_chars"
    )
    counts = decode(messages).groupBy(LINK).agg(review_count(), content_chars)
    join_titles = _make_title_join(
        catalog, LINK, "movie_title", "review_count", "content_chars"
    )
    return outlet.snapshots("critic_text_per_title", counts, join_titles)


def _make_title_join(catalog: DataFrame, *columns: str) -> Transform:
    return lambda counts: lookup_join(
        catalog.select(LINK, "movie_title"), counts, LINK
    ).select(*columns)


def newest_fresh_windows(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Count Fresh reviews in the ten latest sliding windows that contain any, newest first."""
    counts = _counts_per_window(decode(messages).filter(is_fresh()))
    table = outlet.snapshots("newest_fresh_windows", counts, finish=_latest_windows)
    return table.viewed(_sort_newest_first)


def fresh_reviews_per_window(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Count reviews per sliding window and review type, limit to ten rows, then publish only the Fresh ones.

    Rotten sorts before Fresh, so once ten windows contain a Rotten review, no more rows are published.
    `newest_fresh_windows` avoids this by filtering before the limit. Reads return all ten rows with a `published`
    flag, which shows why the report's snapshots are empty.
    """
    report_name = "fresh_reviews_per_window"
    audit_name = "fresh_reviews_per_window_audit"
    counts = _counts_per_window(decode(messages))
    schema = _latest_windows(counts).schema

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_latest_windows(batch_df)) as top_windows:
            outlet.store_snapshot(audit_name, top_windows, batch_id)
            outlet.store_snapshot(
                report_name,
                _sort_newest_first(top_windows.filter(is_fresh())),
                batch_id,
            )

    query = outlet.start(
        report_name, counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    )
    table = LiveTable(query, lambda: outlet.store.read_last_batch(audit_name, schema))
    return table.viewed(
        lambda leading: leading.withColumn("published", is_fresh().eqNullSafe(True))
    )


def _counts_per_window(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(sliding_window(), "review_type").agg(review_count())


def _latest_windows(counts: DataFrame) -> DataFrame:
    top_windows = counts.orderBy(
        F.desc_nulls_last("review_type"), F.desc("window.start")
    ).limit(WINDOWS_SHOWN)
    return top_windows.select(
        window_json(F.col("window")).alias("window_json"), "review_type", "review_count"
    )


def _sort_newest_first(leading: DataFrame) -> DataFrame:
    """Sort windows newest first. `window_json` begins with the ISO start timestamp, so it sorts chronologically."""
    return leading.orderBy(F.desc("window_json")).limit(WINDOWS_SHOWN)


def start_dashboard(
    messages: DataFrame, outlet: Outlet, catalog: DataFrame
) -> dict[str, LiveTable]:
    """Start the publisher, title and window reports together. Each has its own checkpoint and table."""
    return {
        "publisher": top_critic_reviews_by_publisher(messages, outlet),
        "title": critic_reviews_per_title(messages, outlet, catalog),
        "window": newest_fresh_windows(messages, outlet),
    }


def dashboard_overview(tables: Mapping[str, LiveTable]) -> DataFrame:
    """Union the latest `start_dashboard` snapshots into one table of `report_name`, `item` and `review_count`."""
    window_start = F.get_json_object("window_json", "$.start").cast("timestamp")
    snapshots = {
        "publisher": tables["publisher"]
        .read()
        .select("publisher_name", "review_count"),
        "title": tables["title"].read().select(LINK, "review_count").distinct(),
        "window": tables["window"]
        .read()
        .select(format_utc(window_start, "yyyy-MM-dd HH:mm:ss"), "review_count"),
    }
    return union_all(
        df.select(F.lit(name), "*").toDF("report_name", "item", "review_count")
        for name, df in snapshots.items()
    )
