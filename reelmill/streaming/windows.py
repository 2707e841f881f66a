"""Event-time window aggregations over the review stream.

Where `lateness` is optional, omitting it lets arbitrarily late messages update their window. Passing a value such
as "1 hour" sets a watermark, which bounds state by evicting older windows and dropping late messages for them.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    filter_not_null,
    deduplicate_titles,
    title_genres,
    total,
    partial_verdict_aggs,
)
from reelmill.functions.critics import has_verdict, is_fresh, is_rotten, is_top_critic
from reelmill.functions.numbers import ratio_of_sums
from reelmill.functions.sketches import distinct_estimate
from reelmill.ingest.messages import decode
from reelmill.operators.ranking import top_per_group
from reelmill.schemas import LINK
from reelmill.sources.folders import materialize
from reelmill.streaming.outlet import StateLookup, LiveTable, Outlet
from reelmill.streaming.reports import review_count, sliding_window


def sliding_counts(
    messages: DataFrame, outlet: Outlet, lateness: str | None = None
) -> LiveTable:
    """Upsert the review count and mean score per sliding window and verdict. Late messages update their windows."""
    metrics = (
        _decode_with_watermark(messages, lateness)
        .groupBy(sliding_window(), "review_type")
        .agg(
            review_count(),
            F.count("review_score").alias("scored_count"),
            F.avg("review_score").alias("avg_score"),
        )
    )
    report = _with_window_bounds(metrics, start="window_start", end="window_end")
    return outlet.upserts("sliding_counts", report, key=["window_start", "review_type"])


def closed_windows(
    messages: DataFrame, outlet: Outlet, lateness: str = "10 minutes"
) -> LiveTable:
    """Append each sliding window's verdict counts once, when event time is `lateness` past the window's end.

    The window is then evicted and later messages for it are dropped, so state stays bounded.
    """
    counts = (
        _decode_with_watermark(messages, lateness)
        .groupBy(sliding_window())
        .agg(
            review_count(),
            F.count_if(is_fresh()).alias("fresh_count"),
            F.count_if(is_rotten()).alias("rotten_count"),
        )
    )
    return outlet.append(
        "closed_windows",
        _with_window_bounds(counts, start="window_start", end="window_end"),
    )


def active_critics(
    messages: DataFrame,
    outlet: Outlet,
    period: str = "10 minutes",
    lateness: str | None = None,
) -> LiveTable:
    """Estimate distinct critic and title counts per tumbling window, using two sketches of bounded size."""
    metrics = (
        _decode_with_watermark(messages, lateness)
        .groupBy(F.window("msg_time", period))
        .agg(
            F.count("*").alias("message_count"),
            distinct_estimate(F.nullif("critic_name", F.lit(""))).alias(
                "critic_estimate"
            ),
            distinct_estimate(F.nullif(LINK, F.lit(""))).alias("title_estimate"),
        )
    )
    return outlet.upserts(
        "active_critics",
        _with_window_bounds(metrics, start="window_start"),
        key=["window_start"],
    )


def fresh_share_by_genre(
    messages: DataFrame, outlet: Outlet, catalog: DataFrame, lateness: str | None = None
) -> LiveTable:
    """Upsert the hourly verdict count and Fresh share per genre, pre-aggregating by title before the join."""
    verdicts = filter_not_null(_decode_with_watermark(messages, lateness), LINK).filter(
        has_verdict()
    )
    title_counts = verdicts.groupBy(F.window("msg_time", "1 hour"), LINK).agg(
        *partial_verdict_aggs()
    )
    genres = materialize(title_genres(catalog))

    def aggregate_by_genre(per_title: DataFrame) -> DataFrame:
        grouped = per_title.join(genres, LINK).groupBy("hour_start", "genre")
        return grouped.agg(
            total("verdict_count"),
            ratio_of_sums("fresh_count", "verdict_count").alias("fresh_share"),
        )

    return outlet.derived_upserts(
        "fresh_share_by_genre",
        _with_window_bounds(title_counts, start="hour_start"),
        tally_key=["hour_start", LINK],
        derive=aggregate_by_genre,
        key=["hour_start", "genre"],
    )


def trending_titles(
    messages: DataFrame,
    outlet: Outlet,
    catalog: DataFrame,
    period: str = "10 minutes",
    count: int = 5,
    lateness: str | None = None,
) -> LiveTable:
    """Upsert the `count` most reviewed catalog titles per window, breaking ties by link in ascending order."""
    reviews = filter_not_null(_decode_with_watermark(messages, lateness), LINK)
    title_counts = reviews.groupBy(F.window("msg_time", period), LINK).agg(
        review_count()
    )
    titles = materialize(deduplicate_titles(catalog))

    def select_top_titles(per_title: DataFrame) -> DataFrame:
        ranked = top_per_group(
            per_title.join(titles, LINK),
            ["window_start"],
            [F.desc("review_count"), LINK],
            count,
        )
        return ranked.select(
            "window_start", "place", LINK, "movie_title", "review_count"
        )

    return outlet.derived_upserts(
        "trending_titles",
        _with_window_bounds(title_counts, start="window_start"),
        tally_key=["window_start", LINK],
        derive=select_top_titles,
        key=["window_start", "place"],
    )


def publisher_history(messages: DataFrame, outlet: Outlet) -> LiveTable:
    """Snapshot the cumulative top-critic review count per publisher at the end of each hour that has messages.

    Snapshots are keyed by hour rather than by micro-batch, so they are never duplicated, and a late message
    updates every snapshot from its own hour onward.
    """
    # Include non-top-critic messages with a count of 0, since an hour with only those still needs a snapshot.
    publisher = F.when(is_top_critic(), F.col("publisher_name")).alias("publisher_name")
    hourly = decode(messages).groupBy(F.window("msg_time", "1 hour"), publisher)
    counts = _with_window_bounds(
        hourly.agg(F.count_if(is_top_critic()).alias("review_count")),
        end="snapshot_end",
    )
    key = ["snapshot_end", "publisher_name"]
    return outlet.derived_upserts(
        "publisher_history", counts, key, _running_totals, key, cumulative=True
    )


def _running_totals(hourly: DataFrame) -> DataFrame:
    """Compute each publisher's running total and forward-fill it across snapshots until the next change."""
    calendar = hourly.agg(F.sort_array(F.collect_set("snapshot_end")).alias("hours"))
    snapshots = calendar.select(
        F.posexplode("hours").alias("number", "snapshot_end"),
        F.size("hours").alias("limit"),
    )
    window_spec = Window.partitionBy("publisher_name").orderBy("number")
    fill_ranges = (
        hourly.filter(F.col("review_count") > 0)
        .join(snapshots, "snapshot_end")
        .select(
            "publisher_name",
            F.sum("review_count").over(window_spec).alias("review_count"),
            F.sequence(
                "number", F.coalesce(F.lead("number").over(window_spec), "limit") - 1
            ).alias("numbers"),
        )
    )
    forward_filled = fill_ranges.withColumn("number", F.explode("numbers")).join(
        snapshots, "number"
    )
    return forward_filled.select("snapshot_end", "publisher_name", "review_count")


def publisher_sessions(
    messages: DataFrame, outlet: Outlet, silence: timedelta = timedelta(minutes=5)
) -> LiveTable:
    """Sessionize each publisher's messages, splitting on gaps longer than `silence`. Open sessions are included.

    Each micro-batch reads only sessions that end near or after its earliest message, and writes only affected ones.
    """
    reviews = decode(messages).filter(F.col("publisher_name") != "")

    def build_partial_sessions(batch: DataFrame) -> DataFrame:
        # Messages in a window as long as the session gap share a session, so pre-aggregate them to reduce the shuffle.
        gap_window = F.window(
            "msg_time", f"{silence // timedelta(microseconds=1)} microseconds"
        )
        bounds = F.min("msg_time").alias("first_time"), F.max("msg_time").alias(
            "last_time"
        )
        top_critic_count = F.count_if(is_top_critic()).alias("top_critic_reviews")
        return (
            batch.groupBy("publisher_name", gap_window)
            .agg(*bounds, review_count(), top_critic_count)
            .drop("window")
        )

    merge = partial(_merge_sessions, silence)
    key = ["publisher_name", "first_time"]
    table = outlet.merges(
        "publisher_sessions",
        reviews,
        build_partial_sessions,
        merge,
        build_partial_sessions(reviews).schema,
        key,
    )
    return table.viewed(lambda sessions: sessions.filter(F.col("review_count") > 0))


def _merge_sessions(
    silence: timedelta, arrived: DataFrame, earlier: StateLookup
) -> DataFrame:
    """Return the sessions this batch creates, extends or merges. Superseded sessions become zero-count tombstones."""
    cutoff = arrived.agg(F.min("first_time") - silence).scalar()
    recent = earlier(F.col("last_time") >= cutoff).filter(F.col("review_count") > 0)
    combined = arrived.withColumn("is_new", F.lit(True)).unionByName(
        recent.withColumn("is_new", F.lit(False))
    )
    window_spec = Window.partitionBy("publisher_name").orderBy("first_time")
    prev_expiry = (
        F.max("last_time").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + silence
    )
    session_start = F.when(
        prev_expiry.isNull() | (F.col("first_time") > prev_expiry), F.col("first_time")
    )
    sessionized = combined.withColumn("opening", session_start).withColumn(
        "opening", F.max("opening").over(window_spec)
    )
    is_affected = F.bool_or("is_new").over(
        Window.partitionBy("publisher_name", "opening")
    )
    affected = sessionized.withColumn("is_touched", is_affected).filter("is_touched")

    rekeyed = affected.withColumn("first_time", F.col("opening"))
    tombstones = affected.filter("NOT is_new").withColumns(
        dict.fromkeys(["review_count", "top_critic_reviews"], F.lit(0))
    )
    aggs = (
        F.max("last_time").alias("last_time"),
        total("review_count"),
        total("top_critic_reviews"),
    )
    return rekeyed.union(tombstones).groupBy("publisher_name", "first_time").agg(*aggs)


def _decode_with_watermark(messages: DataFrame, lateness: str | None) -> DataFrame:
    reviews = decode(messages)
    return reviews.withWatermark("msg_time", lateness) if lateness else reviews


def _with_window_bounds(windowed: DataFrame, **aliases: str) -> DataFrame:
    """Replace the `window` struct with its `start` field, `end` field or both, using the given aliases."""
    bounds = [F.col("window")[bound].alias(alias) for bound, alias in aliases.items()]
    return windowed.select(*bounds, "*").drop("window")
