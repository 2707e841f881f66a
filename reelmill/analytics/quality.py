"""Data quality checks for the raw sources and the message feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import total
from reelmill.functions.critics import NOT_TOP, TOP, has_verdict
from reelmill.functions.numbers import decimal_number
from reelmill.functions.rows import fingerprint, nulls_as_empty
from reelmill.ingest.cleaning import is_sparse
from reelmill.ingest.messages import extract_valid_reviews
from reelmill.operators.combine import union_all
from reelmill.operators.records import json_field_types
from reelmill.operators.running import with_preceding_max
from reelmill.schemas import CRITIC_REVIEWS, LINK


def source_quality_report(
    reviews: DataFrame, movies: DataFrame, catalog: DataFrame, critic_reviews: DataFrame
) -> DataFrame:
    """Count the rows that cleaning and reports would silently drop, skip or double-count, per source and rule."""
    bad_rating = F.col("rating").isNotNull() & decimal_number(F.col("rating")).isNull()
    bad_verdict = ~has_verdict().eqNullSafe(True)
    bad_flag = ~F.col("top_critic").isin(TOP, NOT_TOP).eqNullSafe(True)
    return union_all(
        [
            _count_violations(
                "reviews",
                reviews,
                sparse=is_sparse(reviews.columns),
                bad_rating=bad_rating,
            ),
            _count_violations("movies", movies, key="movie_id", bad_rating=bad_rating),
            _count_violations("movie_catalog", catalog, key=LINK),
            _count_violations(
                "critic_reviews",
                critic_reviews,
                bad_verdict=bad_verdict,
                bad_flag=bad_flag,
            ),
        ]
    )


def _count_violations(
    dataset: str, df: DataFrame, key: str | None = None, **rules: Column
) -> DataFrame:
    """Count violations of each rule and duplicate keys (or duplicate rows, if no key is given) in a single pass."""
    if key:
        rules["null_key"] = F.col(key).isNull()
    dedup_key = F.col(key) if key else fingerprint(df.columns)
    flagged = df.select(
        dedup_key.alias("identity"),
        *(condition.alias(rule) for rule, condition in rules.items()),
    )
    duplicate_count = F.count("identity") - F.count_distinct("identity")
    counts = flagged.agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(rule).alias(rule) for rule in rules),
        duplicate_count.alias("repeated_key" if key else "repeated_row"),
    )
    per_rule = counts.unpivot("checked_rows", None, "rule_name", "failed_rows")
    return per_rule.select(
        F.lit(dataset).alias("dataset"), "rule_name", "checked_rows", "failed_rows"
    )


def unmatched_keys(key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return key values found in only one of two named tables, with their row counts. Null keys never match.

    Both tables are counted in a single aggregation instead of two anti-joins.
    """
    left_name, right_name = tables
    keys = union_all(
        df.select(F.lit(name).alias("dataset"), F.col(key).alias("key_value"))
        for name, df in tables.items()
    )
    counts = keys.groupBy("key_value").agg(
        *(F.count_if(F.col("dataset") == name).alias(name) for name in tables)
    )
    unmatched = counts.filter(
        F.col("key_value").isNull() | (F.least(left_name, right_name) == 0)
    )
    per_table = unmatched.unpivot(
        "key_value", [left_name, right_name], "dataset", "row_count"
    )
    return per_table.filter(F.col("row_count") > 0).select(
        "dataset", "key_value", "row_count"
    )


def infer_json_fields(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """List the top-level fields and types in each dataset's JSON lines, with their first and last delivery dates."""
    lines = union_all(
        df.withColumn("dataset", F.lit(name)) for name, df in datasets.items()
    )
    return (
        json_field_types(lines, "line_text")
        .groupBy("dataset", "field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )


def reconcile_feed_with_file(
    critic_reviews: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return per-title review counts for the raw file and the feed, plus the feed's missing and surplus counts."""
    fields = CRITIC_REVIEWS.names

    def fingerprint_reviews(reviews: DataFrame, in_file: bool) -> DataFrame:
        return reviews.select(
            LINK, fingerprint(fields).alias("review"), F.lit(in_file).alias("in_file")
        )

    file_reviews = critic_reviews.select(nulls_as_empty(fields))
    combined = fingerprint_reviews(file_reviews, in_file=True).union(
        fingerprint_reviews(extract_valid_reviews(messages), in_file=False)
    )
    counts = combined.groupBy(LINK, "review").agg(
        F.count_if("in_file").alias("file_count"),
        F.count_if(~F.col("in_file")).alias("feed_count"),
    )
    count_diff = F.col("file_count") - F.col("feed_count")
    return counts.groupBy(LINK).agg(
        total("file_count"),
        total("feed_count"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_count"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_count"),
    )


def feed_lateness_audit(messages: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Report out-of-order and late message counts, maximum lag and missing offset count per topic partition.

    Lag is how far a message's timestamp trails the maximum timestamp at earlier offsets in its partition.
    """
    message_times = messages.select(
        "msg_partition", "msg_offset", F.unix_micros("msg_time").alias("micros")
    )
    with_running_max = with_preceding_max(
        message_times, "msg_partition", "msg_offset", "micros", "latest_before"
    )
    lag_micros = F.greatest(F.col("latest_before") - F.col("micros"), F.lit(0))
    return with_running_max.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"),
        F.count_if(lag_micros > 0).alias("out_of_order_count"),
        F.count_if(lag_micros > late_minutes * 60_000_000).alias("late_count"),
        F.call_function("div", F.max(lag_micros), F.lit(1000)).alias("max_lag_ms"),
        (F.max("msg_offset") - F.min("msg_offset") - F.count("*") + 1).alias(
            "missing_offsets"
        ),
    )
