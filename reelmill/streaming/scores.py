"""Current critic score per title, combining historical reviews with the live stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.analytics.facts import deduplicate_titles, total
from reelmill.functions.critics import has_verdict, is_fresh
from reelmill.functions.rows import fingerprint, nulls_as_empty
from reelmill.operators.combine import union_all
from reelmill.schemas import CRITIC_REVIEWS, LINK
from reelmill.sources import folders
from reelmill.sources.tables import overwrite_table
from reelmill.streaming.outlet import StateLookup, LiveTable, Outlet
from reelmill.streaming.tracking import decode_and_deduplicate

_COUNT_COLUMNS = ("history_count", "history_fresh", "live_count", "live_fresh")


def title_scores(
    messages: DataFrame, outlet: Outlet, critic_reviews: DataFrame, catalog: DataFrame
) -> LiveTable:
    """Maintain each title's Fresh share over historical and streamed reviews, deduplicated across both sources.

    The first run stores the historical scores and a digest of each historical review. Each micro-batch then adds
    only reviews not yet seen in either source, and writes only the affected titles.
    """
    name, spark = "title_scores", outlet.spark
    normalized = critic_reviews.select(nulls_as_empty(CRITIC_REVIEWS.names))
    history = _select_valid_verdicts(
        normalized.withColumn("digest", fingerprint(CRITIC_REVIEWS.names))
    ).distinct()
    titles = folders.materialize(deduplicate_titles(catalog))
    if not folders.is_committed(spark, outlet.path(name)):
        stored_history = overwrite_table(history, outlet.path(f"{name}_history"))
        overwrite_table(
            _tally(stored_history, "history").join(titles, LINK, "left"),
            outlet.path(name),
        )
    history_digests = (
        spark.read.schema(history.schema)
        .parquet(outlet.path(f"{name}_history"))
        .select("digest")
    )

    def merge_batch(batch: DataFrame, lookup_state: StateLookup) -> DataFrame:
        # Semi-join the large tables with the batch so they are scanned but not shuffled, as long as the batch is small.
        seen_digests = history_digests.join(batch, "digest", "left_semi")
        new_counts = _tally(batch.join(seen_digests, "digest", "left_anti"), "live")
        existing_counts = lookup_state(F.lit(True)).join(batch, LINK, "left_semi")
        combined = union_all(
            [existing_counts, new_counts.withColumn("added", F.lit(True))]
        )
        updated = (
            combined.groupBy(LINK)
            .agg(*map(total, _COUNT_COLUMNS), F.bool_or("added").alias("added"))
            .filter("added")
        )
        return updated.join(titles.join(batch, LINK, "left_semi"), LINK, "left")

    schema = StructType.fromDDL(
        f"{LINK} string, movie_title string, {', '.join(f'{column} long' for column in _COUNT_COLUMNS)}"
    )
    reviews = _select_valid_verdicts(decode_and_deduplicate(messages))
    return outlet.merges(
        name, reviews, lambda batch: batch, merge_batch, schema, [LINK]
    ).viewed(_with_fresh_shares)


def _select_valid_verdicts(reviews: DataFrame) -> DataFrame:
    return reviews.filter((F.col(LINK) != "") & has_verdict()).select(
        LINK, "review_type", "digest"
    )


def _tally(verdicts: DataFrame, prefix: str) -> DataFrame:
    aggs = F.count("*").alias(f"{prefix}_count"), F.count_if(is_fresh()).alias(
        f"{prefix}_fresh"
    )
    return verdicts.groupBy(LINK).agg(*aggs)


def _with_fresh_shares(scores: DataFrame) -> DataFrame:
    history_count, history_fresh, live_count, live_fresh = map(F.col, _COUNT_COLUMNS)
    return scores.fillna(0, _COUNT_COLUMNS).select(
        LINK,
        "movie_title",
        history_count,
        live_count,
        F.try_divide(history_fresh, history_count).alias("history_share"),
        ((history_fresh + live_fresh) / (history_count + live_count)).alias(
            "fresh_share"
        ),
    )
