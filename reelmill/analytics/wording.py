"""Word and phrase frequencies in user reviews. Review text is never truncated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import filter_not_null
from reelmill.functions.text import word_pairs, words
from reelmill.operators.frequent import frequent_items
from reelmill.operators.skew import ensure_min_parallelism
from reelmill.sources.folders import materialize

# Sentinel token for counting all reviews in the same pass. Words are never empty, so it cannot collide with one.
_ALL_REVIEWS_KEY = ""


def spoiler_words(reviews: DataFrame) -> DataFrame:
    """Count the spoiler and non-spoiler reviews containing each word, and compute lift from the smoothed rates.

    `is_spoiler` must still be a nullable boolean, because reviews with a null flag are excluded from both classes.
    """
    labeled_df = ensure_min_parallelism(
        filter_not_null(reviews, "is_spoiler", "review_text").select(
            "is_spoiler", "review_text"
        )
    )
    tokens = F.array_union(
        words(F.col("review_text")), F.array(F.lit(_ALL_REVIEWS_KEY))
    )
    counts = materialize(
        labeled_df.select("is_spoiler", F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("is_spoiler").alias("spoiler_reviews"),
            F.count_if(~F.col("is_spoiler")).alias("other_reviews"),
        )
    )
    totals = counts.filter(F.col("word") == _ALL_REVIEWS_KEY)
    spoiler_rate, other_rate = (
        (F.col(count_col) + 1) / (totals.select(count_col).scalar() + 2)
        for count_col in ("spoiler_reviews", "other_reviews")
    )
    return counts.filter(F.col("word") != _ALL_REVIEWS_KEY).withColumn(
        "lift", spoiler_rate / other_rate
    )


def approx_frequent_phrases(
    reviews: DataFrame, min_share: float = 0.0002, max_error: float = 0.0001
) -> DataFrame:
    """Find bigrams with a relative frequency of at least `min_share`, estimated to within `max_error` of the total."""
    tokenized_df = ensure_min_parallelism(
        filter_not_null(reviews, "review_text").select("review_text")
    ).select(words(F.col("review_text")).alias("words"))
    bigrams = tokenized_df.select(F.explode(word_pairs(F.col("words"))).alias("phrase"))
    return frequent_items(bigrams, "phrase", min_share, max_error)
