"""Reports on the raw critic reviews: scores, titles, publishers, critics and directors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import filter_not_null, total, verdicts_per_title
from reelmill.functions.critics import (
    has_verdict,
    is_fresh,
    is_top_critic,
    score_kind,
    unit_score,
)
from reelmill.functions.numbers import decimal_number, share_of
from reelmill.functions.text import comma_list
from reelmill.operators.skew import lookup_join
from reelmill.schemas import LINK
from reelmill.sources.folders import materialize


def normalize_critic_scores(critic_reviews: DataFrame) -> DataFrame:
    """Classify each review's score format and normalize fractions and letter grades to a 0-1 scale."""
    score = F.col("review_score")
    return critic_reviews.select(
        LINK,
        "critic_name",
        score,
        score_kind(score).alias("score_kind"),
        unit_score(score).alias("score"),
    )


def audience_vs_critics(critic_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare approval rates of all critics, top critics and the audience for each catalog title with a verdict."""
    critic_stats = (
        critic_reviews.filter(has_verdict())
        .groupBy(LINK)
        .agg(
            F.count("*").alias("verdict_count"),
            share_of(is_fresh()).alias("fresh_share"),
            share_of(F.when(is_top_critic(), is_fresh())).alias("top_fresh_share"),
        )
    )
    titles = catalog.groupBy(LINK).agg(
        F.min("movie_title").alias("movie_title"),
        (F.avg(decimal_number(F.col("audience_rating"))) / 100).alias("audience_share"),
    )
    return titles.join(critic_stats, LINK).select(
        LINK,
        "movie_title",
        "verdict_count",
        "fresh_share",
        "top_fresh_share",
        "audience_share",
    )


def publisher_scorecard(critic_reviews: DataFrame) -> DataFrame:
    """Return each publisher's review count, distinct critic, top critic and title counts, and Fresh verdict share."""
    return critic_reviews.groupBy("publisher_name").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("critic_name").alias("critic_count"),
        F.count_distinct(F.when(is_top_critic(), F.col("critic_name"))).alias(
            "top_critic_count"
        ),
        F.count_distinct(LINK).alias("title_count"),
        share_of(F.when(has_verdict(), is_fresh())).alias("fresh_share"),
    )


def critic_votes(critic_reviews: DataFrame) -> DataFrame:
    """Aggregate verdicts to one row per critic and title, where `vote` is the fraction that are Fresh."""
    verdicts = filter_not_null(critic_reviews, LINK, "critic_name").filter(
        has_verdict()
    )
    return verdicts.groupBy(LINK, "critic_name").agg(share_of(is_fresh()).alias("vote"))


def critic_agreement(critic_reviews: DataFrame) -> DataFrame:
    """Compute how often each critic agrees with a strict majority of the other critics on the same title.

    A critic with conflicting verdicts on a title is excluded for that title. Votes are encoded as +1 and -1, so the
    others' majority is the sign of the title's vote sum minus the critic's own vote. This avoids a pairwise self-join.
    """
    consistent_votes = critic_votes(critic_reviews).filter(F.col("vote").isin(0.0, 1.0))
    votes = materialize(
        consistent_votes.withColumn("vote", (2 * F.col("vote") - 1).cast("int"))
    )
    margins = votes.groupBy(LINK).agg(F.sum("vote").alias("margin"))
    net_agreement = (F.col("margin") - F.col("vote")) * F.col("vote")
    counts = (
        lookup_join(votes, margins, LINK)
        .groupBy("critic_name")
        .agg(
            F.count("*").alias("vote_count"),
            F.count_if(net_agreement != 0).alias("compared_count"),
            F.count_if(net_agreement > 0).alias("agreed_count"),
        )
    )
    return counts.withColumn(
        "agreement", F.try_divide("agreed_count", "compared_count")
    )


def director_track_record(critic_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each director's title and verdict counts, mean Fresh share across titles, and top-ranked title.

    Titles are ranked by Fresh share. Ties are broken by highest verdict count, then by link in ascending order.
    """
    director = F.explode(comma_list(F.col("directors"))).alias("director")
    director_titles = filter_not_null(catalog, LINK).select(LINK, director).distinct()
    fresh_share = F.col("fresh_count") / F.col("verdict_count")
    sort_key = F.when(
        fresh_share.isNotNull(), F.struct(-fresh_share, -F.col("verdict_count"), LINK)
    )
    return (
        lookup_join(director_titles, verdicts_per_title(critic_reviews), LINK, "left")
        .groupBy("director")
        .agg(
            F.count("*").alias("title_count"),
            total("verdict_count"),
            F.avg(fresh_share).alias("avg_fresh_share"),
            F.min(sort_key)[LINK].alias("best_link"),
        )
    )
