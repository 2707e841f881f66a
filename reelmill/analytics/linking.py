"""Record linkage between user-reviewed movies and critic catalog titles, which have no common join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    filter_not_null,
    filter_rated_reviews,
    verdicts_per_title,
)
from reelmill.functions.dates import iso_date
from reelmill.functions.durations import lenient_minutes
from reelmill.functions.numbers import decimal_number, share_of
from reelmill.functions.rows import evaluate_once
from reelmill.schemas import LINK
from reelmill.sources.folders import materialize


def match_movies_to_catalog(
    movies: DataFrame, catalog: DataFrame, tolerance: int = 2
) -> DataFrame:
    """Match movies to titles with the same release date and genres, and a runtime within `tolerance` minutes.

    Each title is exploded into one row per integer runtime within the tolerance. This turns the range join into an
    equi-join that needs no post-filtering. `one_to_one` flags pairs where neither side has another match.
    """
    movie_keys = _extract_match_keys(
        movies,
        "movie_id",
        "release_date",
        F.col("genre"),
        lenient_minutes(F.col("duration")),
    )
    title_keys = _extract_match_keys(
        catalog,
        LINK,
        "original_release_date",
        F.split("genres", ","),
        decimal_number(F.col("runtime")),
    )
    candidate_runtimes = F.array(
        *(F.rint("minutes") + offset for offset in range(-tolerance, tolerance + 1))
    )
    valid_runtimes = F.filter(
        candidate_runtimes,
        lambda runtime: F.abs(runtime - F.col("minutes")) <= tolerance,
    )
    exploded_titles = title_keys.withColumn("minutes", F.explode(valid_runtimes))
    matches = materialize(
        movie_keys.join(exploded_titles, ["day", "genres", "minutes"])
        .select("movie_id", LINK)
        .distinct()
    )

    def get_unique_matches(key: str, other_key: str) -> DataFrame:
        match_counts = matches.groupBy(key).agg(
            F.min(other_key).alias(other_key), F.count("*").alias("partners")
        )
        return match_counts.filter(F.col("partners") == 1).select(*matches.columns)

    one_to_one = get_unique_matches("movie_id", LINK).join(
        get_unique_matches(LINK, "movie_id"), matches.columns, "left_semi"
    )
    return matches.join(
        one_to_one.withColumn("one_to_one", F.lit(True)), matches.columns, "left"
    ).fillna(False)


def user_vs_critic_by_movie(
    reviews: DataFrame,
    movies: DataFrame,
    critic_reviews: DataFrame,
    catalog: DataFrame,
    like_threshold: float = 7,
) -> DataFrame:
    """Compare user and critic approval for each one-to-one match that has both ratings and verdicts.

    `liked_share` is the fraction of ratings at or above `like_threshold`; `gap` is that share minus the Fresh share.
    """
    user_stats = (
        filter_rated_reviews(reviews)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            share_of(F.col("rating") >= like_threshold).alias("liked_share"),
        )
    )
    fresh_share = (F.col("fresh_count") / F.col("verdict_count")).alias("fresh_share")
    critic_stats = verdicts_per_title(critic_reviews).select(
        LINK, "verdict_count", fresh_share
    )
    matches = (
        match_movies_to_catalog(movies, catalog).filter("one_to_one").drop("one_to_one")
    )
    joined = matches.join(critic_stats, LINK).join(user_stats, "movie_id")
    return joined.withColumn("gap", F.col("liked_share") - F.col("fresh_share"))


def _extract_match_keys(
    df: DataFrame, key: str, date_col: str, genres: Column, minutes: Column
) -> DataFrame:
    """Return the distinct valid combinations of key, release `day`, normalized `genres` and runtime in `minutes`."""
    genre_names = F.filter(
        F.transform(genres, lambda genre: F.lower(F.trim(genre))),
        lambda genre: genre != "",
    )
    match_fields = F.struct(
        iso_date(F.col(date_col)).alias("day"),
        F.sort_array(F.array_distinct(genre_names)).alias("genres"),
        minutes.cast("double").alias("minutes"),
    )
    match_keys = (
        filter_not_null(df, key)
        .select(key, evaluate_once(match_fields).alias("traits"))
        .select(key, "traits.*")
    )
    return (
        filter_not_null(match_keys, "day", "minutes")
        .filter(F.size("genres") > 0)
        .distinct()
    )
