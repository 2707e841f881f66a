"""Audience segmentation: cluster users by the genres they review."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.facts import filter_not_null, movie_genres
from reelmill.models.linear import training_set
from reelmill.models.vectors import materialize_vectors, sparse_features
from reelmill.operators.combine import run_concurrently
from reelmill.operators.ranking import with_global_row_number
from reelmill.operators.skew import lookup_join
from reelmill.sources.folders import Scratch

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def build_genre_profiles(
    reviews: DataFrame, movies: DataFrame, min_movies: int
) -> DataFrame:
    """Return each user's `movie_count` and a `features` vector with the fraction of those movies in each genre.

    Only movies with a genre are counted, and users with fewer than `min_movies` of them are excluded.
    """
    with Scratch(reviews.sparkSession) as scratch:
        movie_genre_pairs = scratch.store(movie_genres(movies))
        genres = scratch.store(
            with_global_row_number(
                movie_genre_pairs.select("genre").distinct(), ["genre"], "number"
            )
        )
        by_movie = lookup_join(movie_genre_pairs, genres, "genre").groupBy("movie_id")
        movie_genre_ids = by_movie.agg(F.collect_list("number").alias("numbers"))
        reviewed = scratch.store(
            filter_not_null(reviews, "user_id", "movie_id")
            .select("user_id", "movie_id")
            .distinct()
        )
        exploded_genres = F.posexplode("numbers").alias("place", "number")
        user_genres = lookup_join(reviewed, movie_genre_ids, "movie_id").select(
            "user_id", exploded_genres
        )
        # Only a movie's first genre contributes to `movie_count`, so that each movie is counted once.
        genre_counts = user_genres.groupBy("user_id", "number").agg(
            F.count("*").alias("movies"),
            F.count_if(F.col("place") == 0).alias("firsts"),
        )
        with_totals = genre_counts.withColumn(
            "movie_count", F.sum("firsts").over(Window.partitionBy("user_id"))
        )
        profile = sparse_features(
            F.col("number") - 1, F.col("movies") / F.col("movie_count"), genres.count()
        )
        active_users = with_totals.filter(F.col("movie_count") >= min_movies).groupBy(
            "user_id", "movie_count"
        )
        return materialize_vectors(active_users.agg(profile))


def cluster_users_by_genre(
    reviews: DataFrame, movies: DataFrame, num_segments: int = 6, min_movies: int = 5
) -> DataFrame:
    """Cluster active users by genre profile, returning `user_id`, `movie_count` and a zero-based `segment`."""
    profiles = build_genre_profiles(reviews, movies, min_movies)
    min_hash, max_hash = profiles.agg(
        F.min(F.xxhash64("features")), F.max(F.xxhash64("features"))
    ).first()
    if min_hash == max_hash:
        return profiles.select("user_id", "movie_count", F.lit(0).alias("segment"))
    with training_set(profiles.select("features")) as (train_df, _):
        models = run_concurrently(
            profiles.sparkSession,
            lambda seed: KMeans(k=num_segments, seed=seed).fit(train_df),
            SEEDS,
        )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select(
        "user_id", "movie_count", F.col("prediction").alias("segment")
    )
