"""Item-to-item recommendations. Cost scales with the number of reviews; users are never scored against all movies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.analytics.facts import filter_dated_reviews, filter_not_null
from reelmill.models import REVIEW_CUTOFF_YEAR
from reelmill.operators.combine import union_all
from reelmill.operators.ranking import with_global_row_number, top_per_group
from reelmill.operators.skew import lookup_join, repeat_rows
from reelmill.sources.folders import materialize

# User histories are concatenated and split into blocks of this many reviews, to avoid skew from very active users.
BLOCK_REVIEWS = 5_000

# Shrinkage term added to a movie's reviewer count, to down-weight co-occurrences among only a few users.
AUDIENCE_DAMPING = 10


def recommend_movies(
    reviews: DataFrame,
    cutoff_year: int = REVIEW_CUTOFF_YEAR,
    top_k: int = 10,
    window_size: int = 4,
    num_neighbors: int = 10,
) -> DataFrame:
    """Recommend to each user `top_k` movies they have not reviewed, considering only reviews before the cutoff year.

    Each movie in a user's history adds to the scores of its `num_neighbors` neighbors: the movies that most often
    co-occur with it within `window_size` reviews by the same user. Movies are ranked by score, then by popularity.
    For a user with n movies, an unscored movie can only be recommended if it is among the `n + top_k` most popular,
    so the ranking is exact without considering the rest.
    """
    train_reviews = filter_dated_reviews(
        filter_not_null(reviews, "user_id", "movie_id")
    ).filter(F.year("review_day") < cutoff_year)
    interactions = materialize(
        train_reviews.groupBy("user_id", "movie_id").agg(
            F.min("review_day").alias("day")
        )
    )
    reviewer_counts = interactions.groupBy("movie_id").agg(
        F.count("*").alias("audience")
    )
    # Use the popularity rank as the movie key from here on: it is compact and also breaks ties.
    movies = materialize(
        with_global_row_number(
            reviewer_counts, [F.desc("audience"), "movie_id"], "movie"
        )
    )
    history = materialize(
        lookup_join(interactions, movies, "movie_id").drop("movie_id")
    )

    reviewed = history.select("user_id", "movie")
    neighbors = lookup_join(
        reviewed, _find_item_neighbors(history, window_size, num_neighbors), "movie"
    )
    neighbor_scores = neighbors.select(
        "user_id", F.col("companion").alias("movie"), "vote"
    )
    popular_fallback = repeat_rows(
        reviewed.groupBy("user_id").agg((F.count("*") + top_k).alias("movie")), "movie"
    )
    candidate_rows = union_all(
        [neighbor_scores, popular_fallback, reviewed.withColumn("seen", F.lit(1))]
    )
    candidates = candidate_rows.groupBy("user_id", "movie").agg(
        F.sum("vote").alias("score"), F.max("seen").alias("seen")
    )
    top_candidates = top_per_group(
        candidates.filter(F.col("seen").isNull()),
        ["user_id"],
        [F.desc("score"), "movie"],
        top_k,
    )
    recommendations = top_candidates.select("user_id", "place", "movie")
    return lookup_join(recommendations, movies, "movie", costly=True).select(
        "user_id", "place", "movie_id"
    )


def _find_item_neighbors(
    history: DataFrame, window_size: int, num_neighbors: int
) -> DataFrame:
    """Return each movie's top neighbors by co-occurrence. Weights are decimals, so their sums are deterministic."""

    def block_id(offset: int) -> Column:
        return F.floor((F.col("number") + offset) / BLOCK_REVIEWS)

    # Replicate reviews near a block boundary into the adjacent block, so that blocking does not affect the neighbors.
    numbered = with_global_row_number(history, ["user_id", "day", "movie"], "number")
    blocked = numbered.withColumn(
        "block", F.explode(F.sequence(block_id(-window_size), block_id(window_size)))
    )
    user_window = Window.partitionBy("user_id", "block").orderBy("number")
    context_movies = [
        F.lag("movie", offset).over(user_window)
        for offset in range(-window_size, window_size + 1)
        if offset
    ]
    cooccurrences = (
        blocked.withColumn("around", F.array(*context_movies))
        .filter(F.col("block") == block_id(0))
        .select("movie", "audience", F.explode("around").alias("companion"))
        .groupBy("movie", "audience", "companion")
        .count()
    )
    top_neighbors = top_per_group(
        filter_not_null(cooccurrences, "companion"),
        ["movie"],
        [F.desc("count"), "companion"],
        num_neighbors,
    )
    weight = F.col("count") / (F.col("audience") + AUDIENCE_DAMPING)
    return top_neighbors.select(
        "movie", "companion", weight.cast("decimal(8, 7)").alias("vote")
    )
