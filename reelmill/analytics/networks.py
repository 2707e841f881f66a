"""Graph analytics on the user-movie, critic-title and critic-publisher bipartite graphs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.critics import critic_votes
from reelmill.analytics.facts import filter_not_null, filter_rated_reviews, total
from reelmill.operators.bipartite import NodeSet, run_alternating_updates
from reelmill.operators.components import connected_components
from reelmill.operators.overlap import Overlaps
from reelmill.operators.skew import lookup_join
from reelmill.schemas import LINK
from reelmill.sources.folders import materialize


def similar_movies(
    reviews: DataFrame, top_n: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each movie's `top_n` nearest neighbours by cosine similarity of their reviewer sets."""
    user_movies = filter_not_null(reviews, "user_id", "movie_id").select(
        "user_id", "movie_id"
    )
    return (
        Overlaps(user_movies, min_shared)
        .nearest(top_n)
        .select("item", "place", "neighbour", "shared", "similarity")
        .toDF("movie_id", "place", "similar_movie_id", "shared_users", "similarity")
    )


def movies_liked_together(
    reviews: DataFrame, min_rating: float = 8, min_users: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or three highly rated movies; `lift` is observed over expected support."""
    likes = filter_rated_reviews(
        filter_not_null(reviews, "user_id", "movie_id")
    ).filter(F.col("rating") >= min_rating)
    overlaps = Overlaps(likes.select("user_id", "movie_id"), min_users)
    total_users = F.col("users")
    expected_support = F.aggregate(
        "items",
        total_users.cast("double"),
        lambda acc, movie: acc * movie["size"] / total_users,
    )
    return (
        overlaps.frequent_sets()
        .withColumn("users", overlaps.member_count())
        .select(
            *(
                F.get("items", index)["item"].alias(f"movie_{suffix}")
                for index, suffix in enumerate("abc")
            ),
            F.col("shared").alias("user_count"),
            (F.col("shared") / expected_support).alias("lift"),
        )
    )


@dataclass(frozen=True)
class RatingEffects:
    """Baseline rating model: global `mean` + movie effect + user bias.

    Movie effects and user biases are each estimated as the mean residual given the other. Both are regularized
    towards 0 by adding `damping` pseudo-observations with zero residual.
    """

    ratings: DataFrame
    mean: float | None
    damping: float

    @classmethod
    def of(cls, df: DataFrame, damping: float = 5) -> "RatingEffects":
        """Create a model from a materialized DataFrame in which every row has a movie, user and numeric rating."""
        ratings = df.select("movie_id", "user_id", "rating")
        return cls(ratings, ratings.agg(F.avg("rating")).first()[0], damping)

    def movie_effects(
        self, iterations: int, tolerance: float | None = None
    ) -> DataFrame:
        """Alternately fit effects and biases, starting from zero bias. Return `movie_id` and its effect as `value`."""
        node_sets = self._side("movie_id"), self._side("user_id")
        return run_alternating_updates(
            self.ratings, *node_sets, F.lit(0.0), iterations, tolerance=tolerance
        )

    def user_biases(self, movie_effects: DataFrame) -> DataFrame:
        """Estimate user biases given the movie effects. Return `user_id` and its bias as `value`."""
        per_user = lookup_join(self.ratings, movie_effects, "movie_id").groupBy(
            "user_id"
        )
        return per_user.agg(self._side("user_id").update.alias("value"))

    def _side(self, key: str) -> NodeSet:
        residual = F.col("rating") - F.lit(self.mean) - F.col("value")
        return NodeSet(key, F.sum(residual) / (F.count("*") + self.damping))


def bias_adjusted_movie_ratings(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each movie's raw mean rating and its rating adjusted for user bias."""
    ratings = filter_rated_reviews(
        filter_not_null(reviews, "movie_id", "user_id")
    ).select("movie_id", "user_id", "rating")
    model = RatingEffects.of(materialize(ratings))
    raw_stats = model.ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    with_effects = raw_stats.join(model.movie_effects(iterations), "movie_id")
    return with_effects.select(
        *raw_stats.columns,
        (F.lit(model.mean) + F.col("value")).alias("adjusted_rating"),
    )


def movie_centrality(
    reviews: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each movie's distinct reviewer count and its PageRank score in the user-movie graph."""
    edges = materialize(
        filter_not_null(reviews, "movie_id", "user_id")
        .select("movie_id", "user_id")
        .distinct()
    )
    # A node's value is its per-edge contribution: its score divided by its degree.
    contribution = ((1 - damping) + damping * F.sum("value")) / F.count("*")
    node_values = run_alternating_updates(
        edges,
        NodeSet("movie_id", contribution),
        NodeSet("user_id", contribution),
        1 / F.count("*"),
        iterations,
    )
    degrees = edges.groupBy("movie_id").agg(F.count("*").alias("reviewer_count"))
    centrality = F.col("value") * F.col("reviewer_count")
    return degrees.join(node_values, "movie_id").select(
        *degrees.columns, centrality.alias("centrality")
    )


def weighted_critic_consensus(
    critic_reviews: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each title's unweighted and weighted approval. Critics closer to the consensus get more weight."""
    votes = materialize(critic_votes(critic_reviews))
    vote, value = F.col("vote"), F.col("value")
    title_nodes = NodeSet(LINK, F.sum(vote * value) / F.sum(value))
    # Weight critics by inverse mean squared error, smoothed with four pseudo-votes that each have an error of 0.5.
    critic_nodes = NodeSet(
        "critic_name", (F.count("*") + 4) / (F.sum((vote - value) * (vote - value)) + 1)
    )
    weighted = run_alternating_updates(
        votes, title_nodes, critic_nodes, F.lit(1.0), iterations
    )
    unweighted = votes.groupBy(LINK).agg(
        F.count("*").alias("critic_count"), F.avg(vote).alias("plain_share")
    )
    return unweighted.join(weighted.withColumnRenamed("value", "consensus"), LINK)


def critic_publisher_networks(critic_reviews: DataFrame) -> DataFrame:
    """Find connected components of publishers that share critics, each labelled with its minimum publisher name.

    Each critic's publishers are linked to one representative publisher, `home`. This yields the same components
    as linking every pair, and counts each critic exactly once.
    """
    valid_reviews = critic_reviews.filter(
        (F.col("critic_name") != "") & (F.col("publisher_name") != "")
    )
    critic_publishers = materialize(
        valid_reviews.select("critic_name", "publisher_name").distinct()
    )
    home_publishers = critic_publishers.groupBy("critic_name").agg(
        F.min("publisher_name").alias("home")
    )
    edges = materialize(
        lookup_join(critic_publishers, home_publishers, "critic_name")
        .groupBy("publisher_name", "home")
        .count()
    )
    home_critic_count = F.when(F.col("publisher_name") == F.col("home"), F.col("count"))
    publishers = edges.groupBy("publisher_name").agg(
        F.sum(home_critic_count).alias("critic_count")
    )
    components = connected_components(
        edges.select("publisher_name", "home")
    ).withColumnRenamed("node", "publisher_name")
    networks = (
        components.join(publishers, "publisher_name")
        .groupBy("component")
        .agg(
            F.min("publisher_name").alias("network"),
            F.count("*").alias("publisher_count"),
            total("critic_count"),
        )
    )
    return lookup_join(components, networks, "component").drop("component")
