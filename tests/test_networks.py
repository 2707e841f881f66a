"""Compare the iterative scoring algorithms with pure Python reference implementations."""

from collections import defaultdict
from statistics import fmean

import pytest

from reelmill.plans import audience, critics
from tests.comparing import assert_same_rows, sql_rows


@pytest.fixture(params=["odd_data", "small_data"])
def data(request):
    return request.getfixturevalue(request.param)


def build_adjacency_lists(edges):
    """Return the left and right adjacency lists, each mapping a node to its (neighbour, edge value) pairs."""
    left, right = defaultdict(list), defaultdict(list)
    for left_node, right_node, value in edges:
        left[left_node].append((right_node, value))
        right[right_node].append((left_node, value))
    return left, right


def test_bias_adjusted_ratings(spark, data):
    reviews = sql_rows(data, "SELECT movie_id, user_id, score FROM {{kept_reviews}}")
    ratings = [row for row in reviews if None not in row]
    mean, (movies, users) = fmean(row[2] for row in ratings), build_adjacency_lists(
        ratings
    )
    user_bias = dict.fromkeys(users, 0)
    for _ in range(10):
        movie_bias = {
            m: sum(r - mean - user_bias[u] for u, r in edges) / (len(edges) + 5)
            for m, edges in movies.items()
        }
        user_bias = {
            u: sum(r - mean - movie_bias[m] for m, r in edges) / (len(edges) + 5)
            for u, edges in users.items()
        }
    expected = [
        (m, len(edges), fmean(r for _, r in edges), mean + movie_bias[m])
        for m, edges in movies.items()
    ]
    assert_same_rows(audience.bias_adjusted_movie_ratings(spark, data), expected)


def test_centrality(spark, data):
    pairs = sql_rows(data, "SELECT DISTINCT movie_id, user_id, 1 FROM {{kept_reviews}}")
    movies, users = build_adjacency_lists(row for row in pairs if None not in row)
    user_rank = dict.fromkeys(users, 1)
    for _ in range(10):
        movie_rank = {
            m: 0.15 + 0.85 * sum(user_rank[u] / len(users[u]) for u, _ in edges)
            for m, edges in movies.items()
        }
        user_rank = {
            u: 0.15 + 0.85 * sum(movie_rank[m] / len(movies[m]) for m, _ in edges)
            for u, edges in users.items()
        }
    assert_same_rows(
        audience.movie_centrality(spark, data),
        [(m, len(movies[m]), movie_rank[m]) for m in movies],
    )


def test_weighted_consensus(spark, data):
    rows = sql_rows(
        data,
        "SELECT rotten_tomatoes_link, critic_name, avg(fresh) FROM {{verdicts}} GROUP BY ALL",
    )
    title_votes, critic_votes = build_adjacency_lists(
        row for row in rows if None not in row
    )
    weights = dict.fromkeys(critic_votes, 1)
    for _ in range(10):
        consensus = {
            t: sum(weights[c] * v for c, v in votes) / sum(weights[c] for c, _ in votes)
            for t, votes in title_votes.items()
        }
        weights = {
            c: (len(votes) + 4) / (sum((v - consensus[t]) ** 2 for t, v in votes) + 1)
            for c, votes in critic_votes.items()
        }
    expected = [
        (t, len(votes), fmean(v for _, v in votes), consensus[t])
        for t, votes in title_votes.items()
    ]
    assert_same_rows(critics.weighted_critic_consensus(spark, data), expected)
