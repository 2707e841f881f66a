"""Test approximate aggregations against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from reelmill.plans import audience, streams
from tests.comparing import collect_rows, sql_rows


@pytest.fixture(params=["odd_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(
    estimated: list[tuple], exact: list[tuple], num_estimate_columns: int = 1
):
    """Assert that the leading columns match and the trailing estimates are within 4% of the exact counts."""
    estimated_by_key, exact_by_key = (
        {row[:-num_estimate_columns]: row[-num_estimate_columns:] for row in rows}
        for rows in (estimated, exact)
    )
    assert estimated_by_key.keys() == exact_by_key.keys() and len(estimated) == len(
        exact
    )
    for key, counts in exact_by_key.items():
        assert all(
            abs(estimate - count) <= 0.04 * count
            for estimate, count in zip(estimated_by_key[key], counts)
        ), key


def test_distinct_users_per_movie(spark, data):
    exact_sql = "SELECT movie_id, count(*), count(DISTINCT user_id) FROM {{kept_reviews}} WHERE movie_id NOTNULL GROUP BY 1"
    assert_estimates_close(
        collect_rows(audience.approx_reviewers_per_movie(spark, data)),
        sql_rows(data, exact_sql),
    )


def test_genre_reach(spark, data):
    exact_sql = """SELECT genre, year(review_day) AS y, count(*), count(DISTINCT user_id)
               FROM {{kept_reviews}} JOIN {{movie_genres}} USING (movie_id)
               WHERE review_day NOTNULL AND user_id NOTNULL GROUP BY genre, ROLLUP (y)"""
    assert_estimates_close(
        collect_rows(audience.approx_genre_reach(spark, data)),
        sql_rows(data, exact_sql),
    )


def test_active_critics_and_titles(spark, data):
    exact_sql = """SELECT time_bucket(INTERVAL 10 MINUTE, msg_time), count(*), count(DISTINCT nullif(critic_name, '')),
                      count(DISTINCT nullif(rotten_tomatoes_link, ''))
               FROM {{unpacked_messages}} GROUP BY 1"""
    assert_estimates_close(
        collect_rows(streams.stream_approx_active_critics(spark, data)),
        sql_rows(data, exact_sql),
        2,
    )


def test_length_quantiles(spark, data):
    lengths_by_group = defaultdict(list)
    exact_sql = "SELECT year(review_day), spoiler, len(review_text) AS n FROM {{kept_reviews}} WHERE n NOTNULL ORDER BY n"
    for year, is_spoiler, length in sql_rows(data, exact_sql):
        lengths_by_group[year, is_spoiler].append(length)
    estimated = collect_rows(audience.approx_review_length_quantiles(spark, data))
    assert {row[:3] for row in estimated} == {
        (*group, len(lengths)) for group, lengths in lengths_by_group.items()
    }
    for year, is_spoiler, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            rank_tolerance = 0.001 * count + 1
            min_rank = max(1, math.ceil(probability * count - rank_tolerance))
            max_rank = math.floor(probability * count + rank_tolerance)
            assert (
                estimate in lengths_by_group[year, is_spoiler][min_rank - 1 : max_rank]
            )


def test_frequent_phrases(spark, data):
    exact_counts = Counter()
    for (matches,) in sql_rows(
        data, r"SELECT regexp_extract_all(review_text, '\pL+') FROM {{kept_reviews}}"
    ):
        words = [word.lower() for word in matches or []]
        exact_counts.update(map(" ".join, zip(words, words[1:])))
    total = exact_counts.total()
    estimated_counts = dict(collect_rows(audience.approx_frequent_phrases(spark, data)))
    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.0002 * total
    } <= set(estimated_counts)
    assert all(exact_counts[phrase] >= 0.0001 * total for phrase in estimated_counts)
    assert all(
        abs(estimate - exact_counts[phrase]) <= 0.0001 * total
        for phrase, estimate in estimated_counts.items()
    )
