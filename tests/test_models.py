"""Test model accuracy on held-out data and model behavior on small inputs with known results."""

import math
import random
from itertools import islice
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from reelmill.models import recommendations
from reelmill.plans import streams
from reelmill.session import SHUFFLE_PARTITIONS, setting
from tests.building import (
    add_rows,
    make_critic_review,
    make_messages,
    make_review,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, sql_rows

CUTOFF_DATE = "1 January 2022"


def area_under_curve(labels_and_scores: list[tuple[bool, float]]) -> float:
    ranks = pd.Series([score for _, score in labels_and_scores]).rank()
    positive_ranks = [
        rank for rank, (label, _) in zip(ranks, labels_and_scores) if label
    ]
    return (fmean(positive_ranks) - (len(positive_ranks) + 1) / 2) / (
        len(labels_and_scores) - len(positive_ranks)
    )


def error_relative_to_baseline(rows: list[tuple], mean_rating: float) -> float:
    """Return the RMSE relative to always predicting the mean. Each row must end with (rating, prediction)."""
    assert all(1 <= row[-1] <= 10 for row in rows)
    rating_pairs = [row[-2:] for row in rows if row[-2] is not None]
    actual, predicted = zip(*rating_pairs)
    return math.dist(actual, predicted) / math.dist(actual, [mean_rating] * len(actual))


def test_recommendations_with_user_skew_are_independent_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(6)
    interactions = [
        *((movie_index, "hub") for movie_index in range(12_000)),
        *((rng.randrange(12_000), n % 60) for n in range(300)),
    ]
    reviews_df = table(
        spark,
        "reviews",
        [
            make_review(f"m{movie_index}", f"u{user}")
            for movie_index, user in interactions
        ],
    )
    results = []
    for num_partitions, block_size in ((4, 1_000_000), (16, 7)):
        monkeypatch.setattr(recommendations, "BLOCK_REVIEWS", block_size)
        with setting(spark, SHUFFLE_PARTITIONS, str(num_partitions)):
            results.append(collect_rows(recommendations.recommend_movies(reviews_df)))
    assert_same_rows(*results)


def test_stream_verdict_scoring_meets_auc_threshold(spark, small_data):
    scored_rows = collect_rows(streams.stream_verdict_scoring(spark, small_data))
    expected_sql = """SELECT msg_partition, msg_offset, review_type, review_date FROM {{unpacked_messages}}
                   WHERE review_content <> ''"""
    assert_same_rows(
        [row[:-1] for row in scored_rows], sql_rows(small_data, expected_sql)
    )
    held_out_rows = [
        row
        for row in scored_rows
        if row[2] in ("Fresh", "Rotten") and "2022" <= (row[3] or "") < "3000"
    ]
    assert (
        area_under_curve([(row[2] == "Fresh", row[4]) for row in held_out_rows]) > 0.75
    )


def test_restarted_stream_reuses_trained_model(spark, tmp_path):
    training_reviews = [
        make_critic_review(review_content="superb"),
        make_critic_review(review_type="Rotten", review_content="dull"),
    ] * 10
    events = [(0, make_critic_review(review_content="Superb!"))]
    data_dir = write_tables(
        tmp_path / "data",
        critic_reviews=training_reviews,
        critic_messages=make_messages([*events, (1, b"junk")]),
    )
    streams.stream_verdict_scoring(spark, data_dir, str(tmp_path))
    add_rows(
        data_dir,
        "critic_reviews",
        [make_critic_review(review_type="Rotten", review_content="superb")] * 100,
    )
    add_rows(data_dir, "critic_messages", make_messages(events, first_offset=2))
    score_before, score_after = (
        row.fresh_score
        for row in streams.stream_verdict_scoring(
            spark, data_dir, str(tmp_path)
        ).collect()
    )
    assert score_before == score_after > 0.5
