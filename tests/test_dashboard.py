"""Test the dashboard reports on a dataset small enough to verify by hand."""

import pytest

from reelmill.analytics import dashboard
from reelmill.lake.publishing import REPORTS, publish_reports
from reelmill.lake.zones import CleanedZone
from reelmill.sources.stores import open_store
from tests.building import make_movie, make_review, table
from tests.comparing import assert_same_rows, scanned_columns
from tests.odd_rows import EDGE_CASE_TABLES
from tests.watching import written_plans

REVIEWS = [
    make_review("m1", "u1", "10", True),
    make_review("m1", "u2", "9", False),
    make_review("m1", "u1", "2", False),
    make_review("m2", "u3", "6", None),
    make_review("m2", "u1", None, True),
    make_review("m9", "u2", "4", False),
    make_review("m3", None, "8", None),
    make_review("m3", None, None, None),
]
MOVIES = [
    make_movie("m1", ["Drama", "Crime"], "2h 22min", "9.0", "1994-10-14"),
    make_movie("m2", ["Drama"], "1h 30min", "7.0", "1994"),
    make_movie("m3", [], "2h", "5.0", "2001-05"),
    make_movie("m4", ["Comedy"], "45min", "6.0", None),
    make_movie("m5", ["Comedy"], "2h 16min", "8.0", "2001-01-02"),
]
EXPECTED = {
    "spoiler_share": [(2 / 7,)],
    "rating_by_spoiler": [(0, 5.8), (1, 10.0)],
    "user_activity": [("u1", 3)] * 3 + [("u2", 2)] * 2 + [("u3", 1), (None, 0)],
    "rating_extremes": [
        ("m1", 2.0, 2.0, "10", "2"),
        ("m1", 2.0, 9.0, "10", "9"),
        ("m1", 2.0, 10.0, "10", "10"),
        ("m2", None, None, None, None),
        ("m2", 6.0, 6.0, "6", "6"),
        ("m3", 8.0, 8.0, "8", "8"),
        ("m9", 4.0, 4.0, "4", "4"),
    ],
    "reviews_per_movie": [
        ("m1", 7.0, 3),
        ("m2", 6.0, 2),
        ("m3", 8.0, 1),
        ("m9", 4.0, 1),
    ],
    "rating_by_year": [(None, 6.0), (1994, 8.0), (2001, 6.5)],
    "rating_by_duration": [(150, 8.5), (90, 7.0)],
    "rating_by_genre": [("Comedy", 7.0), ("Crime", 9.0), ("Drama", 8.0)],
    "review_vs_listed_rating": [("m1", 7.0, 9.0), ("m2", 6.0, 7.0), ("m3", 8.0, 5.0)],
}


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    zone = CleanedZone(spark, str(tmp_path_factory.mktemp("cleaned")))
    zone.load("reviews", table(spark, "reviews", REVIEWS))
    zone.load("movies", table(spark, "movies", MOVIES))
    return zone


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_expected_rows_and_prunes_text_columns(cleaned, name):
    report_df = REPORTS[name].compute(*map(cleaned.read, REPORTS[name].inputs))
    assert not scanned_columns(report_df) & {
        "review_text",
        "review_summary",
        "review_date",
        "plot_summary",
    }
    assert_same_rows(report_df, EXPECTED[name])


def test_lenient_report_includes_hours_only_and_minutes_only_durations(cleaned):
    report_df = dashboard.rating_by_duration_lenient(cleaned.read("movies"))
    assert_same_rows(
        report_df, [(150, 2, 8.5), (120, 1, 5.0), (90, 1, 7.0), (45, 1, 6.0)]
    )


def test_publishing_aggregates_reviews_per_movie_once(spark, cleaned, tmp_path):
    with written_plans() as plans:
        published_reports = publish_reports(cleaned, open_store(spark, str(tmp_path)))
    assert (
        sum(
            "HashAggregate(keys=[movie_id" in plan and "partial_avg" in plan
            for plan in plans
        )
        == 1
    )
    assert list(published_reports) == list(REPORTS)
    for name, expected in EXPECTED.items():
        assert_same_rows(published_reports[name], expected)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("copies", [0, 2])
def test_published_rating_comparison_matches_standalone_report(spark, tmp_path, copies):
    zone = CleanedZone(spark, f"{tmp_path}/cleaned")
    tables = [
        zone.load(name, table(spark, name, EDGE_CASE_TABLES[name] * copies))
        for name in ("reviews", "movies")
    ]
    published_reports = publish_reports(zone, open_store(spark, f"{tmp_path}/reports"))
    assert_same_rows(
        published_reports["review_vs_listed_rating"],
        dashboard.review_vs_listed_rating(*tables).collect(),
    )


def test_publishes_all_reports_over_jdbc(spark, cleaned, database_url):
    publish_reports(cleaned, open_store(spark, database_url))
    for name, expected in EXPECTED.items():
        assert_same_rows(spark.read.jdbc(database_url, name), expected)
