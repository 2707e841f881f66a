"""Tests for duplicate and out-of-order deliveries and for failure recovery. The malformed lines are synthetic."""

import datetime

import pytest

from reelmill.ingest.cleaning import clean_reviews
from reelmill.lake.deliveries import IncrementalMovieReport, merge_deliveries
from reelmill.lake.versions import ReportVersions
from reelmill.lake.zones import CleanedZone
from reelmill.plans import deliveries
from reelmill.sources.stores import FolderStore
from tests.building import (
    add_rows,
    delete_last_commit,
    make_delivered_line,
    make_movie,
    make_review,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, scanned_columns, sql_rows


def test_malformed_json_lines_and_csv_records_are_quarantined_verbatim(spark, tmp_path):
    csv_file = {
        "file_id": 4,
        "delivery_date": datetime.date(2024, 1, 1),
        "file_text": 'h\n,,,,,,,\nm/a,"x,y"\n',
    }
    lines = [
        make_delivered_line(1, make_review()),
        make_delivered_line(2, " "),
        make_delivered_line(3, ' {"cut '),
    ]
    data_dir = write_tables(
        tmp_path / "data", review_lines=lines, critic_files=[csv_file]
    )
    deliveries.read_review_lines(spark, data_dir, str(tmp_path))
    deliveries.read_critic_files(spark, data_dir, str(tmp_path))

    def read_quarantined(name, *columns):
        return spark.read.parquet(f"{tmp_path}/{name}/status=quarantined").select(
            *columns
        )

    assert_same_rows(
        read_quarantined("review_lines", "line_id", "line_text"), [(3, ' {"cut ')]
    )
    assert_same_rows(
        read_quarantined("critic_records", "file_id", "record_text"), [(4, 'm/a,"x,y"')]
    )


def test_merge_keeps_latest_movie_record_regardless_of_arrival_order(spark, tmp_path):
    zone = CleanedZone(spark, str(tmp_path))
    zone.load(
        "movies",
        table(
            spark,
            "movies",
            [make_movie("m1"), make_movie("m1"), make_movie("m2"), make_movie(None)],
        ),
    )
    day1_lines = [
        make_delivered_line(9, make_movie("m1", rating="1")),
        make_delivered_line(8, make_movie("m3", rating=3)),
        make_delivered_line(7, make_movie(None)),
        make_delivered_line(6, "junk"),
    ]
    day2_lines = [
        make_delivered_line(1, make_movie("m1", rating="2"), day=2),
        make_delivered_line(2, make_movie("m1", rating=None), day=2),
    ]
    for delivery in (day2_lines, day1_lines, day1_lines):
        merged_df = merge_deliveries(
            zone, "movies", table(spark, "movie_lines", delivery)
        )

    expected = [("m1", None, 2), ("m2", 7.0, None), ("m3", 3.0, 8), (None, 7.0, None)]
    assert_same_rows(merged_df.select("movie_id", "rating", "line_id"), expected)
    quarantine_df = spark.read.parquet(zone.path("movies_quarantine"))
    assert_same_rows(
        quarantine_df.select("line_id", "reason"), [(7, "missing_key"), (6, "broken")]
    )


def test_compacted_table_is_plain_parquet_and_ignores_stale_updates(spark, tmp_path):
    source_zone = CleanedZone(spark, f"{tmp_path}/old")
    compacted_zone = CleanedZone(spark, f"{tmp_path}/new")
    source_zone.load(
        "movies",
        table(spark, "movies", [make_movie("m1"), make_movie("m2"), make_movie("m3")]),
    )
    day2_lines = [
        make_delivered_line(1, make_movie("m1", rating="2"), day=2),
        make_delivered_line(2, make_movie("m2", rating="2"), day=2),
    ]
    merge_deliveries(source_zone, "movies", table(spark, "movie_lines", day2_lines))
    source_zone.mergeable("movies").fold_into(compacted_zone.path("movies"))
    assert_same_rows(
        spark.read.parquet(compacted_zone.path("movies")).select("rating"),
        [(2.0,), (2.0,), (7.0,)],
    )

    incoming_lines = [
        make_delivered_line(3, make_movie("m1", rating="1")),
        make_delivered_line(4, make_movie("m2", rating="3"), day=3),
        make_delivered_line(5, make_movie("m3", rating=1)),
    ]
    merged_df = merge_deliveries(
        compacted_zone, "movies", table(spark, "movie_lines", incoming_lines)
    )
    assert_same_rows(
        merged_df.select("movie_id", "rating"), [("m1", 2.0), ("m2", 3.0), ("m3", 1.0)]
    )


def test_rejects_in_place_compaction(spark, tmp_path):
    zone = CleanedZone(spark, str(tmp_path))
    zone.load("movies", table(spark, "movies", [make_movie()]))
    with pytest.raises(ValueError, match="is read from"):
        zone.mergeable("movies").fold_into(zone.path("movies"))
    assert zone.read("movies").count() == 1


def test_merged_reviews_are_visible_until_next_full_load(
    spark, tmp_path, nothing_is_small
):
    zone = CleanedZone(spark, str(tmp_path))
    base_df = table(spark, "reviews", [make_review(), make_review(user_id="u2")])
    zone.load("reviews", base_df)
    lines = [
        make_delivered_line(1, make_review(rating="1", is_spoiler=True)),
        make_delivered_line(2, {"movie_id": "m1", "user_id": "u2"}),
    ]
    merge_deliveries(zone, "reviews", table(spark, "review_lines", lines))
    merged_df = zone.read("reviews").select("user_id", "rating", "is_spoiler")
    assert_same_rows(merged_df, [("u1", "1", 1), ("u2", "7", 0)])
    assert "review_text" not in scanned_columns(merged_df)
    assert (
        spark.read.parquet(zone.path("reviews_quarantine")).first().reason == "sparse"
    )
    zone.load("reviews", base_df)
    assert_same_rows(zone.read("reviews").select("rating"), [("7",), ("7",)])


def test_incremental_report_counts_each_line_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    store = FolderStore(spark, str(tmp_path))
    report = IncrementalMovieReport(store)
    original_append = store.append_batch
    report.build(
        clean_reviews(
            table(
                spark,
                "reviews",
                [make_review(rating="2"), make_review(None, rating="5")],
            )
        )
    )
    first_line = make_delivered_line(1, make_review(rating="4"))
    second_line = make_delivered_line(2, make_review(rating="9"), day=2)
    report.update(table(spark, "review_lines", [first_line]))

    def fail_on_totals_write(name, df, batch_id, **_):
        if name == report.TOTALS:
            raise OSError("stopped")
        original_append(name, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store, "append_batch", fail_on_totals_write)
        report.update(table(spark, "review_lines", [second_line]))
    for _ in range(2):
        report.update(table(spark, "review_lines", [first_line, second_line]))
    assert_same_rows(
        report.read(), [("m1", 5.0, 3, datetime.date(2024, 1, 2)), (None, 5.0, 0, None)]
    )


def test_late_reviews_append_to_year_partition_without_rewriting_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        reviews=[make_review()],
        review_lines=[make_delivered_line(1, make_review(review_date="soon"))],
    )
    output_dir = tmp_path / "out"
    deliveries.append_reviews_by_year(spark, data_dir, str(output_dir))
    existing_files = set(output_dir.glob("reviews_by_year/review_year=*/*/*.parquet"))
    add_rows(
        data_dir,
        "review_lines",
        [make_delivered_line(2, make_review(is_spoiler=True), day=2)],
    )
    deliveries.append_reviews_by_year(spark, data_dir, str(output_dir))
    delete_last_commit(output_dir)
    assert_same_rows(
        deliveries.append_reviews_by_year(spark, data_dir, str(output_dir)),
        [(2019, 2, 1, 1), (None, 1, 1, 0)],
    )
    assert len(existing_files) == 2 and all(path.exists() for path in existing_files)


def test_report_version_is_published_atomically_and_excludes_later_deliveries(
    spark, tmp_path, monkeypatch
):
    zone = CleanedZone(spark, f"{tmp_path}/cleaned")
    store = FolderStore(spark, f"{tmp_path}/reports")
    zone.load("reviews", table(spark, "reviews", [make_review()]))
    zone.load("movies", table(spark, "movies", [make_movie(genre=["War"])]))
    versions = ReportVersions(store)
    day1 = datetime.date(2024, 1, 1)
    day2 = datetime.date(2024, 1, 2)
    review_update = make_delivered_line(1, make_review(rating="3"), day=1)
    movie_update = make_delivered_line(1, make_movie(genre=[], rating="9"), day=2)

    def publish_versions(review_lines, movie_lines):
        lines_by_dataset = {"reviews": table(spark, "review_lines", review_lines)}
        lines_by_dataset["movies"] = table(spark, "movie_lines", movie_lines)
        return versions.run(zone, lines_by_dataset)

    def fail_on_user_activity_write(name, *args):
        if name == "user_activity_versions":
            raise OSError("disk full")
        FolderStore.append_batch(store, name, *args)

    assert publish_versions([], [movie_update]) == [day2]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(store, "append_batch", fail_on_user_activity_write)
        publish_versions([review_update], [movie_update])
    assert (
        versions.days() == [day2]
        and versions.read("reviews_per_movie").first().avg_rating == 7
    )
    assert (
        publish_versions([review_update], [movie_update]),
        publish_versions([review_update], [movie_update]),
    ) == ([day1], [])
    totals = {tuple(row[:2]): tuple(row[2:]) for row in versions.account().collect()}
    assert len(totals) == 18 and totals[day1, "reviews_per_movie"] == totals[
        day2, "reviews_per_movie"
    ] == (1, 3)
    assert (totals[day1, "rating_by_genre"], totals[day2, "rating_by_genre"]) == (
        (1, 7),
        (0, None),
    )


def test_each_version_matches_point_in_time_reports(spark, odd_data):
    query_template = """
        WITH review_lines AS (SELECT * FROM main.review_lines WHERE delivery_date <= 'DAY'),
             movie_lines AS (SELECT * FROM main.movie_lines WHERE delivery_date <= 'DAY'),
             merged_reviews AS {{merge_review_deliveries}}, merged_movies AS {{upsert_movie_deliveries}}
        SELECT DATE 'DAY', * FROM (
            WITH reviews AS (SELECT * REPLACE (is_spoiler = 1 AS is_spoiler), '' AS review_summary, '' AS review_text
                             FROM merged_reviews),
                 movies AS (SELECT * REPLACE (rating::VARCHAR AS rating) FROM merged_movies)
            SELECT * FROM {{publish_batch_reports}})"""
    delivery_dates = sql_rows(
        odd_data,
        "SELECT delivery_date FROM review_lines UNION SELECT delivery_date FROM movie_lines",
    )
    expected = [
        row
        for (day,) in delivery_dates
        for row in sql_rows(odd_data, query_template.replace("DAY", str(day)))
    ]
    assert_same_rows(deliveries.daily_report_versions(spark, odd_data), expected)


def test_rating_history_handles_out_of_order_deliveries(spark, tmp_path):
    rating_updates = [
        (1, "7", 1),
        (2, "5", 2),
        (3, "6", 2),
        (4, "6.0", 3),
        (5, "N/A", 4),
        (6, "7", 5),
    ]
    movie_lines = [
        make_delivered_line(line_id, make_movie(rating=rating), day)
        for line_id, rating, day in rating_updates
    ]
    review_lines = [
        make_delivered_line(1, make_review(rating="2"), day=3),
        make_delivered_line(2, make_review(rating="4"), day=4),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        movies=[make_movie(), make_movie(rating="1")],
        review_lines=review_lines,
    )
    for delivery in (movie_lines[3:], movie_lines[:3]):
        add_rows(data_dir, "movie_lines", delivery)
        history_df = deliveries.listed_rating_history(spark, data_dir, str(tmp_path))
    boundaries = [None, *(datetime.date(2024, 1, day) for day in (2, 4, 5)), None]
    expected_metrics = [(7.0, 0, None), (6.0, 1, 2.0), (None, 1, 4.0), (7.0, 0, None)]
    assert_same_rows(
        history_df,
        [
            ("m1", valid_from, valid_to, *metrics)
            for valid_from, valid_to, metrics in zip(
                boundaries, boundaries[1:], expected_metrics
            )
        ],
    )
