"""Tests for raw ingestion, cleaning and resumable refreshes, using source files on disk."""

import pytest

from reelmill.lake import accounts
from reelmill.lake.refresh import STAGES, refresh
from reelmill.lake.zones import (
    CLEANED_SCHEMAS,
    SOURCE_FORMATS,
    CleanedZone,
    RawZone,
    UnfinishedDataset,
    source_paths,
)
from reelmill.session import setting
from reelmill.sources import files
from reelmill.sources.folders import OverlappingPaths
from reelmill.sources.stores import FolderStore
from tests.building import make_movie, make_review, make_title, write_source_files
from tests.comparing import assert_same_rows, get_physical_plan
from tests.odd_rows import EDGE_CASE_TABLES
from tests.watching import written_plans


@pytest.fixture
def zones(spark, tmp_path):
    reports = FolderStore(spark, f"{tmp_path}/reports")
    return (
        RawZone(spark, f"{tmp_path}/raw"),
        CleanedZone(spark, f"{tmp_path}/cleaned"),
        reports,
    )


@pytest.fixture
def sources(tmp_path):
    reviews = [
        make_review(is_spoiler=True),
        make_review(is_spoiler=None, review_text="\U0001f3ac"),
        make_review(None, None, None),
    ]
    movies = [make_movie(genre=["War", None]), make_movie(rating="N/A", genre=None)]
    return source_paths(
        write_source_files(
            tmp_path,
            reviews=reviews,
            movies=movies,
            movie_catalog=[make_title(genres="")],
        )
    )


def test_ingestion_of_edge_case_rows_is_idempotent(zones, tmp_path):
    raw = zones[0]
    edge_case_sources = source_paths(write_source_files(tmp_path, **EDGE_CASE_TABLES))
    raw.land(edge_case_sources)
    raw.land(edge_case_sources)
    for name, file_format in SOURCE_FORMATS.items():
        rows = [(*row.values(), None) for row in EDGE_CASE_TABLES[name]]
        assert_same_rows(
            raw.read(name),
            (
                rows
                if file_format == "json"
                else [[v or None for v in row] for row in rows]
            ),
        )


def test_ingestion_preserves_malformed_json_lines(zones, tmp_path):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        '{"movie_id": "cut',
        '{"movie_id":"m5"}{"movie_id":"m6"}',
        "[]",
        '[{"movie_id":"m7"},{"movie_id":"m8"}]',
    ]
    valid_line = '{"movie_id": "m1", "genre": "War", "rating": 7.50}\r'
    (tmp_path / "movies.json").write_text("\n".join([*malformed_lines, valid_line, ""]))
    raw = zones[0]
    raw.land({"movies": f"{tmp_path}/movies.json"})
    assert_same_rows(
        raw.read("movies").select("movie_id", "genre", "rating"), [("m1", None, "7.50")]
    )
    assert_same_rows(raw.broken_lines("movies"), zip(malformed_lines))


def test_ingestion_preserves_quoted_newlines_in_crlf_and_lf_files(zones, tmp_path):
    source_dir = tmp_path / "mixed 100%"
    source_dir.mkdir()
    for filename, line_ending in (("windows [1].csv", "\r\n"), ("unix.csv", "\n")):
        (source_dir / filename).write_bytes(
            f'{",".join(make_title())}{line_ending}m/a,"one\r\ntwo\nthree",,,,,70{line_ending}'.encode()
        )
    zones[0].land({"movie_catalog": str(source_dir)})
    raw_df = zones[0].read("movie_catalog").select("movie_title", "audience_rating")
    assert_same_rows(raw_df, [("one\r\ntwo\nthree", "70")] * 2)


@pytest.mark.parametrize("limit", ["rows", "bytes"])
def test_ingestion_splits_large_csv_into_multiple_files(
    spark, zones, tmp_path, monkeypatch, limit
):
    source_dir = write_source_files(
        tmp_path, movie_catalog=[make_title(f"m/{i}") for i in range(400)]
    )
    monkeypatch.setattr(files, "CSV_ROWS_PER_FILE", 100 if limit == "rows" else 400)
    split_size = setting(
        spark, "spark.sql.files.maxPartitionBytes", "1k" if limit == "bytes" else "1g"
    )
    with split_size, setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        zones[0].land({"movie_catalog": f"{source_dir}/movie_catalog.csv"})
    raw_df = zones[0].read("movie_catalog")
    assert len(raw_df.inputFiles()) >= 4 and raw_df.count() == 400


def test_cleaning_and_audit_scan_raw_zone_once(zones, sources):
    raw, cleaned, _ = zones
    raw.land(sources)
    with written_plans() as plans:
        cleaned.build(raw)
        accounts.audit_cleaning(cleaned).collect()
    assert (
        sum(plan.count("FileScan text") + plan.count("FileScan csv") for plan in plans)
        == 3
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_cleaning_audit_counts_stored_values_without_computing_lengths(
    zones, tmp_path, copies
):
    def count_rows_and_non_nulls(rows, column: str) -> tuple[int, int]:
        return len(rows), sum(row[column] is not None for row in rows)

    raw, cleaned, _ = zones
    raw.land(
        source_paths(
            write_source_files(
                tmp_path,
                **{name: rows * copies for name, rows in EDGE_CASE_TABLES.items()},
            )
        )
    )
    cleaned.build(raw)
    expected = []
    for name, schema in CLEANED_SCHEMAS.items():
        raw_rows, cleaned_rows = raw.read(name).collect(), cleaned.read(name).collect()
        expected += [
            (
                name,
                column,
                *count_rows_and_non_nulls(raw_rows, column),
                *count_rows_and_non_nulls(cleaned_rows, column),
            )
            for column in schema.names
        ]
    audit_df = accounts.audit_cleaning(cleaned)
    counts_df = audit_df.select(
        "dataset", "column_name", "raw_rows", "raw_filled", "clean_rows", "clean_filled"
    )
    assert_same_rows(counts_df, expected)
    assert "length(" not in get_physical_plan(audit_df)


def test_audits_report_column_metrics_for_stored_zones(zones, sources):
    raw, cleaned, _ = zones
    raw.land(sources)
    cleaned.build(raw)
    landing_metrics = {
        tuple(row[:2]): tuple(row[2:]) for row in accounts.audit_landing(raw).collect()
    }
    assert landing_metrics["reviews", "is_spoiler"] == (3, 2, 1)
    assert landing_metrics["reviews", "review_text"] == (3, 3, 25)
    assert landing_metrics["movies", "genre"] == (2, 1, 2)
    assert landing_metrics["movie_catalog", "genres"] == (1, 0, 0)
    assert landing_metrics["critic_reviews", "critic_name"] == (0, 0, 0)
    cleaning_metrics = {
        tuple(row[:2]): tuple(row[2:])
        for row in accounts.audit_cleaning(cleaned).collect()
    }
    assert cleaning_metrics["reviews", "is_spoiler"] == (3, 2, 2, 2)
    assert cleaning_metrics["movies", "rating"] == (2, 2, 2, 1)


def test_undeclared_columns_are_preserved_through_compaction_and_null_when_missing(
    spark, zones, tmp_path
):
    reviews = [
        make_review(helpful=[3, {"of": 4.5, "said": "9"}], Rating='"8"'),
        make_review("m2"),
        make_review("m3", None, helpful=None),
        make_review("m4", None, helpful=1),
    ]
    source_dir = write_source_files(
        tmp_path,
        reviews=reviews,
        movie_catalog=[{"the.studio": "North"} | make_title()],
    )
    raw, cleaned, compacted = *zones[:2], CleanedZone(spark, f"{tmp_path}/folded")
    raw.land(source_paths(source_dir))
    cleaned.build(raw)
    cleaned.fold_into(compacted)
    expected_undeclared = {
        "m1": {"helpful": '[3,{"of":4.5,"said":"9"}]', "Rating": r'"\"8\""'},
        "m2": None,
        "m4": {"helpful": "1"},
    }
    assert (
        dict(compacted.read("reviews").select("movie_id", "undeclared").collect())
        == expected_undeclared
    )
    assert_same_rows(
        compacted.read("movie_catalog"),
        [(*make_title().values(), {"the.studio": "North"})],
    )
    expected_audit = [
        ("reviews", "helpful", 4, 3, 2, 2, 8.5),
        ("reviews", "Rating", 4, 3, 1, 1, 0.0),
    ]
    assert_same_rows(
        accounts.audit_undeclared_columns(raw, cleaned, "reviews"), expected_audit
    )
    cleaned.build(RawZone(spark, raw.folder, declared_only=True), ["reviews"])
    assert cleaned.read("reviews").filter("undeclared IS NULL").count() == 4


def test_cleaning_rejects_incomplete_raw_dataset(zones, sources, tmp_path):
    raw, cleaned, _ = zones
    raw.land(sources)
    (tmp_path / "raw" / "movies" / "_SUCCESS").unlink()
    with pytest.raises(UnfinishedDataset, match="movies"):
        cleaned.build(raw)


def test_stages_reject_overlapping_input_and_output_paths(spark, zones, sources):
    raw = zones[0]
    raw.land(sources)
    with pytest.raises(OverlappingPaths):
        raw.land({"movies": f"file:{raw.path('movies')}/"})
    with pytest.raises(OverlappingPaths):
        CleanedZone(spark, f"{raw.folder}/../raw").build(raw)
    assert raw.read("movies").count() == 2


def test_refresh_resumes_from_first_incomplete_stage(zones, sources, tmp_path):
    assert refresh(sources, *zones, run_id="monday", stop_after="cleaned") == [
        "raw",
        "cleaned",
    ]
    assert refresh(sources, *zones, run_id="monday") == ["reports"]
    assert refresh(sources, *zones, run_id="monday") == []
    counts = {tuple(row[:2]): row[2] for row in accounts.audit_zones(*zones).collect()}
    assert (
        len(counts),
        counts["raw", "reviews"],
        counts["reports", "user_activity"],
    ) == (16, 3, 2)
    (tmp_path / "reports" / "user_activity" / "_SUCCESS").unlink()
    assert refresh(sources, *zones, run_id="monday") == ["reports"]
    assert refresh(sources, *zones, run_id="tuesday", stop_after="raw") == ["raw"]


def get_zone_counts(zones) -> dict[tuple[str, str], int]:
    return {
        (zone, name): count
        for zone, name, count in accounts.audit_zones(*zones).collect()
    }


def test_zone_audit_parses_only_datasets_not_counted_during_cleaning(zones, sources):
    refresh(sources, *zones, run_id="monday")
    with written_plans() as plans:
        get_zone_counts(zones)
    plan_text = "".join(plans)
    assert (plan_text.count("FileScan text"), plan_text.count("FileScan csv")) == (0, 1)


@pytest.mark.parametrize("tables", [EDGE_CASE_TABLES, {}], ids=["odd", "empty"])
def test_zone_audit_matches_stored_row_counts(zones, tmp_path, tables):
    source_dir = write_source_files(
        tmp_path, **{name: rows * 2 for name, rows in tables.items()}
    )
    with open(f"{source_dir}/reviews.json", "a") as file:
        # The blank and malformed lines are synthetic test data.
        file.write('\n \n{"movie_id": "cut\n[]\n')
    refresh(source_paths(source_dir), *zones, run_id="monday")
    zones_by_stage = dict(zip(STAGES, zones))
    counts = get_zone_counts(zones)
    assert len(counts) == 16
    assert counts == {
        (zone, name): zones_by_stage[zone].read(name).count() for zone, name in counts
    }


def test_zone_audit_reflects_changes_after_cleaning(zones, sources, tmp_path):
    raw, cleaned, _ = zones
    refresh(sources, *zones, run_id="monday")
    (tmp_path / "later.json").write_text("{}\n" * 5)
    raw.land({"reviews": f"{tmp_path}/later.json"})
    (tmp_path / "raw" / "movies" / "repaired.json").write_text("{}\n")
    cleaned.load("movie_catalog", raw.read("movie_catalog").limit(0))
    counts = get_zone_counts(zones)
    assert [
        (counts["raw", name], counts["cleaned", name]) for name in CLEANED_SCHEMAS
    ] == [(5, 2), (3, 2), (1, 0)]


def test_refresh_reruns_failed_or_incomplete_stages(
    zones, sources, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    refresh(sources, *zones, run_id="monday", stop_after="cleaned")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(CleanedZone, "load", raise_disk_full)
        refresh(sources, *zones, run_id="tuesday")
    assert refresh(sources, *zones, run_id="tuesday", stop_after="cleaned") == [
        "cleaned"
    ]
    (tmp_path / "raw" / "movies" / "_SUCCESS").unlink()
    assert refresh(sources, *zones, run_id="tuesday", stop_after="cleaned") == [
        "raw",
        "cleaned",
    ]
