"""Tests for streaming jobs across triggers: restarts, replays and late data. The malformed payloads are synthetic."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelmill.ingest.messages import recover_malformed_messages
from reelmill.plans import streams
from reelmill.plans.definitions import SQL_FOLDER, sql_definitions
from reelmill.schemas import CRITIC_REVIEWS
from reelmill.sources.feeds import FolderFeed
from reelmill.sources.stores import open_store
from reelmill.streaming import outlet as outlets
from reelmill.streaming import reports, tracking, verdicts, windows
from reelmill.streaming.outlet import LiveTable, Outlet, await_all
from tests.building import (
    add_rows,
    feed_time,
    make_critic_review,
    delete_last_commit,
    make_messages,
    table,
    make_title,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_rows import EDGE_CASE_TABLES

ORDER_INDEPENDENT_QUERIES = [
    streams.decode_critic_reviews,
    streams.top_critic_reviews_by_publisher,
    streams.top_critic_reviews_by_critic,
    streams.critic_reviews_per_title,
    streams.fresh_reviews_per_window,
    streams.newest_fresh_windows,
    streams.critic_feed_end_to_end,
    streams.stream_snapshot_history,
    streams.stream_sliding_counts,
    streams.stream_fresh_share_by_genre,
    streams.stream_trending_titles,
    streams.stream_publisher_sessions,
    streams.stream_archive_messages,
    streams.stream_distinct_reviews,
    streams.stream_latest_verdicts,
    streams.stream_verdict_changes,
    streams.live_title_scores,
]
SAMPLE_MESSAGES = [
    (10, make_critic_review("m/a", "c1", "Fresh")),
    (40, make_critic_review("m/a", "c2", "Rotten", review_score="3/5")),
    (
        50,
        make_critic_review(
            "m/b", "c1", "Fresh", publisher_name="p2", review_score="3.5"
        ),
    ),
    (
        60,
        make_critic_review(
            "m/z",
            "c3",
            "Fresh",
            publisher_name="p2",
            review_score="",
            top_critic="False",
        ),
    ),
    (65, b"junk"),
]


class StreamingJobHarness:
    """Append messages to a test feed and resume a streaming job from its checkpoint on each run."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data = str(base_dir / "data")
        self.output = base_dir / "out"
        self.sent = 0

    def send(self, *timed_payloads):
        add_rows(
            self.data,
            "critic_messages",
            make_messages(timed_payloads, first_offset=self.sent),
        )
        self.sent += len(timed_payloads)

    def run(self, job, *timed_payloads):
        self.send(*timed_payloads)
        return job(self.spark, self.data, str(self.output))

    def subscribe(self, **options):
        return FolderFeed(
            self.spark, f"{self.data}/critic_messages.parquet", options
        ).subscribe()


@pytest.fixture
def scene(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_results_are_unaffected_by_arrival_order_restarts_and_replays(spark, tmp_path):
    static_tables = {
        name: EDGE_CASE_TABLES[name] for name in ("movie_catalog", "critic_reviews")
    }
    data_dir = write_tables(tmp_path / "data", **static_tables)
    output_dir = tmp_path / "out"
    shuffled_messages = random.Random(5).sample(
        EDGE_CASE_TABLES["critic_messages"], len(EDGE_CASE_TABLES["critic_messages"])
    )

    def run_all():
        with ThreadPoolExecutor(5) as pool:
            return list(
                pool.map(
                    lambda job: job(spark, data_dir, str(output_dir)),
                    ORDER_INDEPENDENT_QUERIES,
                )
            )

    for part in range(2):
        add_rows(data_dir, "critic_messages", shuffled_messages[part::2])
        add_rows(data_dir, "critic_files", EDGE_CASE_TABLES["critic_files"][part::2])
        run_all()
    delete_last_commit(output_dir)
    definitions = sql_definitions(SQL_FOLDER)
    for job, result_df in zip(ORDER_INDEPENDENT_QUERIES, run_all()):
        assert_matches_sql(result_df, data_dir, definitions[job.__name__])


def test_dashboard_resumes_from_checkpoint_with_jdbc_sink(spark, scene, database_url):
    catalog_df = table(
        spark,
        "movie_catalog",
        [
            make_title("m/a"),
            make_title("m/a"),
            make_title("m/b", "Beta"),
            make_title("m/c", "Gamma"),
        ],
    )
    store = open_store(spark, database_url)

    def run_dashboard(interval=None):
        sink = Outlet(spark, str(scene.output), store, interval)
        tables = reports.start_dashboard(
            scene.subscribe(maxFilesPerTrigger="1"), sink, catalog_df
        )
        await_all(tables.values(), one_trigger=interval is not None)
        return reports.dashboard_overview(tables)

    scene.send(*SAMPLE_MESSAGES[:2])
    os.utime(
        f"{scene.data}/critic_messages.parquet/part-0.parquet", (time.time() - 60,) * 2
    )
    scene.send(*SAMPLE_MESSAGES[2:])
    assert_same_rows(
        run_dashboard(interval="1 day").filter("report_name = 'publisher'"),
        [("publisher", "p1", 2)],
    )
    run_dashboard()
    delete_last_commit(scene.output)
    window_counts = {
        "2023-12-31 23:59:30": 1,
        "2024-01-01 00:00:00": 2,
        "2024-01-01 00:00:30": 2,
        "2024-01-01 00:01:00": 1,
    }
    expected = {
        "publisher": {"p1": 2, "p2": 1},
        "title": {"m/a": 2, "m/b": 1},
        "window": window_counts,
    }
    assert_same_rows(
        run_dashboard(),
        [(name, *item) for name, counts in expected.items() for item in counts.items()],
    )
    assert_same_rows(
        store.read("top_critic_reviews_by_publisher"),
        [("p1", 2, 0), ("p1", 2, 1), ("p2", 1, 1)],
    )


def test_counts_reviews_received_before_title_is_in_catalog(scene):
    add_rows(scene.data, "movie_catalog", [])
    assert scene.run(
        streams.critic_reviews_per_title, (0, make_critic_review())
    ).isEmpty()
    add_rows(scene.data, "movie_catalog", [make_title()])
    assert_same_rows(
        scene.run(streams.critic_reviews_per_title, (1, make_critic_review())),
        [(2, "m/a", "Alpha")],
    )


def test_window_report_publishes_nothing_when_latest_ten_windows_are_rotten(
    spark, scene
):
    assert (
        scene.run(streams.fresh_reviews_per_window, *SAMPLE_MESSAGES)
        .filter("published")
        .count()
        == 4
    )
    rotten_messages = [
        (minute * 60, make_critic_review(review_type="Rotten"))
        for minute in (2, 3, 4, 5)
    ]
    assert_same_rows(
        scene.run(streams.fresh_reviews_per_window, *rotten_messages).select(
            "published"
        ),
        [(False,)] * 10,
    )
    published = spark.read.parquet(f"{scene.output}/fresh_reviews_per_window").collect()
    assert [(row.review_count, row.batch_id) for row in published] == [
        (1, 0),
        (2, 0),
        (2, 0),
        (1, 0),
    ]
    assert (
        published[0].window_json
        == '{"start":"2024-01-01T00:01:00.000Z","end":"2024-01-01T00:02:00.000Z"}'
    )


def test_jdbc_sink_retains_only_latest_snapshot_when_history_is_disabled(
    spark, scene, database_url
):
    sink = Outlet(
        spark, str(scene.output), open_store(spark, database_url), keep_history=False
    )
    for _ in range(2):
        scene.send((0, make_critic_review()))
        reports.fresh_reviews_per_window(scene.subscribe(), sink).result()
    assert_same_rows(
        sink.store.read("fresh_reviews_per_window").select("review_count"), [(2,), (2,)]
    )


def test_history_can_be_disabled_on_restart(spark, scene):
    for keep_history in (True, True, False):
        scene.send((0, make_critic_review()))
        sink = Outlet(spark, str(scene.output), keep_history=keep_history)
        latest_df = reports.top_critic_reviews_by_publisher(
            scene.subscribe(), sink
        ).result()
    assert_same_rows(latest_df, [("p1", 3)])


def test_watermark_drops_late_data_for_expired_windows(spark, scene):
    for messages in (
        [(0, make_critic_review()), (7_200, make_critic_review())],
        [(1, make_critic_review()), (7_201, make_critic_review())],
    ):
        scene.send(*messages)
        counts_df = windows.sliding_counts(
            scene.subscribe(), Outlet(spark, str(scene.output)), "1 hour"
        ).result()
    expected = [
        (feed_time(-30), 1),
        (feed_time(0), 1),
        (feed_time(7_170), 2),
        (feed_time(7_200), 2),
    ]
    assert_same_rows(counts_df.select("window_start", "review_count"), expected)


def test_quarantined_messages_with_python_escapes_are_recovered(spark, scene):
    texts = ["no\xa0break", "C:\\x\xa0", "C:\\xa0 was never broken"]
    scene.send(
        *(
            (0, repr(make_critic_review(review_content=text)).encode())
            for text in texts
        ),
        (0, b"\\xa0 junk"),
    )
    archive_df = tracking.archive_messages(
        scene.subscribe(), Outlet(spark, str(scene.output))
    ).result()
    assert_same_rows(
        recover_malformed_messages(archive_df).select("review_content"), zip(texts[:2])
    )


def test_closed_window_is_emitted_once_and_ignores_late_data(scene):
    first_window = [(feed_time(-30), feed_time(30), 1, 1, 0)]
    assert_same_rows(
        scene.run(
            streams.stream_closed_windows,
            (10, make_critic_review()),
            (659.999, b"junk"),
        ),
        first_window,
    )
    closed_df = scene.run(
        streams.stream_closed_windows,
        (20, make_critic_review(review_type="Rotten")),
        (660, b"junk"),
    )
    assert_same_rows(closed_df, [*first_window, (feed_time(0), feed_time(60), 2, 1, 1)])


def test_late_message_merges_two_sessions(scene):
    sessions_df = scene.run(
        streams.stream_publisher_sessions,
        (0, make_critic_review()),
        (600, make_critic_review()),
        (900.001, make_critic_review()),
    )
    assert sessions_df.count() == 3
    merged_df = scene.run(
        streams.stream_publisher_sessions, (300, make_critic_review(top_critic="False"))
    )
    assert_same_rows(
        merged_df,
        [
            ("p1", feed_time(0), feed_time(600), 3, 2),
            ("p1", feed_time(900.001), feed_time(900.001), 1, 1),
        ],
    )


def test_trigger_writes_only_updated_sessions_and_replay_is_idempotent(
    spark, scene, monkeypatch
):
    monkeypatch.setattr(outlets, "BATCHES_PER_COMPACTION", 1)
    other_publisher_review = make_critic_review(publisher_name="p2")
    scene.run(
        streams.stream_publisher_sessions,
        (0, make_critic_review()),
        (9_000, make_critic_review()),
        (9_000, other_publisher_review),
    )
    scene.run(streams.stream_publisher_sessions, (9_100, make_critic_review()))
    assert (
        spark.read.parquet(f"{scene.output}/publisher_sessions/_upserts/changes")
        .filter("batch_id = 1")
        .count()
        == 1
    )
    delete_last_commit(scene.output)
    expected = [
        ("p1", feed_time(0), feed_time(0), 1, 1),
        ("p1", feed_time(9_000), feed_time(9_100), 2, 2),
        ("p2", feed_time(9_000), feed_time(9_000), 1, 1),
    ]
    assert_same_rows(scene.run(streams.stream_publisher_sessions), expected)


def test_snapshot_is_built_incrementally_without_rereading_old_counts(scene):
    scene.run(
        streams.stream_snapshot_history,
        (0, make_critic_review()),
        (3_600, make_critic_review()),
    )
    for path in (scene.output / "publisher_history_tallies").rglob("*.parquet"):
        path.unlink()
    history_df = scene.run(
        streams.stream_snapshot_history, (7_200, make_critic_review())
    )
    assert_same_rows(
        history_df, [(feed_time(hours * 3_600), "p1", hours) for hours in (1, 2, 3)]
    )


def test_skewed_critic_title_key_is_distributed_across_partitions(
    spark, scene, monkeypatch
):
    monkeypatch.setattr(verdicts, "PAIRS_PER_SLICE", 100)
    skewed_messages = [
        (second, make_critic_review(review_type="Rotten" if second % 2 else "Fresh"))
        for second in range(120)
    ]
    scene.run(streams.stream_verdict_changes, *skewed_messages)
    assert (
        scene.run(streams.stream_verdict_changes, *skewed_messages[:2] * 2).count()
        == 62 * 62
    )
    verdict_log_df = spark.read.parquet(f"{scene.output}/verdict_log")
    pairs_df = verdicts._count_reversals(
        verdicts._find_conflicting_verdicts(verdict_log_df, 1), 10**9
    )
    assert (
        max(
            count
            for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 60 * 60 / 3
    )


def test_deduplicates_reviews_across_feed_and_history(scene):
    historical_review = make_critic_review(review_score=None)
    new_review = make_critic_review(review_type="Rotten")
    add_rows(
        scene.data,
        "critic_reviews",
        [
            historical_review,
            historical_review,
            make_critic_review("m/b"),
            make_critic_review(""),
        ],
    )
    add_rows(
        scene.data, "movie_catalog", [make_title(movie_title="Zeta"), make_title()]
    )
    scene.run(
        streams.live_title_scores,
        (0, make_critic_review(review_score="")),
        (1, new_review),
    )
    scores_df = scene.run(
        streams.live_title_scores, (2, new_review), (3, make_critic_review("m/c"))
    )
    expected = [
        ("m/a", "Alpha", 1, 1, 1.0, 0.5),
        ("m/b", None, 1, 0, 1.0, 1.0),
        ("m/c", None, 0, 1, None, 1.0),
    ]
    assert_same_rows(scores_df, expected)


def test_reversal_is_reported_once_across_restarts(scene):
    rotten_review = make_critic_review(review_type="Rotten")
    assert scene.run(
        streams.stream_verdict_changes,
        (100, make_critic_review()),
        (100, rotten_review),
    ).isEmpty()
    scene.run(
        streams.stream_verdict_changes,
        (1900, rotten_review),
        (1900.001, rotten_review),
        (50, rotten_review),
    )
    delete_last_commit(scene.output)
    expected = [
        ("m/a", "c1", feed_time(100), feed_time(1900), "Rotten"),
        ("m/a", "c1", feed_time(50), feed_time(100), "Fresh"),
    ]
    assert_same_rows(scene.run(streams.stream_verdict_changes), expected)


def test_reversal_alert_prunes_time_partitions_for_late_messages(scene):
    seconds_per_day = 86_400
    scene.run(
        streams.stream_verdict_changes,
        (0, make_critic_review()),
        (seconds_per_day, make_critic_review()),
    )
    latest_partition = max((scene.output / "verdict_log").glob("slot=*"))
    for path in latest_partition.rglob("*.parquet"):
        path.write_text("made unreadable by the test")
    alerts_df = scene.run(
        streams.stream_verdict_changes, (5, make_critic_review(review_type="Rotten"))
    )
    assert_same_rows(alerts_df, [("m/a", "c1", feed_time(0), feed_time(5), "Rotten")])


def test_upsert_tables_are_compacted_periodically(spark, scene, monkeypatch):
    monkeypatch.setattr(outlets, "BATCHES_PER_COMPACTION", 2)
    scene.run(streams.stream_latest_verdicts, (50, make_critic_review()))
    latest_df = scene.run(
        streams.stream_latest_verdicts, (10, make_critic_review(review_type="Rotten"))
    )
    assert_same_rows(latest_df, [("m/a", "c1", "Fresh", feed_time(50), 2)])
    assert (
        spark.read.parquet(f"{scene.output}/latest_verdicts/_upserts/changes").count()
        == 1
    )


def test_query_failure_stops_other_queries(spark, scene):
    def fail_batch(*_):
        raise OSError("sink is gone")

    scene.send(*SAMPLE_MESSAGES)
    sink = Outlet(spark, str(scene.output), interval="1 second")
    healthy = tracking.decoded_reviews(scene.subscribe(), sink)
    failing = LiveTable(
        sink.start("failing", scene.subscribe().writeStream.foreachBatch(fail_batch)),
        healthy.read,
    )
    with pytest.raises(StreamingQueryException, match="sink is gone"):
        await_all([healthy, failing])
    assert not healthy.query.isActive


def test_every_review_is_published_once_as_standard_json(spark, tmp_path):
    sent = EDGE_CASE_TABLES["critic_reviews"]
    data_dir = write_tables(tmp_path / "data", critic_reviews=sent[:100])
    output_dir = str(tmp_path / "out")
    streams.publish_critic_messages(spark, data_dir, output_dir)
    add_rows(data_dir, "critic_reviews", sent[100:])
    received = streams.publish_critic_messages(spark, data_dir, output_dir).collect()

    assert_same_rows(
        [row[1:] for row in received],
        [[value or "" for value in row.values()] for row in sent],
    )
    assert all(
        json.loads(row.payload) == dict(zip(CRITIC_REVIEWS.names, row[1:]))
        for row in received
    )
    offsets_df = (
        FolderFeed(spark, f"{output_dir}/feed")
        .read()
        .select("msg_partition", "msg_offset")
    )
    assert offsets_df.distinct().count() == len(sent)
