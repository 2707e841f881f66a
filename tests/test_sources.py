"""Tests for file I/O, scratch folders, stores, upsert tables and feeds."""

import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.operators.upserts import UpsertTable
from reelmill.session import setting
from reelmill.sources import files, folders
from reelmill.sources.feeds import FolderFeed, KafkaFeed, messages_from_kafka, open_feed
from reelmill.sources.stores import FolderStore, JdbcStore, RenamingStore, open_store
from reelmill.sources.tables import overwrite_table
from tests.building import feed_time, make_df
from tests.comparing import assert_same_rows

SPECIAL_CHAR_STRINGS = [
    "".join(chars) for chars in itertools.product('a ,"\\\r\n#\x00é', repeat=3)
]


def counts(spark, **values):
    return make_df(spark, "name string, n long", values.items())


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    return open_store(
        spark,
        (
            str(tmp_path)
            if request.param == "folder"
            else request.getfixturevalue("database_url")
        ),
    )


def test_csv_round_trip_preserves_special_characters_and_rows(spark, tmp_path):
    rows = [
        *zip(SPECIAL_CHAR_STRINGS, reversed(SPECIAL_CHAR_STRINGS)),
        (None, None),
        (None, None),
        ("", "x"),
    ]
    df = make_df(spark, "a string, b string", rows)
    files.write_csv(df, str(tmp_path))
    expected = [(a or None, b) for a, b in rows]
    assert_same_rows(files.read_csv(spark, str(tmp_path), df.schema), expected)
    assert_same_rows(files.read_csv(spark, str(tmp_path)), expected)


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(
            spark, str(tmp_path), StructType.fromDDL("a string, b string")
        ).collect()


def test_json_lines_round_trip_preserves_special_characters_and_rows(spark, tmp_path):
    rows = [
        *((text, [text, None]) for text in SPECIAL_CHAR_STRINGS),
        (None, None),
        ("", []),
    ]
    df = make_df(spark, "a string, b array<string>", rows)
    files.write_json_lines(df, str(tmp_path))
    assert_same_rows(files.read_json_lines(spark, str(tmp_path), df.schema), rows)
    assert_same_rows(files.read_json_lines(spark, str(tmp_path)), rows)


def make_session_stub(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={folders.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_root():
    assert (
        folders.get_checkpoint_root(make_session_stub("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=folders.CHECKPOINT_SETTING):
            folders.get_checkpoint_root(make_session_stub(master, None))


def test_scratch_folders_are_unique_and_under_checkpoint_root(spark):
    first = folders.create_scratch_folder(spark)
    second = folders.create_scratch_folder(spark)
    assert first != second and first.startswith(folders.get_checkpoint_root(spark))


def test_replace_overwrites_existing_table(spark, store):
    store.replace("report", counts(spark, a=1, b=2))
    assert_same_rows(store.replace("report", counts(spark, c=3)), [("c", 3)])
    assert_same_rows(store.read("report"), [("c", 3)])


def test_overwrite_drops_old_partitions_despite_dynamic_overwrite_mode(spark, tmp_path):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        overwrite_table(counts(spark, a=1), str(tmp_path), ["name"])
        assert_same_rows(
            overwrite_table(counts(spark, b=2), str(tmp_path), ["name"]), [("b", 2)]
        )


def test_replayed_batch_does_not_create_duplicates(spark, store):
    schema = counts(spark).schema
    assert store.read_last_batch("history", schema).isEmpty()
    for batch_id, batch_df in [
        (9, counts(spark, a=1)),
        (10, counts(spark, a=5)),
        (10, counts(spark, a=2, b=1)),
    ]:
        store.append_batch("history", batch_df, batch_id)
    assert [tuple(row) for row in sorted(store.read("history").collect())] == [
        ("a", 1, 9),
        ("a", 2, 10),
        ("b", 1, 10),
    ]
    assert_same_rows(store.read_last_batch("history", schema), [("a", 2), ("b", 1)])


def test_empty_snapshot_counts_as_last_batch(spark, store):
    store.append_batch("history", counts(spark, a=1), 0)
    store.append_batch("history", counts(spark), 1)
    assert store.read_last_batch("history", counts(spark).schema).isEmpty()


def test_batch_is_committed_when_success_markers_are_disabled(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    with setting(spark, "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"):
        store.append_batch("history", counts(spark, a=1), 3)
    assert store.last_batch_id("history") == 3


def test_last_batch_id_ignores_uncommitted_batch(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.append_batch("history", counts(spark, a=1), 0)
    (tmp_path / "history" / "batch_id=1").mkdir()
    assert store.last_batch_id("history") == 0


def test_jdbc_table_mapping_renames_tables_and_rejects_sql_injection(
    spark, database_url
):
    store = RenamingStore(
        JdbcStore(spark, database_url),
        {"report": "legacy_name", "bad": "x; DROP TABLE y"},
        {},
    )
    store.replace("report", counts(spark, a=1))
    assert_same_rows(spark.read.jdbc(database_url, "legacy_name"), [("a", 1)])
    with pytest.raises(ValueError, match="plain table name"):
        store.replace("bad", counts(spark))


def test_duplicate_inserts_fail_without_changing_target_table(
    spark, database_url, monkeypatch
):
    store = JdbcStore(spark, database_url)
    store.replace("report", counts(spark, b=2))
    original_write = store._write
    monkeypatch.setattr(
        store,
        "_write",
        lambda table, df, mode: original_write(table, df.union(df), mode),
    )
    with pytest.raises(RuntimeError, match="2 rows instead of 1"):
        store.append_batch("history", counts(spark, a=1), 0)
    assert store.last_batch_id("history") is None
    with pytest.raises(RuntimeError, match="2 rows instead of 1"):
        store.replace("report", counts(spark, a=1))
    assert_same_rows(store.read("report"), [("b", 2)])
    assert store.holds("report") and not store.holds("history")


def test_failed_write_preserves_previous_snapshot(spark, store):
    failing_df = (
        counts(spark, a=0)
        .repartition(2)
        .withColumn("n", F.raise_error(F.lit("disk full")).cast("long"))
    )
    for batch_id in (0, 1):
        store.append_batch(
            "latest", counts(spark, a=batch_id), batch_id, retire=batch_id - 1
        )
    assert_same_rows(store.read("latest").select("n"), [(1,)])
    for failing_batch_id in (1, 2):
        with pytest.raises(Exception, match="disk full"):
            store.append_batch(
                "latest", failing_df, failing_batch_id, retire=failing_batch_id - 1
            )
        assert_same_rows(store.read_last_batch("latest", failing_df.schema), [("a", 1)])


def test_columns_are_renamed_on_write_and_restored_on_read(spark, store):
    renaming_store = RenamingStore(
        store,
        {"live": "old_live"},
        dict.fromkeys(["report", "live"], {"n": "avg(N.x)"}),
    )
    store.replace("report", counts(spark, b=2))
    assert renaming_store.replace("report", counts(spark, a=1)).columns == ["name", "n"]
    assert store.read("report").first().asDict() == {"name": "a", "avg(N.x)": 1}
    renaming_store.append_batch("live", counts(spark, a=1), 0)
    assert store.read("old_live").columns == ["name", "avg(N.x)", "batch_id"]
    assert_same_rows(
        renaming_store.read_last_batch("live", counts(spark).schema).select("n"), [(1,)]
    )


def test_scratch_tables_are_deleted_on_release(spark):
    with folders.Scratch(spark) as scratch:
        first_df = scratch.store(counts(spark, a=1))
        second_df = scratch.store(counts(spark, b=2))
        materialized_df = folders.materialize(second_df)
        scratch.release(first_df, materialized_df)
        assert [
            folders.exists(spark, df.inputFiles()[0]) for df in (first_df, second_df)
        ] == [False, True]
    assert not folders.exists(spark, second_df.inputFiles()[0])
    assert_same_rows(materialized_df, [("b", 2)])


def test_upserts_are_order_independent_idempotent_and_preserved_by_compaction(
    spark, tmp_path
):
    schema = "key string, value string, version int"
    base_rows = [
        ("a", "old"),
        ("a", "old too"),
        ("b", "kept"),
        ("b", "kept"),
        (None, "keyless"),
    ]
    overwrite_table(
        make_df(spark, "key string, value string", base_rows), str(tmp_path)
    )
    base_files = set(tmp_path.glob("*.parquet"))
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], ["version"]
    )
    newer = [("a", None, 2)]
    older = [("a", "stale", 1), ("c", "new", 1)]
    for changes in (newer, older, newer):
        table.upsert(make_df(spark, schema, changes))

    expected = [
        ("a", None, 2),
        ("b", "kept", None),
        ("b", "kept", None),
        (None, "keyless", None),
        ("c", "new", 1),
    ]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert table.upserted_rows().count() == 2
    assert set(tmp_path.glob("*.parquet")) == base_files


def test_open_feed_parses_uris(spark):
    assert open_feed(spark, "kafka://one:9092,two:9092/reviews") == KafkaFeed(
        spark, "one:9092,two:9092", "reviews"
    )
    assert open_feed(spark, "hdfs:///feed") == FolderFeed(spark, "hdfs:///feed")
    with pytest.raises(ValueError, match="topic"):
        open_feed(spark, "kafka://one:9092")


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = messages_from_kafka(
        make_df(spark, schema, [(None, b"{}", "reviews", 2, 7, feed_time(5))])
    )
    assert messages_df.columns == ["msg_partition", "msg_offset", "msg_time", "payload"]
    assert_same_rows(messages_df, [(2, 7, feed_time(5), b"{}")])
