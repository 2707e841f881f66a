"""Check that jobs preserve the caller's session config and that packages never import from higher layers."""

import re
from pathlib import Path

import reelmill
from reelmill.plans import streams
from reelmill.session import (
    SHUFFLE_PARTITIONS,
    build_session,
    setting,
    shuffle_partitions,
)

LAYERS = (
    "schemas session functions sources operators ingest analytics models streaming lake plans cli __main__ llm"
).split()


def test_build_session_preserves_existing_config(spark):
    with setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        assert (
            build_session().conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
        )
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_streaming_job_leaves_unconfigured_session_unchanged(spark, odd_data):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS)
    original_conf = session.conf.getAll
    assert shuffle_partitions(session) == session.sparkContext.defaultParallelism
    assert not streams.stream_publisher_sessions(session, odd_data).isEmpty()
    assert session.conf.getAll == original_conf


def test_packages_import_only_from_lower_layers():
    root = Path(reelmill.__file__).parent
    for path in root.rglob("*.py"):
        layer = path.relative_to(root).with_suffix("").parts[0]
        for imported in re.findall(r"from reelmill\.(\w+)", path.read_text("utf-8")):
            assert LAYERS.index(imported) <= LAYERS.index(
                layer
            ), f"{path} imports {imported}"


def test_overlapping_config_overrides_are_reverted_after_last_exit(spark):
    first, second = (setting(spark, "reelmill.test.overlap", "on") for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("reelmill.test.overlap") == "on"
    assert spark.conf.get("reelmill.test.overlap", None) is None
