"""SparkSession helpers and recommended defaults. Every job also works with a caller-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Applied only to keys not already set by spark-submit or the cluster defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (session, config key) to the original value, followed by the overrides from active `setting` blocks.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("reelmill").config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for name, value in {
        **SQL_DEFAULTS,
        SHUFFLE_PARTITIONS: str(shuffle_partitions(spark)),
    }.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark


def create_metrics_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same configuration for observing metrics.

    In Spark 4.1, a session that has used an `Observation` cannot be serialized, and models fitted in it cannot be applied.
    """
    metrics_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - metrics_session.conf.getAll.items():
        if metrics_session.conf.isModifiable(name) or not name.startswith("spark."):
            metrics_session.conf.set(name, value)
    return metrics_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions. If unset in local mode, use one per core instead of 200."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the partition count for explicit repartitioning, with at least one partition per core."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. The original is restored once all threads have exited their blocks."""
    with _conf_lock:
        value_stack = _conf_overrides.setdefault(
            (spark, name), [spark.conf.get(name, None)]
        )
        spark.conf.set(name, value)
        value_stack.append(value)
    try:
        yield
    finally:
        with _conf_lock:
            del value_stack[-1 - value_stack[::-1].index(value)]
            if len(value_stack) == 1:
                del _conf_overrides[spark, name]
            if value_stack[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_stack[-1])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Partitions on a lost executor are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
