"""Joins and row expansion that keep partitions balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.session import shuffle_parallelism
from reelmill.sources.folders import materialize
from reelmill.sources.tables import create_local_table

# A key is hot when it would fill more than half of an average shuffle partition, and has at least this many rows.
MIN_HOT_ROWS = 10_000
SAMPLED_HOT_ROWS = 100

# Salt buckets are much smaller than a partition, so several hashing to the same partition causes little skew.
SALTS_PER_PARTITION = 8


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame | None:
    """Return the keys too large for one task, with their salt counts in `_slices`, or None if there are none.

    Row counts are estimated in one pass, from a sample in which the smallest hot key appears about a hundred
    times. The estimates only affect partitioning. By definition there are fewer than two hot keys per
    shuffle partition, so the result is safe to collect and broadcast.
    """
    spark = df.sparkSession
    num_partitions = shuffle_parallelism(spark)
    fraction = min(1.0, SAMPLED_HOT_ROWS / min_hot_rows)
    sample = df.select(F.struct(*key_cols).alias("key")).sample(fraction, seed=0)
    key_counts = (
        sample.rollup("key").count().filter(F.col("count") >= min_hot_rows * fraction)
    )
    # The first row is the grand total, whose key is null.
    top_counts = (
        key_counts.orderBy(F.desc("count"), F.col("key").isNotNull())
        .limit(2 * num_partitions + 1)
        .collect()
    )
    key_sizes = [
        (*key, count / top_counts[0]["count"] * num_partitions)
        for key, count in top_counts[1:]
    ]
    hot_keys = [
        (*key, math.ceil(partitions * SALTS_PER_PARTITION))
        for *key, partitions in key_sizes
        if partitions > 0.5
    ]
    return (
        create_local_table(
            spark, hot_keys, df.select(*key_cols, F.lit(0).alias("_slices")).schema
        )
        if hot_keys
        else None
    )


def with_salt_count(
    df: DataFrame, hot_keys: DataFrame | None, output_col: str = "_slices"
) -> DataFrame:
    """Add the salt count for each row's key from `hot_keys` (the result of `find_hot_keys`), defaulting to 1."""
    if hot_keys is None:
        return df.withColumn(output_col, F.lit(1))
    key_cols = hot_keys.columns[:-1]
    salt_counts = F.broadcast(
        hot_keys.toDF(*(f"_hot_{name}" for name in key_cols), "_hot_slices")
    )
    joined = df.join(
        salt_counts,
        [F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in key_cols],
        "left",
    )
    return joined.select(
        *df.columns, F.coalesce("_hot_slices", F.lit(1)).alias(output_col)
    )


def assign_salt(salt_count_col: str, *hash_cols: str) -> Column:
    """Compute a row's salt by hashing its partition id and any `hash_cols`.

    The partition id distributes even duplicate rows, requires no column reads, and is stable across task retries.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *hash_cols), F.col(salt_count_col))


def explode_salts(salt_count_col: str) -> Column:
    """Return a generator expression that emits one row per salt value, starting at 0."""
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as printed by `explain("cost")`, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of any size with few rows per key.

    A plain join is used if either side is small: Spark broadcasts a small lookup, avoiding a shuffle, and a small
    `df` cannot overload a task. Otherwise hot keys are salted and their lookup rows are replicated for every salt.
    Finding the hot keys takes an extra pass, so `df` is materialized first if it is `costly` to recompute.
    `how` is inner, left, left_semi or left_anti.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, join_keys, how)
    if costly:
        df = materialize(df)
    hot_keys = (
        None if is_broadcastable(df) else find_hot_keys(df, join_keys, min_hot_rows)
    )
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    salted = with_salt_count(df, hot_keys).withColumn("_slice", assign_salt("_slices"))
    replicated_lookup = with_salt_count(lookup_df, hot_keys).withColumn(
        "_slice", explode_salts("_slices")
    )
    return salted.join(replicated_lookup, [*join_keys, "_slice"], how).drop(
        "_slice", "_slices"
    )


def repeat_rows(df: DataFrame, count_col: str, min_slice: int = 100) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a 1-based copy index.

    A large count n is first repartitioned as about sqrt(n) chunks of sqrt(n) copies, so no task generates them all.
    """
    chunk_size = F.greatest(F.ceil(F.sqrt(count_col)), F.lit(min_slice))
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, chunk_size))
    )
    repartitioned = chunks.repartition(
        shuffle_parallelism(df.sparkSession), *chunks.columns
    )
    chunk_end = F.least(F.col("_first") + chunk_size - 1, F.col(count_col))
    return repartitioned.withColumn(
        count_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to have one input split per core. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    min_split_bytes = min(conf.filesOpenCostInBytes(), conf.filesMaxPartitionBytes())
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * min_split_bytes
        else df
    )


def repartition_evenly(
    df: DataFrame, partition_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Repartition a stored table evenly into a multiple of the core count, before work far costlier than a shuffle.

    Input splits follow the file layout, so one large split, or one more split than cores, leaves most cores idle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * (estimated_bytes(df) // (num_cores * partition_bytes) + 1)
    )
