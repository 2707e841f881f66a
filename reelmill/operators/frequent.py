"""Approximate frequent items (heavy hitters) in bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each task builds one sketch. Sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 256

# Spark's sketch has an error of at most N * 3.5 / (4/3 * tracked items), so tracking 3 / max_error items is enough.
_SKETCH_SIZE_FACTOR = 3


def frequent_items(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return the values that make up at least `min_share` of a non-null column, each with its `count_estimate`.

    Runs in a single pass and shuffles only sketches. With N rows, an estimate never undercounts and overcounts by at
    most `max_error * N`, so no frequent value is missed and none rarer than `min_share - max_error` is returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    max_items_tracked = math.ceil(_SKETCH_SIZE_FACTOR / max_error)
    max_results = min(max_items_tracked, math.ceil(1 / (min_share - max_error)))
    sketches = (
        df.withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .groupBy("_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), F.lit(max_items_tracked)
            ).alias("summary"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("summary"), F.lit(max_items_tracked)
        ).alias("summary"),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(max_results)
    )
    return (
        merged.select("total", F.inline(top_items))
        .filter(F.col("count") / F.col("total") >= min_share)
        .select(F.col("item").alias(column), F.col("count").alias("count_estimate"))
    )
