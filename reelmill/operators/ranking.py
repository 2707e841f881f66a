"""Sorting, top-k and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.session import shuffle_parallelism
from reelmill.sources.folders import materialize

Order = Sequence[Column | str]


def salted_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort stored rows, with ties in arbitrary order. The salt lets a skewed sort key span multiple partitions."""
    return df.orderBy(*order_by, F.monotonically_increasing_id())


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based rank in `place`. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based rank in `rank_col`.

    Spark applies the limit within each task, so large groups are reduced before the shuffle.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= k)


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number over a total order, without shuffling all rows into one partition.

    Rows are numbered within range partitions, then offset by the row count of the preceding partitions.
    """
    repartitioned = df.repartitionByRange(
        shuffle_parallelism(df.sparkSession), *order_by
    )
    with_partition_id = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = dict(with_partition_id.groupBy("_range").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return with_partition_id.withColumn(
        output_col, F.get(F.lit(offsets), "_range").cast("long") + local_row_number
    ).drop("_range")
