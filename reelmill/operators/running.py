"""Running aggregates over groups that are too large for a single window partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_preceding_max(
    df: DataFrame,
    group_col: str,
    position_col: str,
    value_col: str,
    output_col: str,
    block_bits: int = 14,
) -> DataFrame:
    """Add the maximum of `value_col` over the group's preceding rows by `position_col`; null for its first row.

    Group keys must be non-null, and positions must be integers that are unique within a group. Each block of
    `2 ** block_bits` positions is scanned independently and combined with the maximum of the preceding blocks,
    so the group-wide window sorts only one row per block.
    """
    with_blocks = df.withColumn("_block", F.shiftright(position_col, block_bits))
    block_window = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefix_max = (
        with_blocks.groupBy(group_col, "_block")
        .agg(F.max(value_col).alias("_peak"))
        .select(
            group_col, "_block", F.max("_peak").over(block_window).alias("_carried")
        )
    )
    row_window = (
        Window.partitionBy(group_col, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest("_carried", F.max(value_col).over(row_window))
    return with_blocks.join(block_prefix_max, [group_col, "_block"]).select(
        *df.columns, preceding_max.alias(output_col)
    )
