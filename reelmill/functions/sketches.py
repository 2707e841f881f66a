"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, far less at low cardinality, and a standard error of about 0.8%.
LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), LOG_REGISTERS)


def distinct_estimate(value: Column) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return F.hll_sketch_estimate(distinct_sketch(value))
