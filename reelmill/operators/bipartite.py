"""Alternating updates over a bipartite graph, such as users and movies."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.combine import run_concurrently
from reelmill.operators.skew import (
    MIN_HOT_ROWS,
    explode_salts,
    find_hot_keys,
    assign_salt,
    with_salt_count,
)
from reelmill.session import cached, shuffle_parallelism
from reelmill.sources.folders import Scratch, materialize

# Number of updates chained into one query plan before checkpointing to shared storage. It is even, so that
# checkpoints always hold the values of the first node set.
UPDATES_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class NodeSet:
    """One side of a bipartite graph: its `key` column in the edge table, and its update expression.

    `update` is an aggregate over a node's edges. It can reference the edge columns and `value`, the current value
    of the neighboring node on each edge.
    """

    key: str
    update: Column


def run_alternating_updates(
    edges: DataFrame,
    first: NodeSet,
    second: NodeSet,
    initial_value: Column,
    max_iterations: int,
    min_hot_rows: int = MIN_HOT_ROWS,
    tolerance: float | None = None,
) -> DataFrame:
    """Alternately update `first` and `second`, and return `first.key` with its final `value`.

    The nodes of `second` start at `initial_value`, a constant or an aggregate over their edges. `edges` should be
    materialized and have no null keys. Edges are partitioned once per side, with hot keys salted, so an update
    shuffles only node values and partial aggregates. If `tolerance` is set, iteration stops early once the mean
    absolute change between checkpoints falls below it.
    """
    if max_iterations < 1:
        raise ValueError("iterations must be at least 1")
    hot_keys = {
        side.key: find_hot_keys(edges, [side.key], min_hot_rows)
        for side in (first, second)
    }
    salted_keys = [key for key, hot in hot_keys.items() if hot is not None]
    for key in salted_keys:
        edges = with_salt_count(edges, hot_keys[key], _salt_count_column(key))

    def update_values(side: NodeSet, edges_with_values: DataFrame) -> DataFrame:
        salt_count_aggs = (
            [F.max(_salt_count_column(side.key)).alias("_slices")]
            if side.key in salted_keys
            else []
        )
        return edges_with_values.groupBy(side.key).agg(
            side.update.alias("value"), *salt_count_aggs
        )

    with ExitStack() as caches, Scratch(edges.sparkSession) as scratch:
        partitioned_edges = {
            key: caches.enter_context(cached(_place(edges, key, key in salted_keys)))
            for key in hot_keys
        }
        # Spark only uses the partitioning of a cached table once the cache is populated.
        run_concurrently(
            edges.sparkSession,
            lambda key: partitioned_edges[key].count(),
            partitioned_edges,
        )
        values = update_values(
            NodeSet(second.key, initial_value), partitioned_edges[second.key]
        )
        sender, receiver, checkpoint = second, first, None
        for step in range(1, 2 * max_iterations):
            if step % UPDATES_PER_CHECKPOINT == 0:
                values = scratch.store(values)
                if (
                    tolerance is not None
                    and checkpoint is not None
                    and _mean_absolute_change(checkpoint, values, first.key) < tolerance
                ):
                    break
                scratch.release(checkpoint)
                checkpoint = values
            values = update_values(
                receiver,
                _join_values_to_edges(
                    values, partitioned_edges[sender.key], sender.key
                ),
            )
            sender, receiver = receiver, sender
        return materialize(values.select(first.key, "value"))


def _mean_absolute_change(previous: DataFrame, current: DataFrame, key: str) -> float:
    joined = current.join(previous.select(key, F.col("value").alias("before")), key)
    return (
        joined.agg(F.avg(F.abs(F.col("value") - F.col("before")))).fillna(0).first()[0]
    )


def _salt_count_column(key: str) -> str:
    return f"_{key}_slices"


def _place(edges: DataFrame, key: str, salted: bool) -> DataFrame:
    """Repartition the edges by `key`, optionally salted, so that joining node values does not reshuffle them."""
    partition_cols = [key]
    if salted:
        edges = edges.withColumn(
            "_slice", assign_salt(_salt_count_column(key), *edges.columns)
        )
        partition_cols.append("_slice")
    return edges.repartition(shuffle_parallelism(edges.sparkSession), *partition_cols)


def _join_values_to_edges(values: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Join each node's value to its edges."""
    join_keys = [key]
    if "_slice" in edges.columns:
        values = values.withColumn("_slice", explode_salts("_slices"))
        join_keys.append("_slice")
    return edges.join(
        values.select(*join_keys, "value").hint("shuffle_hash"), join_keys
    )
