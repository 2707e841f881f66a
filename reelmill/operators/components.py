"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.skew import is_broadcastable, lookup_join
from reelmill.sources.folders import Scratch, materialize

# The first steps merge into the neighbor with the smallest id, which contracts stars and cliques immediately.
ORDERED_STEPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the smallest node id in that component.

    `edges` must be a materialized table of two non-null columns. Each step gives the nodes a hash-based priority and
    merges every node into the one with the lowest value among itself and its neighbors. This removes a constant
    fraction of the nodes regardless of topology, so even a long chain takes only O(log n) steps, each on less data.
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining_edges = edges.toDF("node", "neighbour")
        merges = []
        while not merges or not remaining_edges.isEmpty():
            step = len(merges)
            priority = (
                F.col("neighbour")
                if step < ORDERED_STEPS
                else F.xxhash64(F.lit(step), "neighbour")
            )
            merges.append(scratch.store(_find_merge_targets(remaining_edges, priority)))
            remaining_edges = _contract_edges(remaining_edges, merges[-1], scratch)
        labels = merges[-1]
        for merge in reversed(merges[:-1]):
            labels = _relabel(
                merge, labels if labels is merges[-1] else scratch.store(labels)
            )
        if len(merges) > ORDERED_STEPS:
            labels = scratch.store(labels)
            labels = _relabel(
                labels,
                scratch.store(
                    labels.groupBy("component").agg(F.min("node").alias("least"))
                ),
            )
        return materialize(labels)


def _find_merge_targets(edges: DataFrame, priority: Column) -> DataFrame:
    """Map each node to the one with the lowest `priority` value among itself and its neighbors."""
    endpoints = edges.select(F.array("node", "neighbour").alias("ends"))
    candidates = endpoints.withColumn("node", F.explode("ends")).select(
        "node", F.explode("ends").alias("neighbour")
    )
    return candidates.groupBy("node").agg(
        F.min_by("neighbour", priority).alias("component")
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map edge endpoints to their merge targets, then drop self-loops and duplicate edges."""
    source_mapped = lookup_join(edges, targets.toDF("node", "one"), "node").select(
        "neighbour", "one"
    )
    source_mapped = (
        source_mapped if is_broadcastable(targets) else scratch.store(source_mapped)
    )
    mapped_edges = lookup_join(
        source_mapped, targets.toDF("neighbour", "other"), "neighbour"
    )
    canonical_edges = mapped_edges.select(
        F.least("one", "other").alias("node"),
        F.greatest("one", "other").alias("neighbour"),
    )
    contracted = scratch.store(
        canonical_edges.filter(F.col("node") != F.col("neighbour")).distinct()
    )
    scratch.release(edges, source_mapped)
    return contracted


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Apply an old-to-new label mapping, leaving unmapped labels unchanged."""
    joined = lookup_join(
        labels, label_mapping.toDF("component", "renamed"), "component", "left"
    )
    return joined.select("node", F.coalesce("renamed", "component").alias("component"))
