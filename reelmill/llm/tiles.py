"""Cluster linked rows from candidate buckets without materializing the candidate pairs.

Items that share buckets are grouped into blocks of bounded size. A tile is either one block, or the items of two
blocks that share a bucket with the other block. Each pair is compared in at most one tile, however many buckets it
shares. A tile outputs one row per linked item, with its link count and the smallest item in its local component.
This splits a skewed bucket, even one with a third of all rows, into many normal-sized tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.batches import prepare_workers
from reelmill.operators.components import connected_components
from reelmill.operators.skew import lookup_join
from reelmill.session import shuffle_parallelism
from reelmill.sources.folders import Scratch, materialize

# Approximate maximum number of items per block, to keep each tile's pairwise matrix small.
BLOCK_ITEMS = 400

# Takes a tile's rows and a square mask of candidate pairs, and returns the mask of linked pairs.
Comparison = Callable[[pa.Table, np.ndarray], np.ndarray]


def cluster_linked_items(
    members: DataFrame,
    buckets: DataFrame,
    contents: DataFrame,
    compare: Comparison,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each `id` with `n_links` (the number of other ids it links to) and `component` (smallest reachable id).

    `members` maps each `id` to the `item` representing it and its exact duplicates, with their count as `copies`.
    The item is the smallest of those ids, or null for a row that cannot be linked. `buckets` has one row per `item`
    and `bucket`, with `load` giving the item's size as a fraction of a block. `contents` has each `item`, its
    `copies` and the columns `compare` reads. `members` and `buckets` should be cheap to re-read.
    """
    spark = members.sparkSession
    prepare_workers(spark)

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(compare, tile)

    with Scratch(spark) as scratch:
        exploded = contents.join(
            _assign_blocks(buckets, block_items, scratch), "item"
        ).withColumn("other", F.explode("others"))
        tiled = exploded.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        tiles = (
            tiled.drop("other", "others")
            .repartition(shuffle_parallelism(spark), "low", "high")
            .groupBy("low", "high")
        )
        tile_results = scratch.store(
            tiles.applyInArrow(process_tile, "item long, links long, root long")
        )
        clusters = lookup_join(
            members, _merge_tile_results(tile_results, scratch), "item", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        component = F.coalesce("component", "item", "id")
        return materialize(
            clusters.select(
                "id", n_links.alias("n_links"), component.alias("component")
            )
        )


def _assign_blocks(buckets: DataFrame, block_items: int, scratch: Scratch) -> DataFrame:
    """Assign a `block` to each `item` that shares a bucket, and list the blocks to compare it against in `others`."""
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("item").alias("leader"), F.count("*").alias("items")
    )
    leaders = scratch.store(bucket_stats.filter(F.col("items") > 1).drop("items"))
    # From here on, key each bucket by its smallest item, which collapses a group's many buckets into a few.
    load = F.greatest(F.max("load"), F.lit(1 / block_items)).cast("decimal(18, 9)")
    by_item = lookup_join(buckets, leaders, "bucket").groupBy("item")
    # Any `family` assignment is correct. Using the smallest leader keeps almost every near-duplicate group in one block.
    aggregations = (
        F.min("leader").alias("family"),
        F.collect_set("leader").alias("leaders"),
        load.alias("load"),
    )
    families = scratch.store(by_item.agg(*aggregations))

    block_counts = families.groupBy("family").agg(
        F.ceil(F.sum("load")).cast("long").alias("parts")
    )
    with_counts = lookup_join(
        families,
        scratch.store(block_counts.filter(F.col("parts") > 1)),
        "family",
        "left",
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("item"), "parts"))
    assignments = with_counts.select(
        "item", block.alias("block"), F.explode("leaders").alias("leader")
    )
    leader_blocks = assignments.groupBy("leader").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )
    joined = lookup_join(
        assignments,
        scratch.store(leader_blocks.filter(F.size("blocks") > 1)),
        "leader",
        "left",
    )
    candidate_blocks = F.array_union(
        F.array("block"), F.flatten(F.collect_set("blocks"))
    )
    return joined.groupBy("item", "block").agg(candidate_blocks.alias("others"))


def _merge_tile_results(tile_results: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each linked `item` with its total `links` and `component`. Only cross-tile components need merging."""
    aggregations = (
        F.sum("links").alias("links"),
        F.min("root").alias("node"),
        F.collect_set("root").alias("roots"),
    )
    linked = scratch.store(tile_results.groupBy("item").agg(*aggregations))
    cross_tile_edges = linked.filter(F.size("roots") > 1).select(
        "node", F.explode("roots")
    )
    if cross_tile_edges.isEmpty():
        return linked.select("item", "links", F.col("node").alias("component"))
    labelled = lookup_join(
        linked, connected_components(cross_tile_edges), "node", "left"
    )
    return labelled.select(
        "item", "links", F.coalesce("component", "node").alias("component")
    )


def _compare_tile(compare: Comparison, tile: pa.Table) -> pa.Table:
    tile = tile.take(np.unique(tile["item"].to_numpy(), return_index=True)[1])
    items, blocks, copies = (
        tile[name].to_numpy() for name in ("item", "block", "copies")
    )
    is_single_block = tile["low"][0] == tile["high"][0]
    adjacency = compare(
        tile,
        (
            np.less.outer(items, items)
            if is_single_block
            else np.less.outer(blocks, blocks)
        ),
    )
    adjacency = adjacency | adjacency.T
    has_links = adjacency.any(axis=1)
    columns = {
        "item": items,
        "links": adjacency @ copies,
        "root": items[_component_labels(adjacency)],
    }
    return pa.table({name: values[has_links] for name, values in columns.items()})


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    rows, columns = np.nonzero(adjacency)
    while (labels[rows] != labels[columns]).any():
        np.minimum.at(labels, labels[rows], labels[columns])
        labels = labels[labels]
    return labels
