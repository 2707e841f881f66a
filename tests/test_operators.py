"""Compare the generic operators with brute-force results, using tiny slice and block sizes to cover every code path."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmill.operators import overlap
from reelmill.operators.bipartite import NodeSet, run_alternating_updates
from reelmill.operators.components import connected_components
from reelmill.operators.frequent import frequent_items
from reelmill.operators.ranking import (
    with_global_row_number,
    salted_sort,
    top_per_group,
)
from reelmill.operators.running import with_preceding_max
from reelmill.operators.skew import lookup_join, repeat_rows
from reelmill.session import setting
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan
from tests.watching import PYTHON_OPERATORS, written_plans


@pytest.fixture
def uncoalesced(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    keys = ["hot"] * 60 + [None] * 30 + ["cold", "twice", "unknown"]
    df = make_df(
        spark, "key string, n int", [(key, index % 7) for index, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark,
        "key string, m int",
        zip(["hot", "cold", "twice", "twice", None, "unused"], range(6)),
    )
    salted_df = lookup_join(df, lookup_df, "key", how, min_hot_rows=5)
    unsalted_df = df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(salted_df, unsalted_df.collect())


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, nothing_is_small, uncoalesced, key
):
    df = make_df(spark, "key string", [(key,)] * 4_000).repartition(16)
    lookup_df = make_df(spark, "key string, m int", [("hot", 1)])
    assert (
        largest_partition_share(
            lookup_join(df, lookup_df, "key", "left", min_hot_rows=50)
        )
        < 0.5
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    joined_df = lookup_join(spark.range(10**9), spark.range(3), "id")
    plan = get_physical_plan(joined_df)
    assert "BroadcastHashJoin" in plan and "_slice" not in plan


def test_repeated_rows_are_numbered_and_distributed_across_partitions(spark):
    repeat_counts = {"big": 1_001, "exact": 20, "one": 1, "none": 0}
    repeated_df = repeat_rows(
        make_df(spark, "key string, n long", repeat_counts.items()), "n", min_slice=10
    )
    assert_same_rows(
        repeated_df,
        [
            (key, index + 1)
            for key, count in repeat_counts.items()
            for index in range(count)
        ],
    )
    assert largest_partition_share(repeated_df) < 0.3


def test_salted_sort_distributes_ties_across_partitions(spark, uncoalesced):
    assert (
        largest_partition_share(
            salted_sort(make_df(spark, "n int", [(1,)] * 2_000), ["n"])
        )
        < 0.3
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_rows_are_numbered_across_partitions(spark):
    assert_same_rows(
        with_global_row_number(spark.range(500), [F.desc("id")], "n"),
        [(value, 500 - value) for value in range(500)],
    )


def test_preceding_max_spans_block_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (group, position, position + rng.randrange(60))
        for group in "ab"
        for position in rng.sample(range(-50, 200), 80)
    ]
    expected = [
        (*row, max((v for g, p, v in rows if g == row[0] and p < row[1]), default=None))
        for row in rows
    ]
    assert_same_rows(
        with_preceding_max(
            make_df(spark, "g string, p long, v long", rows), "g", "p", "v", "m", 3
        ),
        expected,
    )


@pytest.mark.parametrize("salted", [False, True])
def test_connected_components_of_path_star_and_self_loop(request, spark, salted):
    if salted:
        request.getfixturevalue("nothing_is_small")
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1_000, n) for n in range(1_001, 1_050)),
        (2_000, 2_000),
    ]
    random.Random(2).shuffle(edges)
    nodes_by_component = defaultdict(set)
    with written_plans() as plans:
        labels = connected_components(make_df(spark, "a long, b long", edges)).collect()
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(151)),
        set(range(1_000, 1_050)),
        {2_000},
    ]
    assert len(labels) == 202 and all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )
    assert not [
        operator for operator in PYTHON_OPERATORS for plan in plans if operator in plan
    ]


def test_salting_hub_nodes_preserves_alternating_update_results(
    spark, nothing_is_small
):
    edges = [
        *(("hub", f"r{n}") for n in range(20)),
        *((f"l{n % 9}", "r0") for n in range(20)),
        ("l1", "r1"),
    ]
    right = dict.fromkeys((r for _, r in edges), 1.0)
    for _ in range(3):
        left = {
            key: sum(right[r] for left_node, r in edges if left_node == key)
            for key, _ in edges
        }
        right = {
            key: sum(left[left_node] for left_node, r in edges if r == key) / 2
            for _, key in edges
        }
    node_sets = NodeSet("l", F.sum("value")), NodeSet("r", F.sum("value") / 2)
    result_df = run_alternating_updates(
        make_df(spark, "l string, r string", edges),
        *node_sets,
        F.lit(1.0),
        3,
        min_hot_rows=4,
    )
    assert_same_rows(result_df, left.items())


def test_frequent_items_error_bounds_hold_when_sketch_overflows(spark):
    rng = random.Random(3)
    items = [str(int(rng.paretovariate(0.25))) for _ in range(30_000)]
    exact_counts, total = Counter(items), len(items)
    estimates = dict(
        frequent_items(
            make_df(spark, "item string", zip(items)), "item", 0.02, 0.01
        ).collect()
    )
    assert len(exact_counts) > 3_000
    assert {
        item for item, count in exact_counts.items() if count >= 0.02 * total
    } <= set(estimates)
    assert all(
        0 <= estimate - exact_counts[item] <= 0.01 * total
        for item, estimate in estimates.items()
    )


def random_memberships(large_baskets: int) -> dict[str, set[str]]:
    rng = random.Random(large_baskets)
    items = [f"i{index:02}" for index in range(24)]
    members_by_item = defaultdict(set)
    for member, size in enumerate(
        [20] * large_baskets + [rng.randint(1, 6) for _ in range(40)]
    ):
        for item in rng.sample(items if size > 6 else items[:12], size):
            members_by_item[item].add(f"m{member}")
    return members_by_item


@pytest.mark.parametrize(
    ("large_baskets", "max_hubs"), [(0, 64), (2, 64), (5, 64), (6, 4), (66, 64)]
)
def test_overlaps_are_exact_with_any_number_of_hubs(
    spark, monkeypatch, large_baskets, max_hubs
):
    monkeypatch.setattr(overlap, "MAX_HUBS", max_hubs)
    monkeypatch.setattr(overlap, "SHELF_ITEM_BITS", 1)
    monkeypatch.setattr(overlap, "NEAR_SHELF_BITS", large_baskets % 2)
    members_by_item = random_memberships(large_baskets)
    rows = [
        (member, item)
        for item, members in members_by_item.items()
        for member in members
    ]
    overlaps = overlap.Overlaps(
        make_df(spark, "m string, i string", rows * 2), min_shared=3, block_size=6
    )
    assert len(overlaps.hubs) == min(large_baskets, max_hubs)

    def count_support(*items):
        return len(set.intersection(*(members_by_item[item] for item in items)))

    expected_neighbours = []
    for item in members_by_item:
        pair_counts = {
            other: count_support(item, other)
            for other in members_by_item
            if other != item
        }
        candidates = [
            (other, n, n / math.sqrt(count_support(item) * count_support(other)))
            for other, n in pair_counts.items()
            if n >= 3
        ]
        candidates.sort(key=lambda entry: (-round(entry[2], 9), entry[0]))
        expected_neighbours += [
            (item, *entry, rank) for rank, entry in enumerate(candidates[:3], 1)
        ]
    assert_same_rows(overlaps.nearest(3), expected_neighbours)

    itemsets = [
        itemset
        for size in (2, 3)
        for itemset in itertools.combinations(sorted(members_by_item), size)
    ]
    expected_itemsets = [
        (count_support(*itemset), list(itemset), list(map(count_support, itemset)))
        for itemset in itemsets
        if count_support(*itemset) >= 3
    ]
    assert_same_rows(
        overlaps.frequent_sets().select("shared", "items.item", "items.size"),
        expected_itemsets,
    )


def test_near_ties_between_items_sharing_hubs_are_broken_by_name(spark):
    rows = [(f"hub{hub}", item) for hub in range(3) for item in "abcde"]
    overlaps = overlap.Overlaps(
        make_df(spark, "m string, i string", rows), min_shared=3, block_size=2
    )
    # Use synthetic audience sizes so large that the similarities differ only beyond the ninth decimal place.
    overlaps.items = overlaps.items.withColumn(
        "size", (10**8 - F.ascii("item")).cast("long")
    )
    assert_same_rows(
        overlaps.nearest(1).select("item", "neighbour"), zip("abcde", "baaaa")
    )
