"""Exact set overlaps between items: nearest neighbours and frequent itemsets.

Co-occurring pairs are generated from each member's basket of items, in blocks of bounded size. The members with the
largest baskets (hubs) skip pair generation: each item stores a bitmask of its hubs, and the number of shared hubs is
the popcount of two masks' bitwise AND. Masks are bucketed by their low bits (the `shelf` column), so buckets that
cannot contain a qualifying candidate are pruned. Nothing is capped or sampled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ranking import top_per_group
from reelmill.operators.skew import lookup_join
from reelmill.session import shuffle_parallelism
from reelmill.sources.folders import materialize

BLOCK_SIZE = 1_000
MAX_HUBS = 64

# Target about 2 ** 3 items per bucket, with at most 2 ** 12 buckets.
SHELF_ITEM_BITS, MAX_SHELF_BITS = 3, 12

# Buckets within this Hamming distance of an item's own are searched first, to tighten the pruning threshold.
NEAR_SHELF_BITS = 2


class Overlaps:
    """Find overlaps of at least `min_shared` members in a table of two non-null columns: member, then item."""

    def __init__(
        self, memberships: DataFrame, min_shared: int, block_size: int = BLOCK_SIZE
    ):
        self.min_shared = min_shared
        self.block_size = block_size
        self.memberships = materialize(memberships.toDF("member", "item").distinct())
        largest_baskets = (
            _find_large_baskets(self.memberships, block_size)
            .orderBy(F.desc("blocks"), "member")
            .limit(MAX_HUBS)
        )
        self.hubs = [row.member for row in largest_baskets.collect()]
        self.items = materialize(self._describe_items())

    def member_count(self) -> Column:
        """Return the number of distinct members as a scalar subquery."""
        return self.memberships.agg(F.count_distinct("member")).scalar()

    def nearest(self, k: int) -> DataFrame:
        """Find each item's `k` nearest neighbours by cosine similarity (to nine decimals), breaking ties by name.

        Returns `item`, `neighbour`, `shared`, `similarity` and `place`.
        """
        pairs = _symmetrize_pairs(self._basket_pairs())
        if len(self.hubs) >= self.min_shared:
            pairs = materialize(pairs)
            pairs = _merge_pair_counts(
                pairs, self._best_hub_pairs(self._ranked(pairs, k), k)
            )
        name_cols = F.col("item_a").alias("item"), F.col("item_b").alias("neighbour")
        return self._ranked(pairs, k).select(
            *name_cols, "shared", _cosine_similarity().alias("similarity"), "place"
        )

    def frequent_sets(self) -> DataFrame:
        """Return all frequent pairs and triples: the support `shared`, and `items`, a sorted array of (item, size)."""
        pairs = self._basket_pairs()
        if len(self.hubs) >= self.min_shared:
            bucketed = self._shelved_items()
            hub_pairs = self._visit(
                self._reachable_shelves(_alias_pair_side(bucketed, "a"), bucketed),
                bucketed,
            )
            pairs = _merge_pair_counts(
                pairs,
                hub_pairs.filter(F.col("a") < F.col("b")).select("a", "b", "shared"),
            )
        pairs = materialize(pairs)
        itemsets = pairs.select(F.array("a", "b").alias("ids"), "shared").union(
            self._triples(pairs)
        )
        entries = lookup_join(
            itemsets.withColumn("id", F.explode("ids")), self.items, "id", costly=True
        )
        items = F.sort_array(F.collect_list(F.struct("item", "size")))
        return entries.groupBy("ids", "shared").agg(items.alias("items")).drop("ids")

    def _describe_items(self) -> DataFrame:
        """Return the frequent items: `item`, `size`, the bitmask `hubs`, and a compact `id` increasing with size."""
        hub_bit = F.lit(0).cast("long")
        if self.hubs:
            position = F.array_position(F.lit(self.hubs), F.col("member")).cast("int")
            shifted = F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)
            hub_bit = F.when(F.col("member").isin(self.hubs), shifted).otherwise(
                hub_bit
            )
        items = self.memberships.groupBy("item").agg(
            F.count("*").alias("size"), F.bit_or(hub_bit).alias("hubs")
        )
        sorted_items = items.filter(F.col("size") >= self.min_shared).orderBy(
            "size", "item"
        )
        return sorted_items.withColumn("id", F.monotonically_increasing_id())

    def _meetings_outside_hubs(self) -> DataFrame:
        non_hub_df = self.memberships.filter(~F.col("member").isin(self.hubs))
        entries = lookup_join(non_hub_df, self.items, "item").select(
            "member", F.struct("id", "hubs").alias("entry")
        )
        if len(self.hubs) < MAX_HUBS:
            return _pairs_within_baskets(_build_baskets(entries))
        return _cooccurring_pairs(materialize(entries), self.block_size)

    def _basket_pairs(self) -> DataFrame:
        """Return the frequent pairs `a` < `b` that share at least one non-hub member."""
        shared_hubs = F.max(
            F.bit_count(F.col("one.hubs").bitwiseAND(F.col("other.hubs")))
        )
        return self._enough(
            self._meetings_outside_hubs(), shared=F.count("*") + shared_hubs
        )

    def _ranked(self, pairs: DataFrame, k: int) -> DataFrame:
        return top_per_group(self._name(pairs, "a", "b"), ["a"], _similarity_order(), k)

    def _best_hub_pairs(self, ranked_pairs: DataFrame, k: int) -> DataFrame:
        """Return the pairs that could reach an item's top `k` on shared hubs alone, given its current `ranked_pairs`.

        Items with the same signature (bitmask and size) have identical hub similarities, so each signature is searched
        once and only its first items by name are candidates. `k + 1` are kept because one may be the item itself.
        """
        bucketed = self._shelved_items()
        signature_cols = ["hubs_a", "size_a", "shelf_a"]
        candidates = materialize(
            top_per_group(bucketed, ["hubs", "size"], ["item"], k + 1).drop("place")
        )
        kth_similarity = ranked_pairs.filter(F.col("place") == k).select(
            "a", _round_similarity(_cosine_similarity()).alias("floor")
        )
        item_thresholds = (
            _alias_pair_side(bucketed, "a")
            .join(kth_similarity, "a", "left")
            .fillna(0, "floor")
        )
        thresholds = materialize(
            item_thresholds.groupBy(signature_cols).agg(F.min("floor").alias("floor"))
        )

        def search_buckets(queries: DataFrame, bucket_filter: Column) -> DataFrame:
            # A candidate sharing `most` hubs has at least that many members, plus its bucket's unshared hubs.
            unshared_hubs = F.bit_count(
                F.col("shelf_b").bitwiseAND(F.bitwise_not("hubs_a"))
            )
            upper_bound = _cosine_similarity(
                F.col("most"), F.greatest("least_size", F.col("most") + unshared_hubs)
            )
            buckets = self._reachable_shelves(queries, candidates).filter(
                bucket_filter & (upper_bound >= F.col("floor") - 1e-9)
            )
            matches = self._visit(buckets, candidates).filter(
                _cosine_similarity() >= F.col("floor") - 1e-9
            )
            return top_per_group(matches, signature_cols, _similarity_order(), k + 1)

        is_near = (
            F.bit_count(F.col("shelf_a").bitwiseXOR(F.col("shelf_b")))
            <= NEAR_SHELF_BITS
        )
        near_matches = materialize(search_buckets(thresholds, is_near))
        near_thresholds = near_matches.filter(F.col("place") == k + 1).select(
            *signature_cols, _round_similarity(_cosine_similarity()).alias("floor")
        )
        updated_thresholds = materialize(
            thresholds.union(near_thresholds)
            .groupBy(signature_cols)
            .agg(F.max("floor").alias("floor"))
        )
        top_matches = near_matches.unionByName(
            search_buckets(updated_thresholds, ~is_near)
        ).select(*signature_cols, "b", "shared")
        pairs = lookup_join(
            _alias_pair_side(bucketed, "a"), top_matches, signature_cols
        )
        return pairs.filter(F.col("a") != F.col("b")).select("a", "b", "shared")

    def _shelved_items(self) -> DataFrame:
        """Return the items with at least `min_shared` hubs, with their bucket id in `shelf`."""
        items = self.items.filter(F.bit_count("hubs") >= self.min_shared)
        bucket_bits = min(
            max(items.count().bit_length() - SHELF_ITEM_BITS, 0), MAX_SHELF_BITS
        )
        return items.withColumn(
            "shelf", F.col("hubs").bitwiseAND((1 << bucket_bits) - 1)
        )

    def _reachable_shelves(
        self, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Pair each query with every bucket in which it could share at least `min_shared` hubs.

        `most` is an upper bound on the shared hubs, and `least_size` is the bucket's minimum item size.
        """
        bucket_stats = candidates.groupBy(F.col("shelf").alias("shelf_b")).agg(
            F.bit_or("hubs").alias("any_hubs"), F.min("size").alias("least_size")
        )
        repartitioned = queries.repartition(shuffle_parallelism(queries.sparkSession))
        with_buckets = repartitioned.withColumn(
            "shelves", bucket_stats.agg(F.collect_list(F.struct("*"))).scalar()
        )
        exploded = with_buckets.select(*queries.columns, F.inline("shelves"))
        max_shared = F.bit_count(F.col("hubs_a").bitwiseAND(F.col("any_hubs")))
        return exploded.withColumn("most", max_shared).filter(
            F.col("most") >= self.min_shared
        )

    def _visit(self, query_buckets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join queries to candidates by bucket and keep the pairs with at least `min_shared` hubs `shared`."""
        pairs = lookup_join(query_buckets, _alias_pair_side(candidates, "b"), "shelf_b")
        shared = F.bit_count(F.col("hubs_a").bitwiseAND(F.col("hubs_b"))).cast("long")
        return pairs.withColumn("shared", shared).filter(
            F.col("shared") >= self.min_shared
        )

    def _triples(self, pairs: DataFrame) -> DataFrame:
        """Find frequent triples by counting co-occurrences among the items paired with the least frequent item `a`."""
        member_items = materialize(
            lookup_join(self.memberships, self.items, "item").select("member", "id")
        )
        candidate_pairs = lookup_join(member_items.toDF("member", "a"), pairs, "a")
        member_pairs = candidate_pairs.join(
            member_items.toDF("member", "b"), ["member", "b"], "left_semi"
        )
        entries = member_pairs.select(
            F.struct("member", F.col("a").alias("rarest")).alias("member"),
            F.struct(F.col("b").alias("id")).alias("entry"),
        )
        triples = self._enough(
            _cooccurring_pairs(materialize(entries), self.block_size),
            "member.rarest",
            shared=F.count("*"),
        )
        return triples.select(F.array("rarest", "a", "b").alias("ids"), "shared")

    def _enough(
        self, cooccurrences: DataFrame, *scope: str, shared: Column
    ) -> DataFrame:
        pairs = cooccurrences.groupBy(
            *scope, F.col("one.id").alias("a"), F.col("other.id").alias("b")
        )
        return pairs.agg(shared.alias("shared")).filter(
            F.col("shared") >= self.min_shared
        )

    def _name(self, rows: DataFrame, *ids: str) -> DataFrame:
        """Add `item_x`, `size_x` and `hubs_x` for each id column x."""
        for id_col in ids:
            rows = lookup_join(
                rows, _alias_pair_side(self.items, id_col), id_col, costly=True
            )
        return rows


def _alias_pair_side(items: DataFrame, side: str) -> DataFrame:
    """Alias items as one side of a pair: rename `id` to `side` and suffix all other columns with it."""
    return items.toDF(
        *(side if name == "id" else f"{name}_{side}" for name in items.columns)
    )


def _cosine_similarity(
    shared: Column | str = "shared", size_b: Column | str = "size_b"
) -> Column:
    return F.try_divide(
        shared, F.sqrt(F.try_multiply(F.col("size_a").cast("double"), size_b))
    )


def _round_similarity(similarity: Column) -> Column:
    return F.round(similarity, 9)


def _similarity_order() -> list[Column]:
    return [_round_similarity(_cosine_similarity()).desc(), F.col("item_b")]


def _find_large_baskets(memberships: DataFrame, block_size: int) -> DataFrame:
    num_blocks = F.ceil(F.count("*") / block_size).cast("int")
    return (
        memberships.groupBy("member")
        .agg(num_blocks.alias("blocks"))
        .filter(F.col("blocks") > 1)
    )


def _build_baskets(entries: DataFrame, *block_cols: str) -> DataFrame:
    repartitioned = entries.repartition(
        shuffle_parallelism(entries.sparkSession), "member", *block_cols
    )
    return repartitioned.groupBy("member", *block_cols).agg(
        F.sort_array(F.collect_list("entry")).alias("basket")
    )


def _cooccurring_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """Return the pairs `one` < `other` in each member's basket, distributing large baskets across tasks in blocks."""
    large_baskets = _find_large_baskets(entries, block_size)
    if large_baskets.isEmpty():
        return _pairs_within_baskets(_build_baskets(entries))
    with_blocks = lookup_join(entries, large_baskets, "member", "left").withColumn(
        "block", F.pmod(F.hash("entry"), "blocks")
    )
    baskets = materialize(_build_baskets(with_blocks, "block"))
    split_baskets = baskets.filter(F.col("block").isNotNull())
    later_blocks = split_baskets.filter(F.col("block") > 0).select(
        "member",
        F.col("basket").alias("later"),
        F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"),
    )
    cross_block_pairs = (
        later_blocks.join(split_baskets, ["member", "block"])
        .repartition(shuffle_parallelism(entries.sparkSession))
        .select("member", "later", F.explode("basket").alias("x"))
        .select("member", "x", F.explode("later").alias("y"))
        .select(
            "member",
            F.least("x", "y").alias("one"),
            F.greatest("x", "y").alias("other"),
        )
    )
    return _pairs_within_baskets(baskets).union(cross_block_pairs)


def _pairs_within_baskets(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select(
        "member", "basket", F.posexplode("basket").alias("index", "one")
    )
    remaining_entries = F.slice("basket", F.col("index") + 2, F.size("basket"))
    return exploded.select("member", "one", F.explode(remaining_entries).alias("other"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = F.struct("a", "b")
    reverse = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(F.inline(F.array(forward, reverse)), "shared")


def _merge_pair_counts(pairs: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate pairs, keeping the higher count because it includes both hub and non-hub members."""
    return (
        pairs.unionByName(hub_pairs)
        .groupBy("a", "b")
        .agg(F.max("shared").alias("shared"))
    )
