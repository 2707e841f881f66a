"""URL filtering with host and path allow/block lists, falling back to association rules mined from labelled URLs."""

import math
import string
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.batches import prepare_workers
from reelmill.operators.skew import lookup_join
from reelmill.session import shuffle_parallelism
from reelmill.sources.folders import Scratch, materialize
from reelmill.sources.tables import create_local_table

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = pa.schema(
    {
        "tokens": pa.list_(pa.string()),
        "verdict": pa.string(),
        "confidence": pa.float64(),
        "support": pa.int64(),
    }
)


class ListRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


class TokenRule(NamedTuple):
    """An association rule from URL tokens to a verdict.

    Among labelled URLs with all the tokens, `confidence` is the fraction and `support` the number with the verdict.
    """

    tokens: list[str]
    verdict: str
    confidence: float
    support: int


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and a `/`, `?` or `#`. Empty if there is no `://`."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, which follows the host up to a `?` or `#`."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphanumeric tokens from a URL's host, path and query, such as `host:example` or `path:en`."""

    def tokenize(part_name: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{part_name}:"), token)
        )

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_token_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 3,
) -> list[TokenRule]:
    """Use FP-growth to mine token itemsets that predict the `verdict` of a `url`, highest confidence first.

    A rule must be supported by at least a `min_support` fraction of the distinct labelled URLs, and by at least
    `min_urls`. Its confidence must reach `min_confidence` and exceed that of every rule on a subset of its tokens.
    Rows with a null URL or an unknown verdict are ignored. All tokens of all labelled URLs are considered. An itemset
    is extended only while each token excludes a counterexample that the other tokens match; otherwise neither it nor
    any superset can improve on its subsets. Tokens that merely co-occur, as in a long shared path, are therefore
    never combined.
    """
    valid_urls = labelled_urls.select("url", "verdict").where(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    with Scratch(labelled_urls.sparkSession) as scratch:
        examples = scratch.store(
            valid_urls.distinct().select(
                url_tokens(F.col("url")).alias("tokens"), "verdict"
            )
        )
        total = examples.count()
        min_count = max(math.ceil(min_support * total), min_urls, 1)
        if min_count > total:
            return []
        prepare_workers(labelled_urls.sparkSession)
        nodes = _build_fp_tree_nodes(examples, min_count, scratch).repartition(
            shuffle_parallelism(labelled_urls.sparkSession), "token"
        )
        candidates = nodes.groupBy("token").applyInArrow(
            lambda group: _mine_token_rules(group, min_count, min_confidence),
            from_arrow_schema(_RULE_SCHEMA),
        )
        return _prune_redundant_rules(TokenRule(*rule) for rule in candidates.collect())


def filter_urls(
    pages: DataFrame,
    list_rules: Sequence[ListRule],
    token_rules: Sequence[TokenRule] = (),
    default: str | None = ALLOW,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, the matching list `rule`, `verdict` and `evidence`.

    The longest matching list rule takes precedence; ties go to the longer host, then to a block. If none matches, the
    first matching token rule applies and its tokens become the evidence; otherwise the verdict is `default`.
    A URL that is null or has no `://` has an empty host and path and gets the default. Other columns pass through
    unless an output column has the same name. Duplicate rows are preserved, but each distinct URL is evaluated once.
    """
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(url.alias("url")).distinct()
    list_matches = _with_matching_list_rule(
        urls.withColumns({"host": url_host(url), "path": url_path(url)}), list_rules
    )
    unlisted_tokens = F.when(F.col("listed").isNull(), url_tokens(url))
    token_matches = _join_token_rules(
        list_matches.withColumn("tokens", unlisted_tokens), token_rules, "left"
    )
    best_matches = token_matches.groupBy(*list_matches.columns).agg(
        F.min_by(F.struct("wanted", "foretold"), "rank").alias("mined")
    )
    verdict = F.coalesce("listed.verdict", "mined.foretold", F.lit(default))
    result_cols = [
        F.col("listed.rule"),
        verdict.alias("verdict"),
        F.col("mined.wanted").alias("evidence"),
    ]
    classified = materialize(best_matches.select("url", "host", "path", *result_cols))
    rows = pages.drop(*classified.columns[1:]).select(
        F.struct("*").alias("row"), url.alias("url")
    )
    return lookup_join(rows, classified, "url").select("row.*", *classified.columns[1:])


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*+)([^?#]*+)([^#]*+)", group
    )


def _with_matching_list_rule(urls: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Add the best matching rule and its verdict as `listed`, by joining on the host and its parent domains."""
    rules_df = create_local_table(
        urls.sparkSession, rules, "verdict string, domain string, prefix string"
    )
    depths = sorted({rule.host.count(".") + 1 for rule in rules}) or [1]
    domains = F.explode(
        F.array(*(F.substring_index("host", ".", -depth) for depth in depths))
    )
    join_condition = (F.col("above") == F.col("domain")) & F.col("path").startswith(
        F.col("prefix")
    )
    matches = urls.withColumn("above", domains).join(
        F.broadcast(rules_df), join_condition, "left"
    )
    rule = F.concat("domain", "prefix")
    ranked_rule = F.when(
        rule.isNotNull(),
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule")),
    )
    return matches.groupBy(*urls.columns).agg(F.max(ranked_rule).alias("listed"))


def _join_token_rules(df: DataFrame, rules: Sequence[TokenRule], how: str) -> DataFrame:
    """Join rows to the rules their `tokens` match, adding the rule's `rank`, tokens (`wanted`) and verdict (`foretold`).

    The inverted index keys each rule on a single token: the one that appears in the fewest rules.
    """
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    postings = [
        (min(rule.tokens, key=token_counts.get), rank, *rule[:2])
        for rank, rule in enumerate(rules)
    ]
    index = create_local_table(
        df.sparkSession,
        postings,
        "key string, rank int, wanted array<string>, foretold string",
    )
    join_condition = (F.col("token") == F.col("key")) & (
        F.size(F.array_except("wanted", "tokens")) == 0
    )
    return df.withColumn("token", F.explode_outer("tokens")).join(
        F.broadcast(index), join_condition, how
    )


def _build_fp_tree_nodes(
    examples: DataFrame, min_count: int, scratch: Scratch
) -> DataFrame:
    """Build FP-tree nodes: a `token`, its prefix `path` of more frequent tokens, and a count (`urls`) per `verdict`."""
    examples_with_id = scratch.store(
        examples.withColumn("example", F.monotonically_increasing_id())
    )
    occurrences = examples_with_id.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    frequent_tokens = scratch.store(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("urls"))
        .where(F.col("urls") >= min_count)
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("urls", "token")), asc=False)[
        "token"
    ]
    transactions = (
        lookup_join(occurrences, frequent_tokens, "token")
        .groupBy("example", "verdict")
        .agg(sorted_tokens.alias("tokens"))
    )
    nodes = (
        transactions.groupBy("tokens", "verdict")
        .count()
        .select("*", F.posexplode("tokens").alias("depth", "token"))
    )
    path = F.slice("tokens", 1, F.col("depth")).alias("path")
    return nodes.groupBy("token", path, "verdict").agg(F.sum("count").alias("urls"))


def _mine_token_rules(
    nodes: pa.Table, min_count: int, min_confidence: float
) -> pa.Table:
    """Mine the high-confidence rules whose rarest token is the one these nodes share. Tokens are listed rarest first."""

    def grow_itemset(
        tokens: list[str],
        positives: Counter,
        negatives: Counter,
        excluded: list[list],
        best_confidence: float,
    ) -> Iterator[tuple]:
        """Recursively extend an itemset, yielding `(tokens, confidence, support)` for each candidate rule.

        `positives` and `negatives` count URLs by prefix path. For each added token, `excluded` holds the negative
        paths that lack only that token.
        """
        confidence = positives.total() / (positives.total() + negatives.total())
        if confidence >= min_confidence and confidence > best_confidence:
            yield tokens, confidence, positives.total()
        for token, url_count in _count_tokens(positives).items() if negatives else ():
            if url_count < min_count:
                continue
            next_excluded = [
                [path for path in paths if token in path] for paths in excluded
            ]
            next_excluded.append([path for path in negatives if token not in path])
            if all(next_excluded):
                bases = _conditional_pattern_base(
                    positives, token
                ), _conditional_pattern_base(negatives, token)
                yield from grow_itemset(
                    [*tokens, token],
                    *bases,
                    next_excluded,
                    max(best_confidence, confidence),
                )

    path_counts = {ALLOW: Counter(), BLOCK: Counter()}
    for batch in nodes.to_batches(10_000):
        for node in batch.to_pylist():
            path_counts[node["verdict"]][tuple(map(sys.intern, node["path"]))] = node[
                "urls"
            ]
    rules = [
        TokenRule(tokens, verdict, confidence, support)._asdict()
        for verdict, opposite in ((ALLOW, BLOCK), (BLOCK, ALLOW))
        if path_counts[verdict].total() >= min_count
        for tokens, confidence, support in grow_itemset(
            [nodes["token"][0].as_py()],
            path_counts[verdict],
            path_counts[opposite],
            [],
            0,
        )
    ]
    return pa.Table.from_pylist(rules, _RULE_SCHEMA)


def _count_tokens(path_counts: Counter) -> Counter:
    token_counts = Counter()
    for path, url_count in path_counts.items():
        for token in path:
            token_counts[token] += url_count
    return token_counts


def _conditional_pattern_base(path_counts: Counter, token: str) -> Counter:
    """Return a token's conditional pattern base: the prefix paths leading to it, with their counts."""
    prefix_counts = Counter()
    for path, url_count in path_counts.items():
        if token in path:
            prefix_counts[path[: path.index(token)]] += url_count
    return prefix_counts


def _prune_redundant_rules(candidates: Iterable[TokenRule]) -> list[TokenRule]:
    """Keep rules whose confidence exceeds that of every rule on a subset of their tokens, highest confidence first."""
    rules, confidences, prefixes = [], {}, set()
    for rule in sorted(candidates, key=lambda rule: len(rule.tokens)):
        subsets = [(rule.verdict,)]
        for token in rule.tokens:
            subsets += [
                (*subset, token) for subset in subsets if (*subset, token) in prefixes
            ]
        if all(confidences.get(subset, 0) < rule.confidence for subset in subsets):
            key = (rule.verdict, *rule.tokens)
            confidences[key] = rule.confidence
            prefixes.update(key[:length] for length in range(2, len(key) + 1))
            rules.append(rule._replace(tokens=sorted(rule.tokens)))
    return sorted(
        rules,
        key=lambda rule: (-rule.confidence, -rule.support, len(rule.tokens), *rule[:2]),
    )
