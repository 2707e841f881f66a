"""Test URL filters against plain Python reference implementations. All URLs are synthetic."""

import itertools
import random
import re
from collections import Counter

from reelmill.llm.queries import SITE_RULES, url_verdicts
from reelmill.llm.urls import (
    ALLOW,
    BLOCK,
    ListRule,
    TokenRule,
    filter_urls,
    mine_token_rules,
)
from reelmill.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.samples import collect_by_key, with_conflicting_columns

URL_CASES = [
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
    (
        "https://A.B.Example.COM/en/?x=/y#z",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://m.www.example.com/en/x",
        "m.www.example.com",
        "/en/x",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", ALLOW),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
    ("http://example.com?next=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("x://net/es/a://b/c", "net", "/es/a://b/c", "net/es/", BLOCK),
    ("http://É.net/fr/\nx#", "É.net", "/fr/\nx", "net/fr/", BLOCK),
    ("http://a.net/es", "a.net", "/es", None, None),
    (
        f"http://a.net/es/{'x/' * 50_000}",
        "a.net",
        f"/es/{'x/' * 50_000}",
        "net/es/",
        BLOCK,
    ),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_urls(spark, urls):
    return create_local_table(spark, [(url,) for url in urls], "url string")


def make_labelled_urls(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "url string, verdict string"), "tokens", "items"
    )


def tokenize_url(url: str) -> list[str]:
    host, path = url.removeprefix("http://").split("/", 1)
    parts = {"host": host, "path": path}
    return sorted(
        {
            f"{kind}:{token}"
            for kind, part in parts.items()
            for token in re.findall(r"\w+", part)
        }
    )


def test_list_rules_handle_edge_case_urls_duplicates_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        make_urls(spark, [row[0] for row in URL_CASES] * 2),
        "host",
        "verdict",
        "row",
        "rank",
    )
    result_df = filter_urls(pages_df, SITE_RULES, default=None)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), URL_CASES * 2
    )
    assert {"row", "rank", "odd.name"} < set(result_df.columns)


def test_list_rules_override_token_rules_and_ties_resolve_to_block(spark):
    list_rules = [
        ListRule(ALLOW, "a.test", "/"),
        ListRule(ALLOW, "b.test", "/"),
        ListRule(BLOCK, "b.test", "/"),
    ]
    token_rules = [
        TokenRule(["host:test", "path:x"], BLOCK, 1, 9),
        TokenRule(["path:x"], ALLOW, 0.9, 9),
    ]
    expected = {
        "a.test/x": ALLOW,
        "b.test/y": BLOCK,
        "c.test/x": BLOCK,
        "c.org/x": ALLOW,
        "x.test/y": "open",
    }
    result_df = filter_urls(
        make_urls(spark, [f"http://{url}" for url in expected]),
        list_rules,
        token_rules,
        default="open",
    )
    assert {
        row.url.removeprefix("http://"): row.verdict for row in result_df.collect()
    } == expected


def test_mined_rules_match_brute_force(spark):
    rng, rows = random.Random(1), set()
    for i in range(400):
        host = rng.choice(["news", "shop", "casino"])
        words = rng.sample(["free", "pills", "cheap", "blog", "faq"], 2)
        is_blocked = (host == "casino" or set(words) == {"cheap", "pills"}) != (
            rng.random() < 0.03
        )
        rows.add(
            (
                f"http://{host}.test/{'-'.join(words)}/{i}",
                BLOCK if is_blocked else ALLOW,
            )
        )
    counts = Counter(
        (itemset, verdict)
        for url, verdict in rows
        for size in range(1, 6)
        for itemset in itertools.combinations(tokenize_url(url), size)
    )

    def compute_confidence(itemset, verdict):
        return counts[itemset, verdict] / (
            counts[itemset, ALLOW] + counts[itemset, BLOCK]
        )

    def is_rule(itemset, verdict):
        subsets = [
            subset
            for size in range(1, len(itemset))
            for subset in itertools.combinations(itemset, size)
        ]
        confidence = compute_confidence(itemset, verdict)
        return (
            counts[itemset, verdict] >= 8
            and confidence >= 0.9
            and all(
                compute_confidence(subset, verdict) < confidence for subset in subsets
            )
        )

    noise_rows = [
        *list(rows)[:1] * 200,
        (None, BLOCK),
        ("http://news.test/", None),
        ("http://news.test/", "unsure"),
    ]
    rules = mine_token_rules(
        make_labelled_urls(spark, [*rows, *noise_rows]), min_support=0.02
    )
    assert_same_rows(
        rules,
        [
            (list(key[0]), key[1], compute_confidence(*key), counts[key])
            for key in counts
            if is_rule(*key)
        ],
    )

    unseen_urls = [
        "http://casino.org/",
        "http://other.org/pills/cheap",
        "http://other.org/cheap",
        "http://news.test/faq",
    ]
    for row in filter_urls(make_urls(spark, unseen_urls), [], rules).collect():
        first_match = next(
            (rule for rule in rules if set(rule.tokens) <= set(tokenize_url(row.url))),
            None,
        )
        assert (row.evidence, row.verdict) == (
            first_match[:2] if first_match else (None, ALLOW)
        )
        assert (row.verdict == BLOCK) == (row.url in unseen_urls[:2])


def test_long_shared_path_avoids_itemset_explosion(spark):
    shared_path = "/".join(f"part{i}" for i in range(60))
    rows = [
        (
            (f"http://bad.test/{shared_path}/{n}", BLOCK)
            if n % 3
            else (f"http://good.test/{n}", ALLOW)
        )
        for n in range(60)
    ]
    rules = mine_token_rules(make_labelled_urls(spark, rows))
    assert {rule.verdict for rule in rules} == {ALLOW, BLOCK} and all(
        len(rule.tokens) == 1 for rule in rules
    )


def test_frequent_site_tokens_do_not_displace_discriminative_tokens(spark):
    base_url = "http://busy.test/" + "/".join(f"part{i}" for i in range(10))
    suffixes = {
        "": (ALLOW, 300),
        "bet": (BLOCK, 9),
        "cheap": (ALLOW, 9),
        "pills": (ALLOW, 9),
        "cheap/pills": (BLOCK, 9),
    }
    rows = [
        (f"{base_url}/{suffix}/p{n}", verdict)
        for suffix, (verdict, count) in suffixes.items()
        for n in range(count)
    ]
    rows += [(f"http://other.test/{n}", BLOCK) for n in range(600)]
    rules = mine_token_rules(make_labelled_urls(spark, rows))
    assert TokenRule(["path:bet"], BLOCK, 1, 9) in rules
    assert TokenRule(["path:cheap", "path:pills"], BLOCK, 1, 9) in rules


def test_mined_rules_for_long_urls_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(13)]
    paths = ["/".join(rng.sample(words, rng.randint(6, 10))) for _ in range(150)]
    rows = {(f"http://test/{path}", rng.choice([ALLOW, BLOCK])) for path in paths}
    counts = Counter(
        (frozenset(itemset), verdict)
        for size in range(1, 12)
        for url, verdict in rows
        for itemset in itertools.combinations(tokenize_url(url), size)
    )
    max_confidence, expected = {}, []
    for (itemset, verdict), count in counts.items():
        confidence = count / (counts[itemset, ALLOW] + counts[itemset, BLOCK])
        max_subset_confidence = max(
            max_confidence.get((itemset - {token}, verdict), 0) for token in itemset
        )
        max_confidence[itemset, verdict] = max(confidence, max_subset_confidence)
        if count >= 3 and confidence >= 0.7 and confidence > max_subset_confidence:
            expected.append((sorted(itemset), verdict, confidence, count))
    assert sorted(
        mine_token_rules(make_labelled_urls(spark, list(rows)), min_confidence=0.7)
    ) == sorted(expected)


def test_nested_paths_with_mixed_verdicts_avoid_itemset_explosion(spark):
    paths = ["/".join(f"part{i}" for i in range(depth)) for depth in range(1, 61)]
    rows = [
        (f"http://deep.test/{path}", verdict)
        for path in paths
        for verdict in (ALLOW, BLOCK)
    ]
    rows += [(f"http://deep.test/{paths[-1]}/bet/{n}", BLOCK) for n in range(5)]
    assert mine_token_rules(make_labelled_urls(spark, rows)) == [
        TokenRule(["path:bet"], BLOCK, 1, 5)
    ]


def test_handles_empty_input(spark):
    assert mine_token_rules(make_labelled_urls(spark, [])) == []
    assert filter_urls(make_urls(spark, []), SITE_RULES).isEmpty()


def test_every_sample_page_gets_a_verdict(spark, small_data):
    rows_by_page_id = collect_by_key(url_verdicts(spark, small_data), "page_id")
    assert (
        len(rows_by_page_id)
        == spark.read.parquet(f"{small_data}/pages.parquet").count()
    )
    for row in rows_by_page_id.values():
        host_rules = [
            rule for rule in SITE_RULES if f".{row.host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule.path)]
        if matching_rules:
            longest_match = max(
                matching_rules, key=lambda rule: len(rule.host + rule.path)
            )
            assert (row.rule, row.verdict) == (
                longest_match.host + longest_match.path,
                longest_match.verdict,
            )
    assert {row.verdict for row in rows_by_page_id.values() if row.rule is None} == {
        ALLOW,
        BLOCK,
    }
