"""Synthetic texts and helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.sources.tables import create_local_table

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so ve an el".split(),
    "bb": "sch ung ber keit ach ein tz pf ü ö".split(),
    "cc": "да ни ко сть ра ве ль ом".split(),
}

EDGE_CASE_TEXTS = [None, "", " \n\t", "1 2 3 !?", "\U0001f3ac", "a\x00b", "é" * 30_000]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text with random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: list[str | None], *conflicting_columns: str
) -> DataFrame:
    """Create documents with IDs from 0, plus columns whose names may collide with an operator's internal columns."""
    return with_conflicting_columns(
        create_local_table(spark, list(enumerate(texts)), "doc_id long, text string"),
        *conflicting_columns,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("given") for name in (*names, "odd.name")})


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_lcs_length(left: list, right: list) -> int:
    """Compute the length of the longest common subsequence with standard dynamic programming."""
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def brute_force_components(ids: list[int], has_edge) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the minimum ID in its connected component by checking all pairs."""
    neighbors = {
        node: [other for other in ids if other != node and has_edge(node, other)]
        for node in ids
    }
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in ids}
