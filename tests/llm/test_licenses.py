"""Tests for license detection. The surrounding texts and modified notices are synthetic."""

import math
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm.license_templates import TEMPLATES, LicenseTemplate
from reelmill.llm.licenses import MAX_SPAN_RATIO, patience_alignment, scan_licenses
from reelmill.llm.queries import document_licenses, read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    reference_lcs_length,
    random_text,
    replace_random_words,
)

WORDS = st.lists(st.integers(0, 9), max_size=14)


@given(WORDS, WORDS)
def test_alignment_is_common_subsequence_and_lcs_for_unique_words(left, right):
    pairs = patience_alignment(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(patience_alignment(left, left)) == len(left)
    left, right = list(dict.fromkeys(left)), list(dict.fromkeys(right))
    assert len(patience_alignment(left, right)) == reference_lcs_length(left, right)


def test_aligns_repeated_words_between_anchors():
    left = "the cat x the dog y the end".split()
    right = "the cat the dog the end".split()
    assert patience_alignment(left, right) == [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 3),
        (6, 4),
        (7, 5),
    ]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(1)
    notices = [
        template.text.upper().replace(" ", "\n# ").rstrip(".") for template in TEMPLATES
    ]
    texts = [
        f"{random_text(rng, 50)} the {notice} the {random_text(rng, 50)}"
        for notice in notices
    ]
    for doc_id, row in collect_by_key(
        scan_licenses(make_documents(spark, texts))
    ).items():
        assert (row.license, row.coverage) == (TEMPLATES[doc_id].license, 1)
        assert [row.text[match.start : match.end] for match in row.matches] == [
            notices[doc_id]
        ]


def test_handles_modified_fragmented_and_multiple_notices(spark):
    rng = random.Random(2)
    mit_grant = next(
        template.text for template in TEMPLATES if "sublicense" in template.text
    )
    cases = {
        replace_random_words(rng, mit_grant, 6): ["MIT"],
        replace_random_words(rng, mit_grant, 25): [],
        "Released under the Acme License.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        f"Released {random_text(rng, 9)} under the {random_text(rng, 9)} MIT {random_text(rng, 9)} License": [],
        f"{random_text(rng, 50_000)} All rights reserved.": ["All-Rights-Reserved"],
        "Licensed under CC BY-NC 4.0. Older parts: licensed under CC BY 4.0.": [
            "CC-BY-NC-4.0",
            "CC-BY-4.0",
        ],
        "Released under the MIT License. " * 3: ["MIT"] * 3,
    }
    for row in scan_licenses(make_documents(spark, list(cases))).collect():
        assert [match.license for match in row.matches] == cases[row.text]


def test_pruning_texts_and_windows_causes_no_false_negatives(spark):
    rng = random.Random(3)
    template_words = "a b c a d e".split()
    texts = [" ".join(rng.choices("abcdex", k=rng.randint(0, 40))) for _ in range(300)]
    window_size = math.ceil(MAX_SPAN_RATIO * len(template_words))
    scanned = scan_licenses(
        make_documents(spark, texts),
        [LicenseTemplate("T", " ".join(template_words))],
        min_coverage=0.6,
    ).collect()
    for row in scanned:
        doc_words = row.text.split()
        windows = [
            doc_words[start : start + window_size]
            for start, word in enumerate(doc_words)
            if word in template_words
        ]
        max_coverage = max(
            (
                len(patience_alignment(window, template_words)) / len(template_words)
                for window in windows
            ),
            default=0,
        )
        assert bool(row.matches) == (max_coverage >= 0.6)
    assert 30 < sum(bool(row.matches) for row in scanned) < 270


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS, "license", "matches")
    scanned = (
        scan_licenses(docs_df.union(docs_df))
        .select("license", "coverage", "matches", "`odd.name`")
        .collect()
    )
    assert scanned == [(None, 0, [], "given")] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_flags_exactly_the_sample_documents_with_a_notice(spark, small_data):
    docs_by_id = collect_by_key(read_corpus_table(spark, small_data, "documents"))
    notice_pattern = re.compile(r"(?i)(?:sed\W+under|rights\W+reserved)\b")
    expected_ids = {
        doc_id for doc_id, row in docs_by_id.items() if notice_pattern.search(row.text)
    }
    assert {
        row.doc_id
        for row in document_licenses(spark, small_data).collect()
        if row.license
    } == expected_ids
