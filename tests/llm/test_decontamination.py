"""Decontamination tests using injected benchmark items, an exact SVD and a reference LCS implementation."""

import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm import decontamination
from reelmill.llm.decontamination import (
    SearchConfig,
    longest_common_subsequence,
    find_leaks,
    flag_contaminated,
)
from reelmill.llm.latent import FEATURES, Passages, compute_idf, singular_directions
from reelmill.llm.queries import benchmark_contamination, read_corpus_table
from reelmill.llm.words import letters_and_digits, split_words
from reelmill.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    reference_lcs_length,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.watching import written_plans

SEARCH = SearchConfig()
WORDS = st.lists(st.integers(0, 5), max_size=90)


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "item_id long, text string, answer string"),
        "doc_id",
        "coverage",
    )


@given(WORDS, WORDS)
def test_lcs_matches_reference_implementation(pattern, text):
    length, end = longest_common_subsequence(pattern, text)
    assert (
        length
        == reference_lcs_length(pattern, text)
        == reference_lcs_length(pattern, text[:end])
    )
    assert not length or reference_lcs_length(pattern, text[: end - 1]) < length


def test_distributed_svd_matches_exact_svd(spark):
    rng = random.Random(1)
    topics = [random_text(rng, 12).split() for _ in range(4)]
    texts = [
        " ".join(rng.choices(topics[n % 7 % 4], k=rng.randint(1, 70)))
        for n in range(60)
    ]
    documents = create_local_table(
        spark, [(text, 1.0) for text in texts], "text string, weight float"
    ).repartition(3)
    idf, _ = compute_idf(documents)
    passages = Passages.of(split_words(texts, letters_and_digits))
    windows = np.hstack(
        [passages.strides[passages.firsts], passages.strides[passages.firsts + 1]]
    )
    matrix = (
        np.array([np.bincount(window, minlength=FEATURES + 1) for window in windows])
        * idf
    )
    exact_u = np.linalg.svd(matrix[:, matrix.any(axis=0)], full_matrices=False).U[:, :4]
    assert np.abs(
        exact_u.T @ matrix @ singular_directions(documents, idf, 4)
    ) == pytest.approx(np.eye(4), abs=0.01)


def test_idf_counts_duplicate_documents(spark):
    idf, word_count = compute_idf(make_documents(spark, ["often"] * 9 + ["once"]))
    features = split_words(["often once"], letters_and_digits).hashes % FEATURES
    assert word_count == 240 and idf[features] == pytest.approx(
        np.log([21 / 9.5, 21 / 1.5])
    )


def test_latent_space_uses_every_document_in_large_corpus(spark, monkeypatch):
    # Each synthetic document repeats two words that appear in no other document.
    pairs = [f"left{n} right{n} " for n in range(24)]
    spaces = []
    original_latent_space = decontamination.latent_space
    monkeypatch.setattr(
        decontamination,
        "latent_space",
        lambda *args: spaces.append(original_latent_space(*args)) or spaces[-1],
    )
    benchmark = make_benchmark(spark, [(1, random_text(random.Random(6), 40), None)])
    assert find_leaks(
        make_documents(spark, [pair * 30_000 for pair in pairs]), benchmark
    ).isEmpty()
    vectors = Passages.of(
        split_words("".join(pairs).split(), letters_and_digits)
    ).embed(*spaces)
    assert vectors[0::2] @ vectors[1::2].T == pytest.approx(np.eye(len(pairs)), abs=0.3)


def test_detects_copies_and_paraphrases_without_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 6_000)
    rng = random.Random(2)
    items = [
        *(random_text(rng, length) for length in range(8, 68, 2)),
        random_text(rng, 600),
    ]
    question = random_text(rng, 40)
    answer = "forty two"
    paraphrase = replace_random_words(rng, question, 12)

    def pad_with_noise(passage: str, max_prefix_words: int = 90) -> str:
        return f"{random_text(rng, rng.randint(0, max_prefix_words))} {passage} {random_text(rng, rng.randint(0, 90))}"

    contaminated = {
        **{pad_with_noise(item): item_id for item_id, item in enumerate(items)},
        items[0]: 0,
        pad_with_noise(items[5].upper().replace(" ", "!!\n")): 5,
        pad_with_noise(items[6], max_prefix_words=60_000): 6,
        pad_with_noise(replace_random_words(rng, items[20], 5)): 20,
        pad_with_noise(" ".join(items[30].split()[200:400])): 30,
        pad_with_noise(f"{paraphrase} so it is {answer}."): 77,
    }
    clean = [
        *(random_text(rng, 300) for _ in range(100)),
        pad_with_noise(paraphrase),
        pad_with_noise(" ".join(reversed(items[20].split()))),
        pad_with_noise(" ".join(items[20].split()[:12])),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_rows = [
        *((n, item, None) for n, item in enumerate(items)),
        *[(77, question, answer)] * 2,
    ]
    benchmark_rows += [(80, None, None), (81, "", "x"), (82, "ka lo", None)]
    documents = make_documents(
        spark, [*contaminated, *clean], "item_id", "start", "weight"
    )
    leaks = collect_by_key(
        find_leaks(
            documents.union(documents.limit(3)),
            make_benchmark(spark, benchmark_rows),
            SEARCH,
        )
    )
    assert {doc_id: row.item_id for doc_id, row in leaks.items()} == dict(
        enumerate(contaminated.values())
    )
    assert all(
        text[leaks[n].start : leaks[n].end] == items[n]
        for n, text in zip(range(30), contaminated)
    )
    assert (
        leaks[len(contaminated) - 1].answered
        and leaks[len(contaminated) - 1].coverage < 0.8
    )


def test_detects_short_items_within_longer_text(spark):
    # The items and their modified copies are synthetic.
    rng = random.Random(4)
    items = [random_text(rng, length, "bb") for length in (6, 7, 8, 10, 12, 16, 23, 35)]
    injections = [
        (n, num_edits)
        for n in range(len(items))
        for num_edits in (0, 1)
        for _ in range(15)
    ]
    texts = [
        f"{random_text(rng, rng.randint(20, 60))} {replace_random_words(rng, items[n], k)} {random_text(rng, 40)}"
        for n, k in injections
    ]
    first_word, rest = items[0].split(" ", 1)
    texts += [
        f"{first_word} {random_text(rng, 14)} {rest}",
        " ".join(items[0].split()[:3]),
        " ".join(items[0].split()[3:]),
    ]
    benchmark = make_benchmark(spark, [(n, item, None) for n, item in enumerate(items)])
    leaks = collect_by_key(find_leaks(make_documents(spark, texts), benchmark, SEARCH))
    expected = [
        (n, pytest.approx(1 - num_edits / len(items[n].split())))
        for n, num_edits in [*injections, (0, 1)]
    ]
    assert {
        doc_id: (row.item_id, row.coverage) for doc_id, row in leaks.items()
    } == dict(enumerate(expected))


def test_detects_long_item_excerpts_at_any_offset(spark):
    # The item and its modified excerpts are synthetic.
    rng = random.Random(5)
    item_words = random_text(rng, 192, "bb").split()
    exact_excerpts = [
        " ".join(item_words[start : start + size])
        for start, size in ((30, 130), (20, 152), (58, 77), (80, 36))
    ]
    modified_excerpts = [
        " ".join(
            "other" if n % 8 == 4 else word
            for n, word in enumerate(item_words[start : start + 96])
        )
        for start in range(0, 97, 7)
    ]
    texts = [
        f"{random_text(rng, 50)} {excerpt} {random_text(rng, 50)}"
        for excerpt in [*exact_excerpts, *modified_excerpts]
    ]
    clean = [" ".join(item_words[60:95]), " ".join(item_words[95:130])]
    benchmark = make_benchmark(spark, [(1, " ".join(item_words), "forty two")])
    leaks = collect_by_key(
        find_leaks(make_documents(spark, [*texts, *clean]), benchmark, SEARCH)
    )
    expected_coverages = [1, 1, 77 / 96, 36 / 96, *[84 / 96] * len(modified_excerpts)]
    assert {doc_id: row.coverage for doc_id, row in leaks.items()} == dict(
        enumerate(expected_coverages)
    )
    assert all(
        texts[n][leaks[n].start : leaks[n].end].split() == excerpt.split()[:96]
        for n, excerpt in enumerate(exact_excerpts)
    )


def test_batches_blocks_per_pass_and_deduplicates_items_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 1)
    rng = random.Random(3)
    items = [(item_id, random_text(rng, 40), None) for item_id in (1, 2, 2)]
    first, second, third = (text for _, text, _ in items)
    documents = make_documents(
        spark,
        [
            first,
            second,
            f"{replace_random_words(rng, second, 3)} {third}",
            random_text(rng, 300),
        ],
    )
    with written_plans() as plans:
        leaks = find_leaks(
            documents,
            make_benchmark(spark, items),
            replace(SEARCH, blocks_per_pass=2, rank=32),
        )
    assert {
        n: (row.item_id, row.coverage) for n, row in collect_by_key(leaks).items()
    } == {0: (1, 1), 1: (2, 1), 2: (2, 1)}
    assert sum("ArrowEvalPython" in plan for plan in plans) == 2


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a b c d e f g", None)]), (["a b c d e f g", None], [])],
)
def test_empty_corpus_or_benchmark_flags_no_documents(spark, texts, items):
    flagged = flag_contaminated(
        make_documents(spark, texts), make_benchmark(spark, items), SEARCH
    )
    assert sorted(flagged.collect()) == [
        (doc_id, False, 0, None, 0) for doc_id in range(len(texts))
    ]


def test_sample_contamination_matches_brute_force_search(spark, small_data):
    def read_normalized_texts(table_name):
        rows = read_corpus_table(spark, small_data, table_name).collect()
        return {row[0]: "".join(filter(str.isalnum, row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert {
        n: row.contaminated
        for n, row in collect_by_key(benchmark_contamination(spark, small_data)).items()
    } == expected
