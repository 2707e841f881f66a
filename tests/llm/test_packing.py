"""Tests for sequence packing: plan validity, packing efficiency and document round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm.packing import (
    SMALL_SHARES,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from reelmill.llm.packing_plan import linear_groups, plan_packing, find_best_plan
from reelmill.llm.queries import PACKING_TOKENIZER, packed_pieces
from reelmill.llm.tokens import tokenizer_file
from reelmill.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def assert_gapless(placements, capacity: int) -> int:
    """Assert that (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_sequences(plan) -> int:
    return max(
        placement.first_sequence + placement.pieces // placement.per_sequence
        for placement in plan
    )


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 20),
    st.sampled_from([0.1, 0.25, 0.5]),
)
def test_plan_places_each_piece_exactly_once(histogram, num_groups, small_share):
    plan = plan_packing(histogram, 60, num_groups, small_share)
    pieces = [
        (placement, *divmod(i, placement.per_sequence), i)
        for placement in plan
        for i in range(placement.pieces)
    ]
    ranks = sorted(
        (placement.length, placement.first_rank + i) for placement, _, _, i in pieces
    )
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    assert_gapless(
        [
            (p.first_sequence + step, p.offset + slot * p.length, p.length)
            for p, step, slot, _ in pieces
        ],
        60,
    )


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    groups = linear_groups({9: 1, 8: 4, 7: 1, 5: 3}, 3)
    expected = {9: [(9, 1), (8, 2)], 8: [(8, 2), (7, 1)], 5: [(5, 3)]}
    assert {size: list(group) for size, group in groups.items()} == expected


def test_configuration_packing_beats_best_fit_decreasing_on_its_worst_case():
    # The optimal packing fills 9,000 sequences exactly; best-fit decreasing needs 11,000.
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert count_sequences(plan_packing(histogram, 100, 5, small_share=1)) == 11_000
    assert count_sequences(plan_packing(histogram, 100, 5, small_share=0.2)) == 9_000


def test_small_piece_threshold_adapts_to_length_distribution():
    # These pieces pack without padding, but only if both lengths are classified as large.
    few_lengths = {778: 6_000, 635: 12_000}
    many_lengths = Counter(
        (
            np.random.default_rng(1).lognormal(6.2, 0.9, 20_000).astype(int) % 2048 + 1
        ).tolist()
    )
    best_shares = set()
    for histogram in (few_lengths, many_lengths):
        sequence_counts = {
            share: count_sequences(plan_packing(histogram, 2048, 256, share))
            for share in SMALL_SHARES
        }
        best_plan = find_best_plan(histogram, 2048, 256, SMALL_SHARES)
        assert (
            count_sequences(best_plan)
            == min(sequence_counts.values())
            < max(sequence_counts.values())
        )
        best_shares.add(min(sequence_counts, key=sequence_counts.get))
    assert len(best_shares) == 2


def test_plan_for_a_trillion_pieces_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 0.9, 20_000).astype(int) % 2048 + 1
    )
    histogram = {
        length: count * 50_000_017
        for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(histogram, 2048, 256, 0.25)
    assert len(plan) < 20_000
    assert (
        count_sequences(plan)
        < 1.003 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, " the" * 63, " the" * 64, " the" * 127]
    texts += [random_text(rng, rng.randint(1, 60)) for _ in range(150)]
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents(spark, texts, "piece", "length"), tokenizer_path, 0, 64
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.drop("ids").collect())
    reconstructed = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(reconstructed[piece.doc_id]) and (
            piece.length == 64 or piece.piece == 0
        )
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert reconstructed == dict(enumerate(encoded))
    assert_gapless(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    pieces_df = create_local_table(
        spark, [(1, 0, 5)] * 3 + [(None, 0, 5)], "doc_id long, piece int, length long"
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces_df, "rank", "slice", "row", "count", "offset"),
        capacity=10,
    ).collect()
    assert (
        assert_gapless(
            [(row.sequence_id, row.offset, row.length) for row in packed], 10
        )
        == 2
    )
    assert {(row["rank"], row["odd.name"]) for row in packed} == {("given", "given")}


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(
        tokenize_and_split(
            make_documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 0
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(
            create_local_table(
                spark, [(1, 0, 11)], "doc_id long, piece int, length long"
            ),
            capacity=10,
        )


def test_padding_is_under_half_a_percent_on_sample_documents(spark, small_data):
    placements = (
        packed_pieces(spark, small_data)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert (
        assert_gapless(placements, 2048)
        < 1.005 * sum(placement.length for placement in placements) / 2048
    )
