"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Pieces of equal length are interchangeable, so the plan assigns them in runs. Plan size depends only on the
capacity: planning for a trillion pieces takes no longer than for a million.
"""

import bisect
from collections import defaultdict, deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assigns equal-length pieces, starting at `first_rank`, to consecutive sequences, `per_sequence` in each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    first: int
    sequences: int
    room: int


def find_best_plan(
    histogram: dict[int, int],
    capacity: int,
    num_groups: int,
    small_shares: Sequence[float],
) -> list[Placement]:
    """Try each small-piece threshold in `small_shares` and return the first plan with the fewest sequences.

    A low threshold lets the linear program combine more pieces, while a high one leaves more small pieces to fill
    the space lost to rounding. The best trade-off depends on the length distribution.
    """
    return min(
        (
            plan_packing(histogram, capacity, num_groups, share)
            for share in small_shares
        ),
        key=_sequences_used,
    )


def plan_packing(
    histogram: dict[int, int], capacity: int, num_groups: int, small_share: float
) -> list[Placement]:
    """Build a packing plan from a histogram of piece counts by length (1 to `capacity`).

    1. Split pieces longer than `small_share` of the capacity into `num_groups` equal-count groups and round each
       length up to its group's maximum. Pieces that fill a whole sequence need no planning and are excluded.
    2. Solve a linear program for the number of times to use each configuration of the rounded sizes.
    3. Replace the rounded sizes with actual lengths, which can only free up space.
    4. Place the small pieces, and the few left over from the fractional solution, by best-fit decreasing.
    """
    layout = _Layout(histogram, capacity)
    large = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    groups = linear_groups(large, num_groups)
    sizes = np.array(list(groups), np.int64)
    demand = np.array(
        [sum(count for _, count in group) for group in groups.values()], np.int64
    )
    for configuration, num_sequences in solve_cutting_stock(sizes, demand, capacity):
        runs = [layout.open(num_sequences)]
        for size in np.repeat(sizes, configuration).tolist():
            runs = [
                subrun
                for run in runs
                for subrun in layout.substitute(run, groups[size])
            ]
        layout.offer(*runs)
    for length in sorted(histogram, reverse=True):
        layout.best_fit(length)
    return layout.placements


def linear_groups(histogram: dict[int, int], num_groups: int) -> dict[int, deque]:
    """Split pieces into equal-count groups, longest first. Return the (length, count) pairs per rounded size."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups: dict[int, deque] = defaultdict(deque)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            assigned = min(count, free_slots)
            groups[size].append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return groups


def solve_cutting_stock(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = 5e-4,
    max_iterations: int = 200,
) -> list[tuple[np.ndarray, int]]:
    """Minimize the sequences needed to cover `demand`. Return (configuration, usage rounded down) pairs.

    `sizes` must be descending. Solves the cutting-stock LP by column generation (Gilmore and Gomory, 1961): a
    knapsack subproblem finds configurations worth more than one sequence at the current dual prices, and simplex
    pivots add them to the basis. Stops within a relative `tolerance`, plus one sequence, of a lower bound. Every
    iterate is feasible, so if rounding errors prevent convergence, the last one is used after `max_iterations`.
    """
    if not len(sizes):
        return []
    # Perturb the demand slightly upward so the simplex method does not stall on degenerate pivots.
    perturbed_demand = demand * (
        1 + 1e-7 * (1 + np.random.default_rng(0).random(len(sizes)))
    )
    basis, usage = _greedy_basis(sizes, perturbed_demand, capacity)
    lower_bound = sizes @ perturbed_demand / capacity
    for _ in range(max_iterations):
        inverse = np.linalg.inv(basis)
        candidates = _solve_knapsacks(sizes, inverse.sum(axis=0), capacity)
        lower_bound = max(
            lower_bound, usage.sum() / _price_configurations(candidates, inverse).max()
        )
        if usage.sum() <= (1 + tolerance) * lower_bound + 1:
            break
        for _ in candidates:
            if (
                values := _price_configurations(candidates, inverse)
            ).max() <= 1 + tolerance / 2:
                break
            _pivot(basis, inverse, usage, candidates[values.argmax()])
    return [
        (basis[:, column].astype(np.int64), int(usage[column]))
        for column in np.flatnonzero(usage >= 1)
    ]


def _sequences_used(plan: list[Placement]) -> int:
    return max(
        (entry.first_sequence + entry.pieces // entry.per_sequence for entry in plan),
        default=0,
    )


def _price_configurations(
    configurations: np.ndarray, inverse: np.ndarray
) -> np.ndarray:
    """Return each configuration's value at the current dual prices, measured in sequences."""
    return np.einsum("ij,j->i", configurations, inverse.sum(axis=0))


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, usage: np.ndarray, entering: np.ndarray
) -> None:
    """Pivot `entering` into the basis in place, replacing the configuration chosen by the minimum ratio test."""
    direction = np.einsum("ij,j->i", inverse, entering)
    ratios = np.divide(
        usage, direction, out=np.full(len(usage), np.inf), where=direction > 1e-6
    )
    leaving = ratios.argmin()
    usage[:] = np.maximum(usage - ratios[leaving] * direction, 0)
    usage[leaving], basis[:, leaving] = ratios[leaving], entering
    pivot_row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    inverse[leaving] = pivot_row


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis: fill a sequence with the largest remaining sizes and repeat it until one runs out."""
    basis = np.zeros((len(sizes), len(sizes)))
    usage = np.zeros(len(sizes))
    remaining = demand.copy()
    active_sizes = dict(enumerate(sizes.tolist()))
    for column in range(len(sizes)):
        free_space = capacity
        for row, size in active_sizes.items():
            basis[row, column], free_space = divmod(free_space, size)
        rows = np.flatnonzero(basis[:, column])
        repeats = remaining[rows] / basis[rows, column]
        usage[column] = repeats.min()
        remaining -= usage[column] * basis[:, column]
        del active_sizes[rows[repeats.argmin()]]
    return basis, usage


def _solve_knapsacks(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that contains it, as a row of counts."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index, size in enumerate(sizes.tolist()):
        for _ in range(capacity // size):
            new_value = value[:-size] + prices[index]
            improved = np.flatnonzero(new_value > value[size:] + 1e-12)
            value[improved + size], last_item[improved + size] = (
                new_value[improved],
                index,
            )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(rows := np.flatnonzero(last_item[free_space] >= 0)):
        added = last_item[free_space[rows]]
        configurations[rows, added] += 1
        free_space[rows] -= sizes[added]
    return configurations


class _Layout:
    """Tracks the current placements and the open sequences, sorted by remaining capacity."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._unplaced = dict(histogram)
        self._capacity = capacity
        self._sequences = 0
        self._offered: list[_SequenceRun] = []

    def open(self, num_sequences: int) -> _SequenceRun:
        """Allocate a run of empty sequences."""
        self._sequences += num_sequences
        return _SequenceRun(
            self._sequences - num_sequences, num_sequences, self._capacity
        )

    def offer(self, *runs: _SequenceRun) -> None:
        """Make the remaining capacity of these runs available to `best_fit`."""
        for run in runs:
            if run.sequences and run.room:
                bisect.insort(self._offered, run, key=lambda open_run: open_run.room)

    def substitute(self, run: _SequenceRun, group: deque) -> list[_SequenceRun]:
        """Assign the group's longest remaining piece to each sequence, splitting the run by piece length."""
        subruns = []
        while run.sequences and group:
            length, count = group.popleft()
            if count > run.sequences:
                group.appendleft((length, count - run.sequences))
            filled, run = self._place(run, length, min(count, run.sequences), 1)
            subruns.append(filled)
        return [*subruns, run] if run.sequences else subruns

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of `length` in the tightest sequence it fits, opening new ones as needed."""
        while count := self._unplaced[length]:
            best_index = bisect.bisect_left(
                self._offered, length, key=lambda open_run: open_run.room
            )
            if best_index < len(self._offered):
                run = self._offered.pop(best_index)
            else:
                run = self.open(-(-count // (self._capacity // length)))
            per_sequence = min(run.room // length, count)
            self.offer(
                *self._place(
                    run, length, min(run.sequences, count // per_sequence), per_sequence
                )
            )

    def _place(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first `num_sequences` of a run. Return the updated sequences and the remainder."""
        first_rank = self._histogram[length] - self._unplaced[length]
        num_pieces = num_sequences * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(length, first_rank, num_pieces, run.first, per_sequence, offset)
        )
        self._unplaced[length] -= num_pieces
        filled = _SequenceRun(
            run.first, num_sequences, run.room - length * per_sequence
        )
        return filled, _SequenceRun(
            run.first + num_sequences, run.sequences - num_sequences, run.room
        )
