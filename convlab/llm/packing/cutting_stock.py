"""A column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one bin. The linear program (LP) chooses how often to use
each pattern to pack all items into the fewest bins. Its dual assigns a price to each size, and a knapsack pricing
subproblem finds patterns with negative reduced cost. Runtime depends on the number of sizes, not of items.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7
# Relative optimality gap allowed between the LP's bin count and its proven lower bound.
_GAP = 2e-4
# The LP's memory usage is quadratic in the number of sizes.
_SIZE_CLASSES = 512


@dataclass(frozen=True)
class PackingPlan:
    """A packing in which `uses[i]` bins each hold `patterns[i, j]` items of the j-th size."""

    patterns: np.ndarray
    uses: np.ndarray


def fill_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (pattern, bin count) pairs for any number of sizes. No bin has room for an item from a later bin.

    `solve` builds a coarse plan from sizes rounded up into classes. Each bin then takes the largest remaining items
    in its classes, and its actual free capacity is filled with items planned for later bins, which may eliminate
    those bins.
    """
    class_width = -(-capacity // _SIZE_CLASSES)
    size_classes, starts = np.unique(
        np.minimum(-(-sizes // class_width), capacity // class_width), return_index=True
    )
    ends = [*starts[1:], len(sizes)]
    remaining = demand.copy()
    coarse_plan = solve(
        size_classes, np.add.reduceat(demand, starts), capacity // class_width
    )
    # Pack bins with a few large items first, while small items are still available to fill the gaps.
    for i in np.argsort(coarse_plan.patterns.sum(axis=1), kind="stable"):
        coarse_pattern = coarse_plan.patterns[i]
        num_bins = int(coarse_plan.uses[i])
        while num_bins:
            pattern = np.zeros_like(remaining)
            for class_idx in np.flatnonzero(coarse_pattern):
                size_indices = np.arange(starts[class_idx], ends[class_idx])[::-1]
                pattern[size_indices] = np.diff(
                    np.minimum(
                        np.cumsum(remaining[size_indices]), coarse_pattern[class_idx]
                    ),
                    prepend=0,
                )
            if not pattern.any():
                break
            pattern = _fill_pattern(pattern, sizes, remaining, capacity)
            count = min(
                num_bins, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
            )
            remaining -= count * pattern
            num_bins -= count
            yield pattern, count


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> PackingPlan:
    """Return an integer plan that packs exactly `demand[j]` items of size `sizes[j]`.

    `sizes` must be ascending and between 1 and `capacity`.
    """
    relaxed_plan = solve_relaxation(sizes, demand, capacity)
    remaining = demand.copy()
    pattern_counts = Counter()

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        if count := min(
            max_count, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            pattern_counts[tuple(pattern)] += count
            remaining[:] -= count * pattern

    integer_parts, fractional_parts = np.divmod(relaxed_plan.uses + _TOLERANCE, 1)
    for pattern, count in zip(relaxed_plan.patterns, integer_parts):
        apply_pattern(pattern, int(count))
    # Rounding down leaves less than one bin per pattern. Pack those items largest first, making each bin as
    # full as the remaining items allow.
    while remaining.any():
        apply_pattern(
            _find_fullest_pattern(sizes, remaining, capacity), int(remaining.max())
        )
    patterns = np.array(list(pattern_counts), dtype=np.int64).reshape(
        len(pattern_counts), len(sizes)
    )
    return PackingPlan(
        patterns, np.array(list(pattern_counts.values()), dtype=np.int64)
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> PackingPlan:
    """Solve the LP relaxation by the revised simplex method, returning one pattern per size with fractional counts."""
    basis = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    # Perturb the demand to break degenerate ties that could make the simplex method cycle.
    perturbed_demand = demand * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    basis_inv = np.linalg.inv(basis.T)
    pattern_counts = np.maximum(basis_inv @ demand, 0) + (perturbed_demand - demand)
    while len(sizes):
        prices = basis_inv.sum(axis=0)
        columns = find_best_patterns(sizes, prices, capacity).astype(float)
        best_value = (columns @ prices).max()
        lower_bound = max(lower_bound, prices @ demand / best_value)
        if best_value <= 1 + _TOLERANCE or prices @ demand <= lower_bound * (1 + _GAP):
            break
        for _ in range(len(sizes) // 8 + 1):
            gains = columns @ prices - 1
            if gains[entering := gains.argmax()] <= _TOLERANCE:
                break
            size_indices = np.flatnonzero(columns[entering])
            direction = basis_inv[:, size_indices] @ columns[entering, size_indices]
            candidate_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = candidate_rows[
                (pattern_counts[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = pattern_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[affected_rows] -= direction[affected_rows, None] * pivot_row
            pattern_counts = np.maximum(pattern_counts - step * direction, 0)
            basis_inv[leaving], pattern_counts[leaving], basis[leaving] = (
                pivot_row,
                step,
                columns[entering],
            )
            prices = prices - gains[entering] * pivot_row
    return PackingPlan(basis, np.maximum(basis_inv @ demand, 0))


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack DP table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    ):
        if num_fitting:
            candidate_values = (
                prices[:num_fitting] + best_value[free_space - sizes[:num_fitting]]
            )
            if candidate_values[item := candidate_values.argmax()] > 0:
                best_value[free_space], last_item[free_space] = (
                    candidate_values[item],
                    item,
                )
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        patterns[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return patterns


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis by first-fit decreasing with fractional bin counts.

    Each pattern exhausts the demand for one size, so the patterns are linearly independent.
    """
    basis = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    remaining = demand.astype(float)
    is_available = np.ones(len(sizes), dtype=bool)
    for pattern in basis:
        free_space = capacity
        while len(
            fitting_indices := np.flatnonzero(is_available & (sizes <= free_space))
        ):
            pattern[fitting_indices[-1]], free_space = divmod(
                free_space, sizes[fitting_indices[-1]]
            )
        size_indices = np.flatnonzero(pattern)
        bins_needed = remaining[size_indices] / pattern[size_indices]
        remaining -= bins_needed.min() * pattern
        is_available[size_indices[bins_needed.argmin()]] = False
    return basis


def _find_fullest_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that contains the largest remaining item."""
    pattern = np.zeros_like(remaining)
    pattern[np.flatnonzero(remaining)[-1]] = 1
    return _fill_pattern(pattern, sizes, remaining, capacity)


def _fill_pattern(
    pattern: np.ndarray, sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return `pattern` extended with the other `remaining` items that best fill its bin, using a bitset subset sum."""
    pattern, free_space = pattern.copy(), int(capacity - pattern @ sizes)
    items = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining - pattern, free_space // sizes)
    )[::-1]
    reachable = [1]
    for size in sizes[items].tolist():
        if reachable[-1] >> free_space:
            break
        reachable.append(
            (reachable[-1] | reachable[-1] << size) & ((2 << free_space) - 1)
        )
    total = reachable[-1].bit_length() - 1
    for i in reversed(range(len(reachable) - 1)):
        if not reachable[i] >> total & 1:
            pattern[items[i]] += 1
            total -= int(sizes[items[i]])
    return pattern
