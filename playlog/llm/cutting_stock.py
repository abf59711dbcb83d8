"""Computes sequence packing patterns from a length histogram using Gilmore-Gomory column generation (1961).

Runtime depends on the number of length classes and on the capacity, not on the number of documents.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

OPTIMALITY_GAP = 0.0005
PRICINGS_PER_CLASS = 20


def length_classes(
    histogram: dict[int, int], max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_classes`` ascending sizes and their demand, rounding up the lengths that add least padding."""
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes], np.int64)
    while len(sizes) > max_classes:
        merge_index = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_index + 1] += demand[merge_index]
        sizes, demand = np.delete(sizes, merge_index), np.delete(demand, merge_index)
    return sizes, demand


def choose_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every piece has exactly one slot.

    The solution to the LP relaxation is rounded down, and the few remaining pieces are packed greedily, largest first.
    """
    plan: Counter[Pattern] = Counter()
    remaining = demand.copy()

    def add_pattern(column: np.ndarray, count: float) -> None:
        size_indices = np.flatnonzero(column)
        count = int(min(count, (remaining[size_indices] // column[size_indices]).min()))
        if count > 0:
            plan[tuple(np.repeat(sizes, column)[::-1].tolist())] += count
            remaining[size_indices] -= count * column[size_indices]

    if len(sizes):
        for column, count in zip(
            *solve_relaxation(sizes, demand, capacity), strict=True
        ):
            add_pattern(column, count + 1e-6)
    while remaining.any():
        add_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (rows of counts by size) and fractional usage that minimize the number of sequences.

    Runs the revised simplex method from a basis of single-size patterns. Dual values price the sizes, and the
    highest-value patterns enter the basis. That value also gives a lower bound, and iteration stops within
    ``OPTIMALITY_GAP`` of it.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(PRICINGS_PER_CLASS * len(sizes)):
        prices = basis_inverse.sum(axis=0)
        candidates = solve_pricing_knapsack(sizes, prices, capacity).astype(float)
        max_value = np.max(candidates @ prices)
        lower_bound = max(lower_bound, solution.sum() / max_value)
        if solution.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in range(len(candidates)):
            gains = candidates @ basis_inverse.sum(axis=0) - 1
            if gains.max() < (max_value - 1) / 4:
                break
            _pivot(basis, basis_inverse, solution, candidates[gains.argmax()])
    return basis, solution


def _pivot(
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    solution: np.ndarray,
    entering: np.ndarray,
) -> None:
    """Pivot ``entering`` into the basis in place, choosing the leaving pattern by the minimum ratio test."""
    direction = basis_inverse @ entering
    limiting = np.flatnonzero(direction > 1e-7)
    leaving = limiting[np.argmin(solution[limiting] / direction[limiting])]
    step = solution[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    np.maximum(solution - step * direction, 0, out=solution)
    basis_inverse -= np.outer(direction, pivot_row)
    basis[leaving], solution[leaving], basis_inverse[leaving] = (
        entering,
        step,
        pivot_row,
    )


def solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value feasible pattern containing each size (unbounded knapsack by dynamic programming)."""
    best_values = np.zeros(capacity + 1)
    last_size, last_count = np.zeros((2, capacity + 1), np.int64)
    for index, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        # Binary decomposition: trying 1, 2, 4, ... copies of a size covers every possible count.
        count = 1
        while size <= capacity and price > best_values[size]:
            new_values = best_values[:-size] + price
            improved = size + np.flatnonzero(new_values > best_values[size:])
            best_values[improved], last_size[improved], last_count[improved] = (
                new_values[improved - size],
                index,
                count,
            )
            size = 2 * size
            price = 2 * price
            count = 2 * count
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_capacity = capacity - sizes
    while last_count[free_capacity].any():
        patterns[np.arange(len(sizes)), last_size[free_capacity]] += last_count[
            free_capacity
        ]
        free_capacity = (
            free_capacity - sizes[last_size[free_capacity]] * last_count[free_capacity]
        )
    return patterns


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for index in np.flatnonzero(remaining)[::-1]:
        pattern[index] = min(remaining[index], free_capacity // sizes[index])
        free_capacity -= pattern[index] * sizes[index]
    return pattern
