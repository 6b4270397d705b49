"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), within a single task.

Large items are sorted, split into groups of equal count, and rounded up to their group's maximum.
With few distinct sizes, finding the best mix of bin *configurations* is a small linear program. The
actual items then fill the slots of the rounded ones, and the small items are placed by best fit.
"""

from bisect import bisect_left, bisect_right, insort

import numpy as np

# An item is large if its length exceeds the bin capacity divided by this value.
_LARGE_ITEM_DIVISOR = 8
_EPSILON = 1e-6


def assign_bins(lengths: np.ndarray, capacity: int, groups: int = 64) -> np.ndarray:
    """Return a zero-based bin id for each item. No item may be longer than ``capacity``."""
    is_large = lengths * _LARGE_ITEM_DIVISOR > capacity
    large_items = _SizeIndex()
    for item in np.flatnonzero(is_large).tolist():
        large_items.add(int(lengths[item]), item)

    bins = np.full(len(lengths), -1)
    open_bins = _SizeIndex()
    num_bins = 0
    for slots, count in solve_configuration_lp(
        *round_up_sizes(lengths[is_large], groups), capacity
    ):
        for _ in range(count):
            # Unused space in a slot carries over, so the next slot can hold a longer item.
            free_space = capacity - sum(slots)
            for slot_size in slots:
                free_space += slot_size
                if found := large_items.take_at_most(free_space):
                    free_space, bins[found[1]] = free_space - found[0], num_bins
            if free_space < capacity:
                open_bins.add(free_space, num_bins)
                num_bins += 1

    unassigned = np.flatnonzero(bins < 0)
    for item in unassigned[np.argsort(-lengths[unassigned], kind="stable")].tolist():
        free_space, bin_id = open_bins.take_at_least(lengths[item]) or (
            capacity,
            num_bins,
        )
        bins[item], num_bins = bin_id, max(num_bins, bin_id + 1)
        open_bins.add(free_space - int(lengths[item]), bin_id)
    return bins


def round_up_sizes(lengths: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up within equal-count groups and return the distinct sizes and their counts."""
    descending = np.sort(lengths)[::-1]
    group_size = max(-(-len(lengths) // groups), 1)
    rounded = descending[np.arange(len(lengths)) // group_size * group_size]
    return np.unique(rounded, return_counts=True)


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return bin configurations as pairs of item sizes (descending) and number of bins.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). The fractional
    solution is rounded down, which leaves less than one bin of items unassigned per distinct size.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    # Perturb the demands to prevent the simplex method from cycling on degenerate solutions.
    perturbed_demands = demands + np.random.default_rng(0).uniform(
        _EPSILON, 1e-3, len(sizes)
    )
    inverse = np.linalg.inv(basis)
    while True:
        prices = inverse.sum(axis=0)
        solution = inverse @ perturbed_demands
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _EPSILON:
            break
        direction = inverse @ entering
        pivot_rows = np.flatnonzero(direction > _EPSILON / len(sizes))
        basis[
            :, pivot_rows[np.argmin(solution[pivot_rows] / direction[pivot_rows])]
        ] = entering
        inverse = np.linalg.inv(basis)
    configurations = [np.repeat(sizes, counts)[::-1].tolist() for counts in basis.T]
    return sorted(
        zip(configurations, (inverse @ demands + _EPSILON).astype(int).tolist()),
        reverse=True,
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count per size that maximises a bin's price, using a vectorised knapsack DP."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        remaining = capacities[:, None] - sizes
        candidates = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities], last_item[capacities] = candidates.max(
            axis=1, initial=0
        ), candidates.argmax(axis=1)
    counts = np.zeros(len(sizes), int)
    free_space = capacity
    while best_value[free_space] > 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return counts


class _SizeIndex:
    """A sorted multimap from size to ids that pops the entry whose size is closest to a limit."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = {}

    def add(self, size: int, entry_id: int) -> None:
        if size not in self._things:
            insort(self._sizes, size)
        self._things.setdefault(size, []).append(entry_id)

    def take_at_most(self, limit: int) -> tuple[int, int] | None:
        return self._take(bisect_right(self._sizes, limit) - 1)

    def take_at_least(self, limit: int) -> tuple[int, int] | None:
        return self._take(bisect_left(self._sizes, limit))

    def _take(self, index: int) -> tuple[int, int] | None:
        if not 0 <= index < len(self._sizes):
            return None
        size = self._sizes[index]
        entry_id = self._things[size].pop()
        if not self._things[size]:
            del self._things[size], self._sizes[index]
        return size, entry_id
