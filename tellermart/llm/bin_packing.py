"""Bin packing on a histogram of item sizes.

Items of equal size are interchangeable, so a plan only records how often each combination of sizes
is used. The plan's size and the cost of computing it depend on the bin capacity, not the item count.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A number of ``bins`` with identical ``contents``, given as (size, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def fix_dominant_bins(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Fix bins that belong to some optimal packing, using the Martello and Toth (1990) reduction.

    ``counts[size]`` is the number of items of each size from 0 to the capacity; ``counts[0]`` must
    be 0. Returns the fixed bins and the remaining counts. Removing items only removes alternatives,
    so a dominant set stays dominant and is fixed as many times as the item counts allow.
    """
    counts = counts.copy()
    fixed_patterns = []
    while True:
        n_fixed_before = len(fixed_patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (dominant_items := _find_dominant_items(counts, size)) is not None
            ):
                sizes, counts_per_bin = np.unique(
                    [size, *dominant_items], return_counts=True
                )
                n_bins = int((counts[sizes] // counts_per_bin).min())
                counts[sizes] -= n_bins * counts_per_bin
                fixed_patterns.append(
                    BinPattern(
                        tuple(zip(sizes.tolist(), counts_per_bin.tolist()))[::-1],
                        n_bins,
                    )
                )
        if len(fixed_patterns) == n_fixed_before:
            return fixed_patterns, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin it fits, opening a new bin if needed.

    Items of the same size fill one bin until no more fit, so identical bins are filled in bulk.
    Each size adds at most two new patterns.
    """
    capacity = len(counts) - 1
    patterns_by_free_space: dict[int, list[BinPattern]] = defaultdict(list)
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining_items = int(counts[size])
        patterns_by_free_space[capacity] = [BinPattern((), remaining_items)]
        for free_space in range(size, capacity + 1):
            while remaining_items and patterns_by_free_space[free_space]:
                contents, available_bins = patterns_by_free_space[free_space].pop()
                items_per_bin = free_space // size
                filled_bins = min(available_bins, remaining_items // items_per_bin)
                remainder = (
                    remaining_items - filled_bins * items_per_bin
                    if filled_bins < available_bins
                    else 0
                )
                for count, n_bins in (items_per_bin, filled_bins), (
                    remainder,
                    min(remainder, 1),
                ):
                    if n_bins:
                        new_pattern = BinPattern((*contents, (size, count)), n_bins)
                        patterns_by_free_space[free_space - count * size].append(
                            new_pattern
                        )
                        remaining_items = remaining_items - count * n_bins
                        available_bins = available_bins - n_bins
                if available_bins:
                    patterns_by_free_space[free_space].append(
                        BinPattern(contents, available_bins)
                    )
            if not remaining_items:
                break
    return [
        pattern
        for free_space in range(capacity)
        for pattern in patterns_by_free_space[free_space]
    ]


def _find_dominant_items(counts: np.ndarray, size: int) -> list[int] | None:
    """Find up to two items that dominate all other ways to fill a bin holding an item of ``size``.

    Returns None if dominance can't be established. One set dominates another if the other can be
    partitioned into subsets that each fit in the space of one of its items.
    """
    free_space = len(counts) - 1 - size
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    # The checks below use at most three items, so three of each size are enough.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == free_space:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    remaining = candidates[:-1]
    feasible = remaining[remaining <= free_space - largest]
    if len(feasible):
        second = int(feasible[-1])
        alternative_pair = candidates[candidates > second][:2]
        return (
            [largest, second]
            if len(alternative_pair) < 2 or alternative_pair.sum() > free_space
            else None
        )
    return [largest] if _max_pair_sum(candidates, free_space) <= largest else None


def _max_pair_sum(sorted_sizes: np.ndarray, free_space: int) -> int:
    """Return the largest sum of two item sizes that fits in ``free_space``, or 0 if none does."""
    n_feasible = np.searchsorted(sorted_sizes, free_space - sorted_sizes, "right")
    pair_indices = np.minimum(n_feasible, np.arange(len(sorted_sizes))) - 1
    return int(
        (sorted_sizes + sorted_sizes[pair_indices])[pair_indices >= 0].max(initial=0)
    )
