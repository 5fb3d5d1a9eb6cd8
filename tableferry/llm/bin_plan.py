"""Bin packing on a size histogram: dominance reduction, then best-fit decreasing on the remainder.

Items of equal size are interchangeable, so the running time depends on the capacity rather than the
number of items. The reduction follows Martello and Toth, "Lower bounds and reduction procedures for
the bin packing problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A number of identically packed bins. ``content`` maps item size to item count per bin."""

    bins: int
    content: Mapping[int, int]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that exactly cover a histogram of item sizes from 1 to ``capacity``.

    There are at most five patterns per size, each with at most ``sqrt(2 * capacity)`` sizes.
    """
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return dominant bins of up to three items and the histogram of the remaining items.

    A dominant bin is part of some optimal packing. Removing items preserves dominance, so each
    pattern is repeated until its items run out. That may make other bins dominant, so the reduction
    iterates until a pass finds no new pattern.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns: list[BinPattern] = []
    while True:
        previous_count = len(patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (
                items := _find_dominant_bin(size, counts, capacity)
            ):
                content = Counter(items)
                num_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in content.items()
                )
                np.subtract.at(counts, items, num_bins)
                patterns.append(BinPattern(num_bins, content))
        if len(patterns) == previous_count:
            return patterns, {
                int(size): int(counts[size]) for size in np.flatnonzero(counts)
            }


def _find_dominant_bin(
    size: int, counts: np.ndarray, capacity: int
) -> list[int] | None:
    """Return the item sizes of a bin that dominates all others containing ``size``, or ``None``."""
    free_space = capacity - size
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    if largest == free_space or not _can_fit_items(candidates, 2, free_space):
        return [size, largest]
    if _can_fit_items(candidates, 3, free_space):
        return None

    # At most two more items fit. Pair each candidate with the largest earlier one that still fits.
    limits = np.searchsorted(candidates, free_space - candidates, side="right")
    second_idx = np.minimum(limits, np.arange(len(candidates))) - 1
    if largest >= (candidates + candidates[second_idx])[second_idx >= 0].max():
        return [size, largest]
    second = int(candidates[second_idx[-1]])
    if second_idx[-1] >= 0 and not _can_fit_items(
        candidates[candidates > second], 2, free_space
    ):
        return [size, largest, second]
    return None


def _can_fit_items(sorted_sizes: np.ndarray, num_items: int, free_space: int) -> bool:
    """Return whether the ``num_items`` smallest items fit into ``free_space``."""
    return (
        len(sorted_sizes) >= num_items and sorted_sizes[:num_items].sum() <= free_space
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items, largest first, into the fullest bin that fits, filling identical bins in bulk."""
    open_bins = [(capacity, BinPattern(sum(histogram.values()), {}))]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free, (bins, content) = open_bins.pop(
                bisect_left(open_bins, size, key=_remaining_capacity)
            )
            per_bin = min(free // size, remaining)
            filled = min(bins, remaining // per_bin)
            remaining -= filled * per_bin
            new_pattern = BinPattern(filled, {**content, size: per_bin})
            insort(
                open_bins, (free - size * per_bin, new_pattern), key=_remaining_capacity
            )
            if filled < bins:
                insort(
                    open_bins,
                    (free, BinPattern(bins - filled, content)),
                    key=_remaining_capacity,
                )
    return [pattern for _, pattern in open_bins if pattern.content]


def _remaining_capacity(entry: tuple[int, BinPattern]) -> int:
    return entry[0]
