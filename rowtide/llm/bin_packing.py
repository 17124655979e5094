"""Bin packing on a length histogram: dominance reduction, then best-fit decreasing.

Based on Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing Problem"
(1990). Items of equal length and bins with identical contents are processed in bulk, so runtime
and plan size depend on the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Bin assignment for the items of one length with ranks in [`first_rank`, `stop_rank`).

    Consecutive bins from `first_bin` each hold `per_bin` items, contiguous from `first_offset`.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class PackingPlan:
    """A plan for packing `histogram[length]` items of each length into bins of size `capacity`.

    Attributes:
        placements: Bin assignments that cover every item exactly once.
        bin_count: Number of bins used. Bins are numbered consecutively from zero.
        fixed_bins: Number of leading bins known to be part of an optimal packing.
    """

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.bin_count = 0
        self._stock = np.zeros(capacity + 1, np.int64)
        self._stock[list(histogram)] = list(histogram.values())
        self._placed: Counter[int] = Counter()
        self._fix_dominant_bins()
        self.fixed_bins = self.bin_count
        self._best_fit_decreasing()

    def _fix_dominant_bins(self) -> None:
        for longest in range(self.capacity, 0, -1):
            while self._stock[longest] and (
                bin_lengths := find_dominant_bin(self._stock, longest)
            ):
                # Removing items only removes alternatives, so this bin stays dominant as long as
                # enough items remain to fill it.
                length_counts = Counter(bin_lengths)
                num_bins = min(
                    int(self._stock[length]) // per_bin
                    for length, per_bin in length_counts.items()
                )
                offset = 0
                for length, per_bin in length_counts.items():
                    self._place(length, self.bin_count, num_bins, per_bin, offset)
                    offset += length * per_bin
                self.bin_count += num_bins

    def _best_fit_decreasing(self) -> None:
        # Ranges of equally full bins as (free space, first bin, bin count), least free space first.
        bin_ranges = [(self.capacity, self.bin_count, int(self._stock.sum()))]
        for length in range(self.capacity, 0, -1):
            while remaining := int(self._stock[length]):
                free_space, first_bin, num_bins = bin_ranges.pop(
                    bisect_left(bin_ranges, (length,))
                )
                # Adding an item reduces a bin's free space, so it stays the best fit while items fit.
                per_bin = min(free_space // length, remaining)
                used_bins = min(remaining // per_bin, num_bins)
                self._place(
                    length, first_bin, used_bins, per_bin, self.capacity - free_space
                )
                self.bin_count = max(self.bin_count, first_bin + used_bins)
                insort(
                    bin_ranges, (free_space - length * per_bin, first_bin, used_bins)
                )
                if used_bins < num_bins:
                    insort(
                        bin_ranges,
                        (free_space, first_bin + used_bins, num_bins - used_bins),
                    )

    def _place(
        self, length: int, first_bin: int, num_bins: int, per_bin: int, offset: int
    ) -> None:
        rank = self._placed[length]
        num_items = num_bins * per_bin
        self.placements.append(
            Placement(length, rank, rank + num_items, first_bin, per_bin, offset)
        )
        self._placed[length] += num_items
        self._stock[length] -= num_items


def find_dominant_bin(item_counts: np.ndarray, length: int) -> list[int] | None:
    """Find a bin of up to three items that dominates all other bins with an item of `length`.

    Bin A dominates bin B if B's items can be grouped so that each group is no longer than a
    distinct item of A. Swapping the groups with those items never requires an extra bin.

    Args:
        item_counts: Number of items of each length, from zero to the capacity.

    Returns:
        The bin's item lengths, starting with `length`, or None if no such bin is found.
    """
    free_space = len(item_counts) - 1 - length
    lengths = np.arange(free_space + 1)
    # The checks below consider at most three items, so three copies of each length are enough.
    candidates = np.repeat(
        lengths, np.minimum(item_counts[: free_space + 1] - (lengths == length), 3)
    )
    if not len(candidates):
        return [length]
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [length, longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each with the longest equal or shorter item that still fits.
    partner_indices = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    partner_lengths = np.append(0, candidates)[partner_indices]
    if (candidates + partner_lengths).max() == longest:
        return [length, longest]
    if partner_lengths[-1] == partner_lengths.max():
        return [length, longest, int(partner_lengths[-1])]
    return None
