"""Best-fit decreasing bin packing, using a segment tree of remaining capacities (Ding et al. 2024).

Items of equal length are interchangeable, as are bins with equal remaining capacity. The algorithm
can therefore run on a histogram of lengths, updating whole ranges of bins at a time. The resulting
plan is identical to placing items one by one, but its size depends only on the bin capacity.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinRange(NamedTuple):
    """``count`` consecutive bins starting at ``first``, each with remaining capacity ``room``."""

    first: int
    count: int
    room: int


class OpenBins:
    """Bins with free space. Each tree node stores the maximum remaining capacity in its subtree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._by_room: dict[int, list[BinRange]] = defaultdict(list)

    def add(self, bin_range: BinRange) -> None:
        """Add ``bin_range`` to the open bins, unless it contains no bins or its bins are full."""
        if bin_range.count and bin_range.room:
            self._by_room[bin_range.room].append(bin_range)
            self._refresh(bin_range.room)

    def take_tightest(self, length: int) -> BinRange | None:
        """Pop a bin range with the smallest remaining capacity that fits ``length``, if any."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        bin_range = self._by_room[node - self._n_leaves].pop()
        self._refresh(bin_range.room)
        return bin_range

    def _refresh(self, remaining_capacity: int) -> None:
        node = self._n_leaves + remaining_capacity
        self._tree[node] = (
            remaining_capacity if self._by_room[remaining_capacity] else 0
        )
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


class PackingPlan:
    """Assignment of items to bins, built from a histogram of lengths from 1 to ``capacity``.

    Each length splits off at most two bin ranges, and filling a range more than halves its remaining
    capacity. The plan therefore has fewer than ``2 * capacity * (log2(capacity) + 2)`` steps,
    regardless of the number of items.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if not all(0 < length <= capacity for length in histogram):
            raise ValueError(
                f"lengths must lie between 1 and the capacity of {capacity}"
            )
        self.n_bins = 0
        self._n_longer = np.zeros(capacity + 1, np.int64)
        open_bins = OpenBins(capacity)
        steps = []
        item_index = 0
        for length in sorted(histogram, reverse=True):
            self._n_longer[length], end_index = (
                item_index,
                item_index + histogram[length],
            )
            while n_remaining := end_index - item_index:
                bin_range = open_bins.take_tightest(length)
                if bin_range is None:
                    bin_range = BinRange(
                        self.n_bins, -(-n_remaining // (capacity // length)), capacity
                    )
                    self.n_bins += bin_range.count
                # The best-fit bin remains the best fit as long as another item fits in it.
                items_per_bin = min(bin_range.room // length, n_remaining)
                n_filled = min(bin_range.count, n_remaining // items_per_bin)
                steps.append(
                    (
                        item_index,
                        bin_range.first,
                        items_per_bin,
                        capacity - bin_range.room,
                    )
                )
                open_bins.add(
                    BinRange(
                        bin_range.first,
                        n_filled,
                        bin_range.room - items_per_bin * length,
                    )
                )
                open_bins.add(
                    BinRange(
                        bin_range.first + n_filled,
                        bin_range.count - n_filled,
                        bin_range.room,
                    )
                )
                item_index += n_filled * items_per_bin
        self.steps = np.array(steps, np.int64).reshape(-1, 4)

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and offset, given its rank among items of the same length."""
        item_indices = self._n_longer[lengths] + ranks
        step_indices = np.searchsorted(self.steps[:, 0], item_indices, "right") - 1
        first_item, first_bin, items_per_bin, used_capacity = self.steps[step_indices].T
        bin_offset, index_in_bin = np.divmod(item_indices - first_item, items_per_bin)
        return first_bin + bin_offset, used_capacity + index_in_bin * lengths
