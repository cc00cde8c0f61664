"""Best-fit-decreasing bin packing, using a segment tree over the remaining capacities."""

from collections import defaultdict
from collections.abc import Sequence


class OpenBins:
    """Open bins indexed by remaining capacity. Each operation takes O(log capacity) time.

    Leaf ``r`` of the segment tree holds ``r`` if some bin has exactly that remaining capacity, and
    0 otherwise. Each internal node holds the maximum of its children (Ding et al., 2024).
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_index: int, remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_index)
            self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (index, remaining capacity); None if none fits."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < size)
        remaining = node - self._first_leaf
        bin_index = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_index, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices packed into each bin. Sizes must be between 1 and ``capacity``."""
    bins: list[list[int]] = []
    open_bins = OpenBins(capacity)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, remaining = open_bins.take_tightest(sizes[item_index]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        open_bins.add(bin_index, remaining - sizes[item_index])
    return bins
