"""Bin packing for a single shard: best-fit decreasing, followed by a swap-based local search.

The search shifts load from emptier bins to fuller ones by moving items, or by swapping one or two items for one or
two with a smaller total size. Each step increases the sum of squared bin loads, which guarantees termination. Free
space accumulates in a few bins until some of them are empty.
"""

import heapq
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]
ItemCombination = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into bins, each returned as a list of sizes. All sizes must be between 1 and `capacity`."""
    return improve_packing(best_fit(sorted(sizes, reverse=True), capacity), capacity)


def best_fit(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, in order, to the bin with the least free space that fits it."""
    bins: list[Bin] = []
    bins_by_free_space: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0  # Bit r is set while some bin has exactly r free space.
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until no swap helps or the bin count reaches its lower bound."""
    min_bins = lower_bound([size for items in bins for size in items], capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [items for items in bins if sum(items) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    An item larger than `capacity - k` cannot share a bin with any item of size `k` or more.
    """
    counts = np.bincount(np.asarray(sizes, dtype=np.int64), minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_load = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    n_large_items = len(sizes) - cum_counts[capacity - k]
    n_extra_bins = -(-(cum_load[capacity - k] - cum_load[k - 1]) // capacity)
    return int(
        (n_large_items + n_extra_bins).max(
            initial=len(sizes) - cum_counts[capacity // 2]
        )
    )


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Move as much load as possible from each bin to fuller ones, emptiest first. Return whether any item moved."""
    swap_index = _SwapIndex(bins, capacity)
    donor_heap = [(sum(items), bin_id) for bin_id, items in enumerate(bins)]
    heapq.heapify(donor_heap)
    moved = False
    while donor_heap:
        bin_load, donor = heapq.heappop(donor_heap)
        if bin_load != sum(bins[donor]) or not swap_index.withdraw(donor):
            continue
        while swap := swap_index.best_swap(bins[donor]):
            outgoing, receiver, incoming = swap
            _transfer(outgoing, bins[donor], bins[receiver])
            _transfer(incoming, bins[receiver], bins[donor])
            swap_index.withdraw(receiver)
            if sum(bins[receiver]) < capacity:
                swap_index.post(receiver)
                heapq.heappush(donor_heap, (sum(bins[receiver]), receiver))
            moved = True
    return moved


def _transfer(sizes: ItemCombination, source: Bin, target: Bin) -> None:
    for size in sizes:
        source.remove(size)
        target.append(size)


def _combinations_by_load(items: Bin) -> dict[int, ItemCombination]:
    """Map each possible total size of one or two items to one combination with that total."""
    ordered = sorted(items)
    pair_candidates = [
        size for i, size in enumerate(ordered) if i < 2 or ordered[i - 2] != size
    ]
    return {sum(pair): pair for pair in combinations(pair_candidates, 2)} | {
        size: (size,) for size in items
    }


class _SwapIndex:
    """Swap candidates (zero, one or two items of a receiving bin), indexed by the free space left by removing them."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._by_room: list[list[tuple[int, int, int, ItemCombination]]] = [
            [] for _ in range(capacity + 1)
        ]
        self._least_load = np.full(capacity + 1, capacity)
        self._fill_on_offer: dict[int, int] = {}
        for bin_id in range(len(bins)):
            self.post(bin_id)

    def post(self, bin_id: int) -> None:
        bin_load = self._fill_on_offer[bin_id] = sum(self._bins[bin_id])
        for load, combination in {
            0: (),
            **_combinations_by_load(self._bins[bin_id]),
        }.items():
            free_space = self._capacity - bin_load + load
            heapq.heappush(
                self._by_room[free_space], (load, bin_id, bin_load, combination)
            )
            self._least_load[free_space] = self._by_room[free_space][0][0]

    def withdraw(self, bin_id: int) -> bool:
        """Invalidate a bin's candidates and return whether it had any. Stale entries are removed lazily on lookup."""
        return self._fill_on_offer.pop(bin_id, None) is not None

    def best_swap(
        self, donor: Bin
    ) -> tuple[ItemCombination, int, ItemCombination] | None:
        """Return the donor's `(outgoing items, receiver, incoming items)` swap that best fills a receiver, if any."""
        swaps = []
        for load, outgoing in _combinations_by_load(donor).items():
            if candidate := self._tightest(load):
                free_space, receiver, incoming = candidate
                swaps.append(
                    (
                        free_space - load,
                        sum(incoming) - load,
                        outgoing,
                        receiver,
                        incoming,
                    )
                )
        return min(swaps)[2:] if swaps else None

    def _tightest(self, load: int) -> tuple[int, int, ItemCombination] | None:
        """Return the candidate with the least free space that fits `load` and whose items total less than `load`."""
        while True:
            free_space = load + int((self._least_load[load:] < load).argmax())
            if self._least_load[free_space] >= load:
                return None
            heap = self._by_room[free_space]
            while heap and self._fill_on_offer.get(heap[0][1]) != heap[0][2]:
                heapq.heappop(heap)
            self._least_load[free_space] = heap[0][0] if heap else self._capacity
            if self._least_load[free_space] < load:
                return free_space, heap[0][1], heap[0][3]
