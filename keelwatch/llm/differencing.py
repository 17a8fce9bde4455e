"""Partition item sizes into balanced windows using the multiway differencing method of Karmarkar
and Karp, "The differencing method of set partitioning" (1982)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

Window = tuple[int, tuple[int, ...]]

_load = itemgetter(0)


def partition(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most `n_windows` balanced windows, each as (load, item indices).

    Each item starts as its own partial partition. The two partitions with the largest imbalance
    (maximum minus minimum load) are merged, pairing the most loaded windows of one with the least
    loaded of the other, until one partition remains. Empty windows are not stored.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        negative_imbalance, tiebreaker, first = heapq.heappop(heap)
        second = heapq.heappop(heap)[2]
        n_merges = len(first) + len(second) - n_windows
        if n_merges < 0:
            first += second
        else:
            first.sort(key=_load, reverse=True)
            second.sort(key=_load, reverse=True)
            for i in range(len(first) - n_merges, len(first)):
                (load, items), (other_load, other_items) = first[i], second.pop()
                first[i] = load + other_load, items + other_items
            first += second
            first.sort(key=_load, reverse=True)
            negative_imbalance = _load(first[-1]) - _load(first[0])
        heapq.heappush(heap, (negative_imbalance, tiebreaker, first))
    return heap[0][2] if heap else []


def fit(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into a small number of windows. No item or window may exceed `capacity`.

    The window count starts at a lower bound. Windows within capacity are kept. Items from the
    overflowing windows total more than those windows can hold, so they are repartitioned into a
    larger number of windows.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item exceeds the capacity")
    windows, pending = [], range(len(sizes))
    while pending:
        pending_sizes, overflow = [sizes[item] for item in pending], []
        n_windows = max(
            math.ceil(sum(pending_sizes) / capacity),
            sum(2 * size > capacity for size in pending_sizes),
        )
        for load, indices in partition(pending_sizes, n_windows):
            items = tuple(pending[i] for i in indices)
            if load <= capacity:
                windows.append((load, items))
            else:
                overflow += items
        pending = overflow
    return windows
