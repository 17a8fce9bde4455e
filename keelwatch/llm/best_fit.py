"""Best-fit-decreasing bin packing over a histogram of sizes.

Items of equal size are interchangeable, and the best-fit bin for one remains the best fit until it
has no room for another. Items are therefore assigned in runs, which gives exactly the same result
as assigning them one at a time.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class ShardRun(NamedTuple):
    """Assignment of the items in `[first, end)`, indexed in histogram order, to `shard`."""

    first: int
    end: int
    shard: int


def pack_best_fit(
    histogram: Histogram, capacity: int, n_shards: int = 0
) -> Iterator[ShardRun]:
    """Pack (size, count) pairs, sorted by descending size, into shards using best fit.

    An item that fits in no shard opens a new one, even if the item exceeds the capacity. If
    `n_shards` is set, the number of shards is fixed up front and such an item goes to the shard
    with the most free space instead.
    """
    shards = _ShardTreap()
    n_open = n_shards
    n_assigned = 0
    for shard in range(n_shards):
        shards.add(capacity, shard)
    for size, count in histogram:
        end = n_assigned + count
        while n_assigned < end:
            candidate = shards.take_tightest(size) or (
                shards.take_roomiest() if n_shards else None
            )
            free_space, shard = candidate or (capacity, n_open)
            n_open = max(n_open, shard + 1)
            run_length = min(end - n_assigned, max(free_space // size, 1))
            yield ShardRun(n_assigned, n_assigned + run_length, shard)
            n_assigned += run_length
            shards.add(free_space - run_length * size, shard)


def compute_balanced_capacity(histogram: Histogram, n_shards: int) -> int:
    """Compute the capacity at which `pack_best_fit` balances a fixed number of shards.

    This is the mean load per shard, excluding oversized items and their dedicated shards. A shard
    only exceeds it by an item it received while it was the least loaded. The non-dedicated shards
    therefore differ by at most one of their items, and none is empty if there are enough items.
    """
    total_size = sum(size * count for size, count in histogram)
    n_shared = n_shards
    for size, count in histogram:
        if size * n_shared <= total_size:
            break
        total_size = total_size - size * count
        n_shared = n_shared - count
    return total_size // n_shared


@dataclass
class _TreapNode:
    key: tuple[int, int]
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class _ShardTreap:
    """A treap of shards, ordered by free space and then by shard id."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, shard: int) -> None:
        node = _TreapNode((free_space, shard), self._priorities.random())
        left, right = _split_treap(self._root, node.key)
        self._root = _merge(_merge(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit shard for `size` as (free space, shard id), or None if none fits."""
        too_small, candidates = _split_treap(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            free_space, shard = best_fit.key
            _, candidates = _split_treap(candidates, (free_space, shard + 1))
        self._root = _merge(too_small, candidates)
        return best_fit.key if best_fit else None

    def take_roomiest(self) -> tuple[int, int]:
        """Pop the least loaded shard as (free space, shard id), breaking ties by lowest id."""
        max_node = self._root
        while max_node.right:
            max_node = max_node.right
        return self.take_tightest(max_node.key[0])


def _split_treap(
    node: _TreapNode | None, key: tuple[int, int]
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into one with the keys less than `key` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge(left: _TreapNode | None, right: _TreapNode | None) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right
