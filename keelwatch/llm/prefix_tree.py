"""Exact Jaccard similarity join of two small collections of sets, using a prefix tree.

One collection is indexed in a trie, with each set stored as the path of its tokens in ascending
order. The sets of the other collection probe all paths together. The overlap with a path segment is
computed once for all the sets below it, and a probe is pruned as soon as its remaining tokens can
no longer reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from keelwatch.llm.arrays import RaggedArray, run_start_mask


class TokenSets(NamedTuple):
    """Sets as sorted tokens. Tokens unique to one set may be omitted and counted only in `sizes`."""

    tokens: RaggedArray
    sizes: np.ndarray


class _Node:
    """A radix tree node: a non-branching path segment, with pruning bounds for its subtree's sets."""

    def __init__(
        self, label: np.ndarray, max_suffix_length: int, min_set_size: int
    ) -> None:
        self.label = label
        self.longest_rest = max_suffix_length
        self.smallest_size = min_set_size
        self.ending: list[int] = []
        self.children: dict[int, _Node] = {}

    def cut(self, length: int) -> _Node:
        """Split this node, moving the first `length` label tokens to a new parent, and return it."""
        prefix, self.label = self.label[:length], self.label[length:]
        parent = _Node(prefix, self.longest_rest + len(self.label), self.smallest_size)
        parent.children[self.label[0]] = self
        return parent


class _ProbeBitsets:
    """Bitsets of token ids below `vocab_size`, for counting overlaps 64 tokens at a time."""

    def __init__(self, tokens: RaggedArray, vocab_size: int) -> None:
        probe_ids = tokens.row_numbers()
        self._universe = vocab_size
        self._ends = tokens.offsets[1:]
        self._sorted = probe_ids * vocab_size + tokens.values
        self._bits = np.zeros((vocab_size // 64 + 1, len(self._ends)), np.uint64)
        np.add.at(self._bits, (tokens.values >> 6, probe_ids), _bit_mask(tokens.values))

    def overlaps(self, probe_ids: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Count how many of the sorted tokens in `label` each probe contains."""
        word_starts = np.flatnonzero(run_start_mask(label >> 6))
        masks = np.bitwise_or.reduceat(_bit_mask(label), word_starts)
        probe_bits = self._bits.take(label[word_starts] >> 6, axis=0).take(
            probe_ids, axis=1
        )
        return np.bitwise_count(probe_bits & masks[:, None]).sum(axis=0, dtype=np.int64)

    def left_after(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        """Count each probe's tokens that are greater than `token`."""
        positions = np.searchsorted(
            self._sorted, probe_ids * self._universe + token, "right"
        )
        return self._ends[probe_ids] - positions


def find_similar_sets(
    indexed: TokenSets, probes: TokenSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(set_id, probe_ids)` for each indexed set with matches of similarity >= `threshold`."""
    vocab, codes = np.unique(
        np.concatenate([indexed.tokens.values, probes.tokens.values]),
        return_inverse=True,
    )
    indexed_codes, probe_codes = np.split(codes, [len(indexed.tokens.values)])
    root = _build_tree(
        TokenSets(RaggedArray(indexed_codes, indexed.tokens.offsets), indexed.sizes)
    )
    bitsets = _ProbeBitsets(RaggedArray(probe_codes, probes.tokens.offsets), len(vocab))

    def meets_threshold(
        overlaps: np.ndarray, probe_ids: np.ndarray, size: int
    ) -> np.ndarray:
        union_sizes = probes.sizes[probe_ids] + size - overlaps
        return overlaps * threshold.denominator >= union_sizes * threshold.numerator

    initial_state = (
        np.arange(len(probes.sizes)),
        np.zeros_like(probes.sizes),
        probes.tokens.lengths,
    )
    stack = [(child, *initial_state) for child in root.children.values()]
    while stack:
        node, probe_ids, overlaps, remaining = stack.pop()
        max_overlaps = overlaps + np.minimum(
            remaining, len(node.label) + node.longest_rest
        )
        is_candidate = meets_threshold(max_overlaps, probe_ids, node.smallest_size)
        if not is_candidate.any():
            continue
        probe_ids = probe_ids[is_candidate]
        overlaps = overlaps[is_candidate] + bitsets.overlaps(probe_ids, node.label)
        for set_id in node.ending:
            matches = probe_ids[
                meets_threshold(overlaps, probe_ids, indexed.sizes[set_id])
            ]
            if len(matches):
                yield set_id, matches
        if node.children:
            remaining = bitsets.left_after(probe_ids, node.label[-1])
            stack.extend(
                (child, probe_ids, overlaps, remaining)
                for child in node.children.values()
            )


def _build_tree(sets: TokenSets) -> _Node:
    root = _Node(np.empty(0, np.int64), 0, 0)
    for set_id, size in enumerate(sets.sizes.tolist()):
        node, suffix = root, sets.tokens.row(set_id)
        while len(suffix):
            child = node.children.get(suffix[0]) or _Node(suffix, 0, size)
            prefix_length = _common_prefix_length(child.label, suffix)
            if prefix_length < len(child.label):
                child = child.cut(prefix_length)
            node.children[suffix[0]] = child
            node, suffix = child, suffix[prefix_length:]
            node.longest_rest = max(node.longest_rest, len(suffix))
            node.smallest_size = min(node.smallest_size, size)
        node.ending.append(set_id)
    return root


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _bit_mask(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)
