"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count_per_row(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, using a 64-bit dtype."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by `mask`, preserving the number of rows."""
        return RaggedArray(
            self.values[mask], lengths_to_offsets(self.count_per_row(mask))
        )

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of `width` values fits within the row."""
        tail_lengths = np.minimum(self.lengths, width - 1)
        mask = np.ones(len(self.values), bool)
        mask[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return mask

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def from_lists(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Build a `RaggedArray` from an Arrow column of numeric lists, which must not contain nulls."""
    lengths = pc.list_value_length(column).to_numpy()
    return RaggedArray(pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Gather slices of `values` into a `RaggedArray` with one row per slice."""
    batches = [
        values[concat_ranges(starts[a:b], lengths[a:b])]
        for a, b in split_by_size(lengths, 1 << 18)
    ]
    return RaggedArray(
        np.concatenate([values[:0], *batches]), lengths_to_offsets(lengths)
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets, including the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row. `starts` must be ascending."""
    max_ends = np.maximum.accumulate(ends)
    is_run_start = run_start_mask(row_indices)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    offsets = run_offsets(is_run_start)
    return starts[offsets[:-1]], max_ends[offsets[1:] - 1]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of values below 2**32, several times faster than NumPy's own."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    return (np.sort(packed) & 0xFFFFFFFF).astype(np.int64)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into index ranges, each totaling at most `limit` plus its last item's size."""
    return pairwise(
        run_offsets(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective, evenly distributed SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the 64-bit rolling hash of the window of `width` hashes starting at each position.

    Windows that extend past the end are zero-padded.
    """
    if width == 1:
        return hashes
    suffix_width = 1 if width % 2 else width // 2
    prefix_width = width - suffix_width
    prefix_hashes = rolling_hashes(hashes, prefix_width)
    combined = prefix_hashes * pow(_GOLDEN_GAMMA, suffix_width, 2**64)
    combined[:-prefix_width] += (hashes if suffix_width == 1 else prefix_hashes)[
        prefix_width:
    ]
    return combined


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of the `width` values starting at each position, truncated at the end."""
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima
