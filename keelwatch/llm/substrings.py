"""Deduplicate word sequences using matching statistics over a per-shard FM-index.

The search follows Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact
matches on compressed full-text indexes" (2010). See `passages` for how the corpus is sharded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.chunks import CHUNK_BYTES, ChunkedDocuments
from keelwatch.llm.passages import (
    SPANS_TYPE,
    MatchStrategy,
    find_repeated_spans,
    merge_chunk_spans,
)
from keelwatch.llm.wavelets import BurrowsWheeler, RangeTree, build_suffix_array

_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
)
_WINDOWS_PER_STRIP = 8


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    *,
    shard_words: int = 1 << 18,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means a smaller `doc_id`.
    Matching runs against the original input, so the first document containing a passage keeps it.

    Returns `doc_id`, `n_words`, `n_removed`, `removed` (maximal half-open spans, as word offsets)
    and `kept_text` (the remaining words, joined by single spaces) for each row.

    Null or empty text has no words and an empty `kept_text`. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns are ignored, and empty input returns no rows. `shard_words` and `chunk_bytes` control
    per-task memory use; a text that exceeds them is still searched in full.
    """
    chunks = ChunkedDocuments(docs, chunk_bytes)
    strategy = MatchStrategy(
        texts.NON_WHITESPACE_TABLE, min_words, shard_words, _find_repeats
    )
    return chunks.apply(
        _remove_spans, _RESULT_SCHEMA, find_repeated_spans(chunks, strategy)
    )


class FMIndex:
    """FM-index over the passages of one shard, for patterns of up to `depth` symbols.

    Instead of the text and its suffix array, it stores two wavelet trees: one for the
    Burrows-Wheeler transform and one for the document that owns each suffix. The longest common
    prefix (LCP) array maps a pattern's suffix array interval to the intervals of its prefixes.
    """

    def __init__(self, passages: RaggedArray, owners: np.ndarray, depth: int) -> None:
        text = np.insert(passages.values + 1, passages.offsets[1:], 0)
        suffix_array = build_suffix_array(text, depth)
        self._depth = depth
        self._transform = BurrowsWheeler(text, suffix_array)
        self._owners = RangeTree(np.repeat(owners, passages.lengths + 1)[suffix_array])
        self._common = _compute_lcp_array(text, suffix_array, depth)
        self._lows = _previous_smaller_indices(self._common)
        self._highs = len(text) - _previous_smaller_indices(self._common[::-1])[::-1]

    def matching_statistics(
        self, queries: RaggedArray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match in an earlier document at each position, capped at `depth`.

        Queries are scanned right to left. Each backward search step extends the match by one
        symbol; if that fails, the match is truncated from the right. Queries are split into
        strips, and all strips advance together in one vectorized loop.
        """
        rows, starts, ends = _split_into_strips(
            queries, _WINDOWS_PER_STRIP * self._depth
        )
        positions = np.minimum(ends + self._depth - 1, queries.offsets[rows + 1]) - 1
        low, length = np.zeros_like(positions), np.zeros_like(positions)
        high = np.full_like(positions, self._transform.size)
        match_lengths = np.zeros(len(queries.values), np.int64)
        while len(positions):
            next_low, next_high = self._transform.extend(
                low, high, queries.values[positions] + 1
            )
            extended = self._owners.any_below(next_low, next_high, owners[rows])
            low, high = np.where(extended, next_low, low), np.where(
                extended, next_high, high
            )
            should_advance = extended | (length == 0)
            length = length + extended
            should_record = extended & (positions < ends)
            match_lengths[positions[should_record]] = length[should_record]
            positions = positions - should_advance

            boundary = np.where(self._common[low] >= self._common[high], low, high)
            length = np.where(
                extended, np.minimum(length, self._depth - 1), self._common[boundary]
            )
            should_widen = length <= self._common[boundary]
            low = np.where(should_widen, self._lows[boundary], low)
            high = np.where(should_widen, self._highs[boundary], high)

            active = np.flatnonzero(positions >= starts)
            rows, starts, ends, positions, low, high, length = (
                state[active]
                for state in (rows, starts, ends, positions, low, high, length)
            )
        return match_lengths


def _split_into_strips(
    queries: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split rows into strips of at most `width` symbols; return each strip's row, start and end."""
    counts = -(-queries.lengths // width)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = queries.offsets[rows] + width * arrays.concat_ranges(
        np.zeros_like(counts), counts
    )
    return rows, starts, np.minimum(starts + width, queries.offsets[rows + 1])


def _compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, capped at `depth`, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    prefix_matches = np.ones(len(text) - 1, bool)
    for offset in range(depth):
        symbols = np.roll(text, -offset)[suffix_array]
        prefix_matches &= symbols[1:] == symbols[:-1]
        lcp[1:-1] += prefix_matches
    return lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0. Expects small integers."""
    positions = np.arange(len(values), dtype=np.int32)
    indices = np.zeros_like(positions)
    for value in range(1, int(values.max()) + 1):
        indices += (values == value) * np.maximum.accumulate(
            positions * (values < value)
        )
    return indices


def _find_repeats(shard: RaggedArray, owners: np.ndarray, window: int) -> np.ndarray:
    return FMIndex(shard, owners, window).matching_statistics(shard, owners) >= window


def _remove_spans(_: int, docs: pa.Table, found: pa.Table) -> pa.Table:
    words = texts.split(texts.to_utf8_bytes(docs["text"]), texts.NON_WHITESPACE_TABLE)
    word_indices = RaggedArray(np.arange(len(words.starts)), words.offsets)
    spans = merge_chunk_spans(word_indices, found)
    kept_indices = word_indices.where(spans.outside(word_indices))
    kept_words = pa.ListArray.from_arrays(
        kept_indices.offsets, words.spellings().take(kept_indices.values)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - kept_indices.lengths,
            "removed": spans.per_row(word_indices),
            "kept_text": pc.binary_join(kept_words, b" ").view(pa.string()),
        }
    )
