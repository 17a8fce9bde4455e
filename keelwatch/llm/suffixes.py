"""Deduplicate byte sequences using longest common prefixes (LCP) in a per-shard suffix array.

The LCP array is built as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), but capped at the minimum match
length. See `passages` for how the corpus is sharded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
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
from keelwatch.llm.wavelets import BurrowsWheeler, build_suffix_array

_RESULT_SCHEMA = f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = 1 << 19,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every sequence of at least `min_bytes` bytes that also occurs in an earlier document.

    Text is compared as UTF-8, and matches never span documents. "Earlier" means a smaller `doc_id`.
    Matching runs against the original input, so the first document containing a passage keeps it.

    Returns `doc_id`, `n_bytes`, `n_removed`, `removed` (maximal half-open spans, as byte offsets)
    and `kept_bytes` for each row. `kept_bytes` is binary because a span may end mid-character.

    Null or empty text has no bytes. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are ignored, and empty input
    returns no rows. `shard_bytes` and `chunk_bytes` control per-task memory use; a text that
    exceeds them is still searched in full.
    """
    chunks = ChunkedDocuments(docs, chunk_bytes)
    strategy = MatchStrategy(None, min_bytes, shard_bytes, _find_repeats)
    return chunks.apply(
        _remove_spans, _RESULT_SCHEMA, find_repeated_spans(chunks, strategy)
    )


def compute_lcp_array(bwt: BurrowsWheeler, max_length: int) -> np.ndarray:
    """Return each sorted suffix's LCP with its predecessor, capped at `max_length`.

    Iteration `n` processes the intervals of patterns of length `n + 1`. If an interval ends at a
    boundary not seen for any shorter pattern, the suffixes on either side have an LCP of exactly
    `n`. Only those intervals are extended further, so each row is visited at most once.
    """
    lcp = np.full(bwt.size + 1, max_length, np.min_scalar_type(max_length))
    lcp[[0, -1]] = 0
    low, high = np.array([0]), np.array([bwt.size])
    for length in range(max_length):
        low, high = bwt.extend_by_all(low, high)
        unvisited = np.flatnonzero(lcp[high] == max_length)
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:-1]


def _find_repeats(shard: RaggedArray, owners: np.ndarray, window: int) -> np.ndarray:
    suffix_array = build_suffix_array(shard.values, window)
    lcp = compute_lcp_array(BurrowsWheeler(shard.values, suffix_array), window)
    group_offsets = arrays.run_offsets(lcp < window)

    has_full_window = shard.fits(window)
    sentinel_owner = len(owners)
    suffix_owners = np.where(
        has_full_window, np.repeat(owners, shard.lengths), sentinel_owner
    )[suffix_array]
    earliest_owners = np.repeat(
        np.minimum.reduceat(suffix_owners, group_offsets[:-1]), np.diff(group_offsets)
    )
    is_duplicate = np.empty(len(suffix_array), bool)
    is_duplicate[suffix_array] = suffix_owners > earliest_owners
    return is_duplicate & has_full_window


def _remove_spans(_: int, docs: pa.Table, found: pa.Table) -> pa.Table:
    text = texts.to_utf8_bytes(docs["text"])
    spans = merge_chunk_spans(text, found)
    kept_bytes = text.where(spans.outside(text))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": text.lengths,
            "n_removed": text.lengths - kept_bytes.lengths,
            "removed": spans.per_row(text),
            "kept_bytes": kept_bytes.to_binary(),
        }
    )
