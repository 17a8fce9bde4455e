"""Partition a corpus into index shards of bounded size, with equal windows in the same shard.

Matching every document against every shard would be quadratic in the corpus size. Instead, each
window of symbols gets a *route* (its partition key) based only on its content:

1. A window's *anchor* is the minimum hash over its half-length n-grams, as in winnowing. Equal
   windows have equal anchors, and adjacent windows usually do too.
2. Anchors are counted across the corpus. A window whose anchor occurs in only one document cannot
   be a duplicate and is filtered out.
3. The remaining windows are routed by the corpus block in which their anchor first occurs, so a
   copied passage stays contiguous. More frequent anchors use smaller blocks, which bounds the data
   per route. If an anchor is too skewed even for that, each of its windows is routed by its own
   hash.
4. Consecutive windows with the same route form a *passage*. Identical passages are deduplicated to
   the earliest one, before and after the shuffle, and whole routes are grouped into shards.
   A passage present in every chunk would still reach its route once per chunk, so with more than
   `FOLDED_CHUNKS` chunks, passages are first deduplicated within groups of that many chunks.

Hashes are used only for partitioning. Duplicates are detected by comparing the actual symbols.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.chunks import ChunkedDocuments
from keelwatch.llm.tally import (
    ChunkCounts,
    Tally,
    GlobalCounts,
    encode_address,
    decode_addresses,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"
PASSAGE_SCHEMA = "route long, doc_id long, chunk long, starts array<long>, length long, content binary"
FOLDED_CHUNKS = 1 << 15

_MATCH_SCHEMA = "chunk long, start long, end long"
_CACHED_SYMBOLS = 1 << 15
_WINDOWS_PER_BATCH = 1 << 18
_BITS_PER_LEVEL = 3


class MatchStrategy(NamedTuple):
    """Tokenization, sizing and matching function for duplicate detection.

    Symbols are words if `kinds` is a byte-class table for splitting text, and bytes if it is None.
    `repeats(passages, doc_ranks, window)` receives the symbols of one shard's passages and the rank
    of each passage's document. It returns a mask that is True for each symbol whose window (the one
    starting there) also occurs in a passage with a lower rank.
    """

    kinds: bytes | None
    window: int
    shard_symbols: int
    repeats: Callable[[RaggedArray, np.ndarray, int], np.ndarray]


def find_repeated_spans(chunks: ChunkedDocuments, strategy: MatchStrategy) -> DataFrame:
    """Return each chunk's spans that also occur in earlier documents, for `merge_chunk_spans`."""
    if strategy.window < 1:
        raise ValueError("the length of a repeat must be at least 1")
    tally = Tally(chunks.count, short_keys=True)

    def extract_passages(chunk, docs, replies):
        windows = _AnchoredWindows(docs, strategy)
        return windows.passages(chunk, tally.totals(chunk, windows.counts, replies))

    replies = tally.replies(
        chunks, lambda _, docs: _AnchoredWindows(docs, strategy).counts
    )
    return (
        deduplicate_passages(
            chunks.apply(extract_passages, PASSAGE_SCHEMA, replies),
            chunks.count,
            FOLDED_CHUNKS,
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(lambda batches: _search_partition(batches, strategy), _MATCH_SCHEMA)
    )


def deduplicate_passages(passages: DataFrame, n_chunks: int, fan_in: int) -> DataFrame:
    """Deduplicate passages in successively larger chunk groups until at most `fan_in` remain.

    No rows are dropped. A duplicate has its content cleared, which marks the whole passage as
    repeated, and is reassigned to a route of its own.
    """
    group_size = fan_in
    while group_size < n_chunks:
        passages = (
            passages.repartition("route", F.expr(f"chunk DIV {group_size}"))
            .sortWithinPartitions("route", "content")
            .mapInArrow(
                lambda batches: map(_deduplicate_batch, batches), PASSAGE_SCHEMA
            )
        )
        group_size *= fan_in
    return passages


class Spans(NamedTuple):
    """Sorted, maximal spans over a chunk's symbols, with the row index of each span."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def outside(self, symbols: RaggedArray) -> np.ndarray:
        """Return a mask of the symbols not covered by any span."""
        uncovered = np.ones(len(symbols.values), bool)
        uncovered[arrays.concat_ranges(self.starts, self.ends - self.starts)] = False
        return uncovered

    def per_row(self, symbols: RaggedArray) -> pa.Array:
        """Return each row's spans as a `SPANS_TYPE` column, relative to the start of the row."""
        row_starts = symbols.offsets[self.rows]
        spans = pa.record_batch(
            {"start": self.starts - row_starts, "end": self.ends - row_starts}
        )
        offsets = np.searchsorted(self.rows, np.arange(len(symbols.offsets)))
        return pa.ListArray.from_arrays(offsets, spans.to_struct_array())


def merge_chunk_spans(symbols: RaggedArray, matches: pa.Table) -> Spans:
    """Merge one chunk's matches from all shards into maximal spans."""
    matches = matches.sort_by("start")
    starts = matches["start"].to_numpy()
    starts, ends = arrays.merge_spans(
        starts, matches["end"].to_numpy(), symbols.rows_at(starts)
    )
    return Spans(starts, ends, symbols.rows_at(starts))


class _AnchoredWindows:
    """The windows of one chunk, grouped into consecutive runs with the same anchor."""

    def __init__(self, docs: pa.Table, strategy: MatchStrategy) -> None:
        self._method = strategy
        self._doc_ids = docs["doc_id"]
        self._text = texts.to_utf8_bytes(docs["text"])
        self._words = (
            texts.split(self._text, strategy.kinds) if strategy.kinds else None
        )
        self._symbols = symbols = self._words.hashes() if self._words else self._text

        anchors = self._least_hashes((strategy.window + 1) // 2)
        has_id = self._doc_ids.is_valid().to_numpy()
        is_valid = symbols.fits(strategy.window) & np.repeat(has_id, symbols.lengths)
        is_run_start = arrays.run_start_mask(anchors) | arrays.run_start_mask(is_valid)
        is_run_start[symbols.offsets[:-1][symbols.lengths > 0]] = True
        run_offsets = arrays.run_offsets(is_run_start)
        is_valid_run = is_valid[run_offsets[:-1]]
        self._starts = run_offsets[:-1][is_valid_run]
        self._lengths = np.diff(run_offsets)[is_valid_run]

        keys, self._keys = np.unique(
            arrays.mix64(anchors[self._starts]), return_inverse=True
        )
        first_start = np.full(len(keys), len(anchors))
        last_start = np.zeros(len(keys), np.int64)
        np.minimum.at(first_start, self._keys, self._starts)
        np.maximum.at(last_start, self._keys, self._starts)
        capped_doc_counts = 1 + (
            last_start >= symbols.offsets[symbols.rows_at(first_start) + 1]
        )
        load = np.bincount(self._keys, -(-self._lengths // strategy.window)).astype(
            np.int64
        )
        self.counts = ChunkCounts(keys, [capped_doc_counts, load], first_start)

    def passages(self, chunk: int, totals: GlobalCounts) -> pa.Table:
        """Return candidate passages, plus empty-content rows for the spans of known duplicates."""
        window = self._method.window
        starts, ends, routes, is_skewed = self._routed(totals)
        tables = [
            self._cut(chunk, starts[~is_skewed], ends[~is_skewed], routes[~is_skewed])
        ]
        if is_skewed.any():
            starts, ends = starts[is_skewed], ends[is_skewed]
            is_duplicate = self._compare(starts, ends).is_copy
            tables.append(self._copies(chunk, starts[is_duplicate], ends[is_duplicate]))
            positions = arrays.concat_ranges(
                starts[~is_duplicate], (ends - starts - window + 1)[~is_duplicate]
            )
            window_hashes = self._least_hashes(window)
            for batch_starts in np.array_split(
                positions, 1 + len(positions) // _WINDOWS_PER_BATCH
            ):
                tables.append(
                    self._cut(
                        chunk,
                        batch_starts,
                        batch_starts + window,
                        window_hashes[batch_starts],
                    )
                )
        return pa.concat_tables(tables)

    def _routed(self, totals: GlobalCounts) -> tuple[np.ndarray, ...]:
        """Return each passage's start, end and route, and whether that route is too skewed."""
        doc_counts, load = totals.counts
        is_shared = doc_counts[self._keys] > 1
        keys = self._keys[is_shared]
        starts = self._starts[is_shared]
        ends = starts + self._lengths[is_shared]
        window = self._method.window
        capacity = self._method.shard_symbols

        level = (
            np.ceil(np.log2(load[keys]) / _BITS_PER_LEVEL).astype(np.int64)
            * _BITS_PER_LEVEL
        )
        block = totals.origins[keys] // np.maximum(1, capacity >> level)
        routes = arrays.mix64(arrays.mix64(block) + level.astype(np.uint64))
        is_skewed = load[keys] * window > 4 * capacity

        is_start = arrays.run_start_mask(routes) | arrays.run_start_mask(is_skewed)
        is_start |= arrays.run_start_mask(self._symbols.rows_at(starts))
        is_start[1:] |= starts[1:] != ends[:-1]
        last_indices = arrays.run_offsets(is_start)[1:] - 1
        return (
            starts[is_start],
            ends[last_indices] + window - 1,
            routes[is_start],
            is_skewed[is_start],
        )

    def _cut(
        self, chunk: int, starts: np.ndarray, ends: np.ndarray, routes: np.ndarray
    ) -> pa.Table:
        """Return one row per distinct passage, with all its start positions in its earliest document.

        Duplicates in later documents are appended as empty-content rows.
        """
        content, codes, is_duplicate = self._compare(starts, ends)
        earliest = np.flatnonzero(~is_duplicate)
        earliest = earliest[arrays.stable_argsort(codes[earliest])]
        positions = RaggedArray(
            starts[earliest], arrays.run_offsets(arrays.run_start_mask(codes[earliest]))
        )
        first_indices = earliest[positions.offsets[:-1]]
        distinct = self._rows(
            chunk,
            routes[first_indices],
            positions,
            (ends - starts)[first_indices],
            content.take(first_indices),
        )
        return pa.concat_tables(
            [distinct, self._copies(chunk, starts[is_duplicate], ends[is_duplicate])]
        )

    def _compare(self, starts: np.ndarray, ends: np.ndarray) -> _PassageComparison:
        words = self._words
        byte_starts, byte_ends = (
            (words.starts[starts], words.ends[ends - 1]) if words else (starts, ends)
        )
        content = arrays.gather_slices(
            self._text.values, byte_starts, byte_ends - byte_starts
        ).to_binary()
        return _compare(
            content, self._doc_ids.take(self._symbols.rows_at(starts)).to_numpy()
        )

    def _copies(self, chunk: int, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        starts, ends = arrays.merge_spans(starts, ends, self._symbols.rows_at(starts))
        positions = RaggedArray(starts, np.arange(len(starts) + 1))
        empty_content = pa.repeat(b"", len(starts))
        return self._rows(
            chunk,
            encode_address(chunk, starts),
            positions,
            ends - starts,
            empty_content,
        )

    def _rows(
        self,
        chunk: int,
        routes: np.ndarray,
        positions: RaggedArray,
        lengths: np.ndarray,
        content: pa.Array,
    ) -> pa.Table:
        first_positions = positions.values[positions.offsets[:-1]]
        return pa.table(
            {
                "route": routes.view(np.int64),
                "doc_id": self._doc_ids.take(self._symbols.rows_at(first_positions)),
                "chunk": np.full(len(routes), chunk),
                "starts": positions.to_lists(),
                "length": lengths,
                "content": content,
            }
        )

    def _least_hashes(self, width: int) -> np.ndarray:
        """Return the minimum hash over the n-grams of `width` symbols in each window."""
        symbols = self._symbols.values
        window = self._method.window
        byte_hashes = arrays.mix64(np.arange(256))
        min_hashes = np.empty(len(symbols), np.uint64)
        for start in range(0, len(symbols), _CACHED_SYMBOLS):
            segment = symbols[start : start + _CACHED_SYMBOLS + window]
            hashes = arrays.rolling_hashes(
                segment if self._words else byte_hashes.take(segment), width
            )
            minima = arrays.rolling_min(hashes, window - width + 1)
            min_hashes[start : start + _CACHED_SYMBOLS] = minima[:_CACHED_SYMBOLS]
        return min_hashes


class _PassageComparison(NamedTuple):
    """Passage contents, their dictionary codes, and whether each occurs in an earlier document."""

    content: pa.Array
    codes: np.ndarray
    is_copy: np.ndarray


def _compare(content: pa.Array, doc_ids: np.ndarray) -> _PassageComparison:
    codes = content.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return _PassageComparison(content, codes, doc_ids > min_doc_ids[codes])


def _deduplicate_batch(passages: pa.RecordBatch) -> pa.RecordBatch:
    content, _, is_duplicate = _compare(
        passages["content"], passages["doc_id"].to_numpy()
    )
    positions = arrays.from_lists(passages["starts"])
    unique_routes = encode_address(
        passages["chunk"].to_numpy(), positions.values[positions.offsets[:-1]]
    )
    columns = dict(zip(passages.column_names, passages.columns))
    columns["route"] = np.where(
        is_duplicate, unique_routes, passages["route"].to_numpy()
    )
    columns["content"] = pc.if_else(is_duplicate, pa.scalar(b"", content.type), content)
    return pa.record_batch(columns)


def _search_partition(
    batches: Iterable[pa.RecordBatch], strategy: MatchStrategy
) -> Iterator[pa.RecordBatch]:
    """Group passages into shards and search each in turn. The input must be sorted by route."""
    pending = []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        content, _, is_duplicate = _compare(
            passages["content"], passages["doc_id"].to_numpy()
        )
        is_duplicate |= texts.byte_lengths(content) == 0
        duplicates, passages = passages.filter(is_duplicate), passages.filter(
            ~is_duplicate
        )
        yield _to_chunk_spans(
            duplicates,
            np.zeros(len(duplicates), np.int64),
            duplicates["length"].to_numpy(),
        )

        route_offsets = arrays.run_offsets(
            arrays.run_start_mask(passages["route"].to_numpy())
        )
        symbol_offsets = arrays.lengths_to_offsets(passages["length"].to_numpy())
        shard_bounds = arrays.split_by_size(
            np.diff(symbol_offsets[route_offsets]), strategy.shard_symbols
        )
        shards = [
            passages[route_offsets[start] : route_offsets[end]]
            for start, end in shard_bounds
        ]
        yield from (_search_shard(shard, strategy) for shard in shards[:-1])
        pending = shards[-1:]
    yield from (_search_shard(shard, strategy) for shard in pending)


def _search_shard(passages: pa.RecordBatch, strategy: MatchStrategy) -> pa.RecordBatch:
    symbols = texts.to_utf8_bytes(passages["content"])
    if strategy.kinds:
        symbols, _ = texts.split(symbols, strategy.kinds).codes()
    _, doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)
    starts = np.flatnonzero(
        strategy.repeats(symbols, doc_ranks.astype(np.int32), strategy.window)
    )
    starts, ends = arrays.merge_spans(
        starts, starts + strategy.window, symbols.rows_at(starts)
    )
    rows = symbols.rows_at(starts)
    row_starts = symbols.offsets[rows]
    return _to_chunk_spans(
        passages.drop_columns("content").take(rows),
        starts - row_starts,
        ends - row_starts,
    )


def _to_chunk_spans(
    passages: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Map one passage-relative span per row to chunk offsets, at every occurrence of the passage."""
    positions = arrays.from_lists(passages["starts"])
    rows = positions.row_numbers()
    addresses = encode_address(rows, positions.values)
    starts, ends = arrays.merge_spans(
        addresses + starts[rows], addresses + ends[rows], rows
    )
    rows, span_starts = decode_addresses(starts)
    return pa.record_batch(
        {
            "chunk": passages["chunk"].take(rows),
            "start": span_starts,
            "end": span_starts + ends - starts,
        }
    )
