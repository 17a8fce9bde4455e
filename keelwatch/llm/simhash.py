"""Cluster near-duplicates by SimHash fingerprint (Charikar, 2002), using an inverted byte index.

Two fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair. Only
pairs that reach that threshold have their exact Hamming distance computed.

A single index over the corpus would have 2,048 posting lists, each growing linearly with the
corpus, so the index is sharded. A *route* is a set of byte positions, similar to an LSH band,
chosen so that any `8 - d` positions contain at least one full route. Fingerprints that match on a
route form a bucket, called a *cell*, which has its own index over the remaining positions. A cell
too large for one task is split into blocks, and each pair of blocks is a *tile*. Fingerprints are
deduplicated first, and each tile emits a group label per fingerprint rather than matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.frames import broadcast_if_small, documents, stage
from keelwatch.operators.graph import find_connected_components
from keelwatch.operators.lookup import join_dimension
from keelwatch.sources.scratch import cleanup_unreferenced

Route = tuple[int, ...]

_FINGERPRINT_BYTES = 8
_ROUTE_BYTES = 3
_TILE_COLUMNS = ("route", "cell", "low", "high")
_SHINGLES_PER_BATCH = 1 << 17
_PAIRS_PER_BATCH = 1 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return each row's `doc_id` and 64-bit SimHash `fingerprint`, stored as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is `shingle_words`
    consecutive words joined by spaces, or all the words of a shorter text, and is weighted by its
    frequency. A bit is set if it is set in the XXH64 hash of more than half the shingles, so ties
    yield 0. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in texts.split_batches(batches):
            fingerprints = _compute_simhash(batch["text"], shingle_words, seed)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return documents(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


@cleanup_unreferenced
def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, *, block_size: int = 512
) -> DataFrame:
    """Cluster rows whose `fingerprint`s are within Hamming distance `max_distance`.

    The search is exact: no matching pair is missed. Returns `doc_id`, `fingerprint` and
    `component_id` for each row, where `component_id` is the smallest id in its connected component.

    Fingerprint 0 is treated like any other value, and a null fingerprint matches nothing. Duplicate
    rows are preserved. Rows with a null id are clustered too, but a component containing only such
    rows has a null `component_id`. Other columns are ignored, and empty input returns no rows.
    `block_size` controls how many fingerprints from one cell a task compares at once; it does not
    affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or block_size < 1:
        raise ValueError("max_distance must be from 0 to 7, and block_size positive")
    staged_df = stage(fingerprints_df.select("doc_id", "fingerprint"), "fingerprints")
    min_ids_df = (
        staged_df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id"))
    )
    distinct_df = stage(
        min_ids_df.toDF("fingerprint", "first_id"), "distinct-fingerprints"
    )

    routes = select_routes(_FINGERPRINT_BYTES - max_distance)
    index = _ByteIndex(routes, max_distance)
    tiles_df = (
        _assign_tiles(distinct_df, routes, block_size)
        .repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS)
    )
    groups_df = stage(
        tiles_df.mapInArrow(index.join, "fingerprint long, group long"), "tile-groups"
    )
    roots_df = distinct_df.join(
        find_connected_components(groups_df, "fingerprint", "group"),
        "fingerprint",
        "left",
    )
    roots_df = roots_df.withColumn("root", F.coalesce("root", "fingerprint"))
    labels_df = roots_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components_df = join_dimension(roots_df, labels_df, "root").select(
        "fingerprint", "component_id"
    )
    return join_dimension(staged_df, components_df, "fingerprint").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def select_routes(min_matches: int) -> list[Route]:
    """Select routes by greedy set cover so that any `min_matches` byte positions contain one."""
    candidates = list(
        combinations(range(_FINGERPRINT_BYTES), min(_ROUTE_BYTES, min_matches - 1))
    )
    uncovered, routes = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ], []
    while uncovered:
        best = max(
            candidates,
            key=lambda route: sum(
                positions.issuperset(route) for positions in uncovered
            ),
        )
        uncovered = [
            positions for positions in uncovered if not positions.issuperset(best)
        ]
        routes.append(best)
    return routes


def _compute_simhash(column: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    words = texts.split(
        texts.lower(texts.to_utf8_bytes(column)), texts.NON_WHITESPACE_TABLE
    )
    word_bytes = words.spellings()
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = RaggedArray(
        arrays.concat_ranges(words.offsets[:-1], n_shingles),
        arrays.lengths_to_offsets(n_shingles),
    )
    bit_counts = np.zeros((len(widths), 8 * _FINGERPRINT_BYTES), np.int64)
    for offset in range(0, len(starts.values), _SHINGLES_PER_BATCH):
        batch_starts = starts.values[offset : offset + _SHINGLES_PER_BATCH]
        rows = starts.rows_at(offset + np.arange(len(batch_starts)))
        tokens = word_bytes.take(arrays.concat_ranges(batch_starts, widths[rows]))
        shingles = pc.binary_join(
            RaggedArray(tokens, arrays.lengths_to_offsets(widths[rows])).to_lists(),
            b" ",
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(seed),
        )
        bits = np.unpackbits(
            _as_bytes(np.fromiter(hashes, np.uint64, len(batch_starts))), axis=1
        )
        row_starts = np.flatnonzero(arrays.run_start_mask(rows))
        bit_counts[rows[row_starts]] += [
            row_bits.sum(0, np.int32) for row_bits in np.split(bits, row_starts[1:])
        ]
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1).view(np.int64).ravel()
    )


def _as_bytes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _assign_tiles(
    distinct_df: DataFrame, routes: list[Route], block_size: int
) -> DataFrame:
    """Explode each `fingerprint` into one row per tile it belongs to, with its `block`."""
    masks = (sum(0xFF << 8 * position for position in route) for route in routes)
    signed_masks = np.fromiter(masks, np.uint64).view(np.int64).tolist()
    cells = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in signed_masks])
    cells_df = distinct_df.select(
        "fingerprint", F.posexplode(cells).alias("route", "cell")
    )
    n_blocks = F.ceil(F.count("*") / block_size).alias("n_blocks")
    skewed_cells_df = (
        cells_df.groupBy("route", "cell").agg(n_blocks).where("n_blocks > 1")
    )
    return (
        join_dimension(
            cells_df,
            broadcast_if_small(stage(skewed_cells_df, "crowded-cells")),
            ["route", "cell"],
        )
        .fillna(1, "n_blocks")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "n_blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_COLUMNS, "block", "fingerprint")
    )


class _ByteIndex:
    """Inverted byte index that self-joins the tiles of a partition, one batch at a time."""

    def __init__(self, routes: list[Route], max_distance: int) -> None:
        self._max_distance = max_distance
        self._indexed = np.array(
            [np.setdiff1d(range(_FINGERPRINT_BYTES), route) for route in routes]
        )
        # Fingerprints in the same cell already match on the route's bytes.
        self._min_tally = _FINGERPRINT_BYTES - max_distance - len(routes[0])

    def join(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Label each matched fingerprint with a `group`: a representative of its component."""
        for batch, tile_ids in _rebatch_by_tile(batches):
            fingerprints = batch["fingerprint"].to_numpy()
            groups = np.arange(len(fingerprints))
            for left, right in self._candidates(batch, tile_ids):
                distances = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                is_match = distances <= self._max_distance
                groups = _union_groups(groups, left[is_match], right[is_match])
            has_match = np.bincount(groups)[groups] > 1
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[has_match],
                    "group": fingerprints[groups[has_match]],
                }
            )

    def _candidates(
        self, batch: pa.RecordBatch, tile_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs with enough matching bytes, in batches of bounded size."""
        route, block, low, high, fingerprints = (
            batch[name].to_numpy()
            for name in ("route", "block", "low", "high", "fingerprint")
        )
        positions = self._indexed[route]
        indexed_bytes = np.take_along_axis(_as_bytes(fingerprints), positions, axis=1)
        posting_list_ids = (
            tile_ids[:, None] * _FINGERPRINT_BYTES + positions
        ) << 8 | indexed_bytes
        # Within a posting list, entries from the tile's low block sort before its high block.
        keys = posting_list_ids << 1 | (block != low)[:, None]
        order = np.argsort(keys, axis=None, kind="stable")
        postings = order // keys.shape[1]
        sorted_keys = keys.ravel()[order]

        next_posting = np.argsort(order).reshape(keys.shape) + 1
        high_block_starts = np.searchsorted(sorted_keys, keys, "right")
        starts = np.where((low == high)[:, None], next_posting, high_block_starts)
        lengths = np.searchsorted(sorted_keys, keys | 1, "right") - starts
        hits_per_row = lengths.sum(axis=1)
        for start, end in arrays.split_by_size(hits_per_row, _PAIRS_PER_BATCH):
            right_rows = postings[
                arrays.concat_ranges(
                    starts[start:end].ravel(), lengths[start:end].ravel()
                )
            ]
            pair_keys = (
                np.repeat(np.arange(start, end), hits_per_row[start:end]) << 32
                | right_rows
            )
            pairs, match_counts = np.unique(pair_keys, return_counts=True)
            yield np.divmod(pairs[match_counts >= self._min_tally], 1 << 32)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch tile-sorted input so no tile spans two batches, and yield per-row tile ids."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_tile_start = np.any(
            [arrays.run_start_mask(rows[name].to_numpy()) for name in _TILE_COLUMNS],
            axis=0,
        )
        last_tile_start = np.flatnonzero(is_tile_start).max(initial=0)
        yield rows[:last_tile_start], np.cumsum(is_tile_start[:last_tile_start])
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield rows, np.zeros(len(rows), np.int64)


def _union_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of each row pair by union-find. A group's id is its lowest row index."""
    while (unmerged := groups[left] != groups[right]).any():
        left = groups[left[unmerged]]
        right = groups[right[unmerged]]
        np.minimum.at(groups, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(groups, compressed := groups[groups]):
            groups = compressed
    return groups
