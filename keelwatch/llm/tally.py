"""Aggregate counts by key across a corpus, and return to each chunk the totals for its keys.

This is equivalent to a `groupBy` followed by a join back, for key cardinalities comparable to the
corpus word count. One Spark row per key would be several times larger than the text itself, so keys
are shuffled in compressed messages. Each chunk pre-aggregates its counts, so it sends even a hot
key only once.

Keys are hash-partitioned into one bucket per chunk, so a bucket is roughly the size of a chunk. If
there are so many buckets that direct messages would be too small, the shuffle runs in multiple
hops, routing on one digit of the bucket id per hop. Each intermediate relay aggregates its input
before forwarding it, and the totals return along the same path. As a result, no relay or bucket
receives a key more than `fan_out` times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from keelwatch.llm.arrays import run_start_mask, run_offsets, stable_argsort
from keelwatch.llm.chunks import ChunkedDocuments

FAN_OUT = 1024

_MESSAGE_SCHEMA = "chunk long, sender long, parcel array<binary>"
_POSITION_BITS = 32


class ChunkCounts(NamedTuple):
    """A chunk's distinct 64-bit hash keys, with their count columns and first positions."""

    keys: np.ndarray
    counts: Sequence[np.ndarray]
    places: np.ndarray


class GlobalCounts(NamedTuple):
    """Corpus-wide counts and first-occurrence address (see `encode_address`) of a chunk's keys."""

    counts: Sequence[np.ndarray]
    origins: np.ndarray

    def take(self, indices: np.ndarray) -> GlobalCounts:
        return GlobalCounts(
            [column[indices] for column in self.counts], self.origins[indices]
        )


def encode_address(chunk_id: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack a chunk id and positions within that chunk into globally unique integers."""
    return chunk_id << _POSITION_BITS | positions.astype(np.int64)


def decode_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack addresses from `encode_address` into chunk ids and positions."""
    return np.divmod(addresses, 1 << _POSITION_BITS)


class Tally:
    """Distributed counter over `num_buckets` chunks: `replies` aggregates and `totals` decodes.

    With `short_keys`, a key is identified by its bucket plus 32 hash bits. This halves the shuffle
    size, but about one key in ten thousand collides with another and their counts are merged.
    """

    def __init__(
        self, num_buckets: int, *, short_keys: bool = False, fan_out: int = FAN_OUT
    ) -> None:
        num_hops = max(1, math.ceil(math.log(num_buckets, fan_out)))
        self._buckets = num_buckets
        self._short_keys = short_keys
        self._radix = next(
            radix
            for radix in range(1, num_buckets + 1)
            if radix**num_hops >= num_buckets
        )
        self._strides = [self._radix**hop for hop in range(num_hops)]

    def replies(
        self,
        chunks: ChunkedDocuments,
        count_fn: Callable[..., ChunkCounts],
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Aggregate the output of `count_fn`, invoked like a `ChunkedDocuments.apply` callback."""

        def build_requests(chunk_id, *tables):
            local_counts = count_fn(chunk_id, *tables)
            return self._ask(
                chunk_id,
                self._entries(chunk_id, local_counts).take(
                    stable_argsort(local_counts.places)
                ),
                1,
            )

        def make_request_relay(stride):
            return lambda key, requests: self._ask(
                key[0].as_py(), self._merge(requests).sums, stride
            )

        def build_replies(key, requests):
            merged = self._merge(requests)
            return merged.reply(
                key[0].as_py(), GlobalCounts(merged.sums.counts, merged.sums.origins)
            )

        def make_reply_relay(stride):
            def relay_replies(key, requests, replies):
                merged = self._merge(requests)
                return merged.reply(
                    key[0].as_py(), self._read(merged.sums, replies, stride)
                )

            return relay_replies

        requests_df = chunks.apply(build_requests, _MESSAGE_SCHEMA, *side_inputs)
        relays = []
        for stride in self._strides[1:]:
            # Both directions read the same shuffle; re-alias to avoid an ambiguous self-cogroup.
            relays.append(
                (requests_df.toDF(*requests_df.columns).groupBy("chunk"), stride)
            )
            requests_df = requests_df.groupBy("chunk").applyInArrow(
                make_request_relay(stride), _MESSAGE_SCHEMA
            )
        replies_df = requests_df.groupBy("chunk").applyInArrow(
            build_replies, _MESSAGE_SCHEMA
        )
        for grouped_requests, stride in reversed(relays):
            cogrouped = grouped_requests.cogroup(replies_df.groupBy("chunk"))
            replies_df = cogrouped.applyInArrow(
                make_reply_relay(stride), _MESSAGE_SCHEMA
            )
        return replies_df

    def totals(
        self, chunk_id: int, local_counts: ChunkCounts, replies: pa.Table
    ) -> GlobalCounts:
        """Decode a chunk's replies into global counts. `local_counts` must match what it sent."""
        if not len(local_counts.keys):
            return GlobalCounts(
                local_counts.counts, encode_address(chunk_id, local_counts.places)
            )
        position_order = stable_argsort(local_counts.places)
        totals = self._read(
            self._entries(chunk_id, local_counts).take(position_order), replies, 1
        )
        return totals.take(_invert_permutation(position_order))

    def _entries(self, chunk_id: int, local_counts: ChunkCounts) -> _CountEntries:
        buckets = ((local_counts.keys >> 32) * self._buckets >> 32).astype(np.int64)
        keys = local_counts.keys & 0xFFFFFFFF if self._short_keys else local_counts.keys
        return _CountEntries(
            buckets,
            keys,
            encode_address(chunk_id, local_counts.places),
            local_counts.counts,
        )

    def _ask(self, sender: int, entries: _CountEntries, stride: int) -> pa.Table:
        """Build requests that route entries one hop toward their buckets, using one id digit."""
        digits = entries.buckets // stride % self._radix
        order = stable_argsort(digits)
        destinations = (
            sender + (digits[order] - sender // stride % self._radix) * stride
        )
        buckets, keys, origins, counts = entries.take(order)
        return _serialize_messages(
            sender, destinations, [buckets, keys, origins, *counts]
        )

    def _read(
        self, sent_entries: _CountEntries, replies: pa.Table, stride: int
    ) -> GlobalCounts:
        """Match replies to entries by position: replies omit keys but preserve request order."""
        reply_indices = _invert_permutation(
            stable_argsort(sent_entries.buckets // stride % self._radix)
        )
        encoded_origins, *remote_counts = (
            column[reply_indices] for column in _deserialize_messages(replies)[1:]
        )
        return GlobalCounts(
            [
                local + remote
                for local, remote in zip(sent_entries.counts, remote_counts)
            ],
            np.where(encoded_origins > 0, encoded_origins - 1, sent_entries.origins),
        )

    def _merge(self, messages: pa.Table) -> _MergedEntries:
        """Sum entries by key. The result is independent of message arrival order."""
        senders, buckets, keys, origins, *counts = _deserialize_messages(messages)
        group_keys = buckets << 32 | keys if self._short_keys else keys
        order = np.argsort(group_keys)
        is_group_start = run_start_mask(group_keys[order])
        starts = np.flatnonzero(is_group_start)
        # Lower sender ids cover earlier chunks, so a key's first entry has its earliest address.
        first_indices = np.minimum.reduceat(order, starts)
        origin_order = stable_argsort(first_indices)
        first_indices = first_indices[origin_order]
        groups = np.empty(len(keys), np.int64)
        groups[order] = _invert_permutation(origin_order)[np.cumsum(is_group_start) - 1]
        sums = [
            np.add.reduceat(column[order], starts)[origin_order] for column in counts
        ]
        aggregated = _CountEntries(
            buckets[first_indices], keys[first_indices], origins[first_indices], sums
        )
        return _MergedEntries(
            senders, GlobalCounts(counts, origins), groups, aggregated
        )


class _CountEntries(NamedTuple):
    """Distinct keys with their earliest addresses and partial counts over a subset of chunks."""

    buckets: np.ndarray
    keys: np.ndarray
    origins: np.ndarray
    counts: Sequence[np.ndarray]

    def take(self, indices: np.ndarray) -> _CountEntries:
        counts = [column[indices] for column in self.counts]
        return _CountEntries(
            self.buckets[indices], self.keys[indices], self.origins[indices], counts
        )


class _MergedEntries(NamedTuple):
    """Aggregated `sums`, plus each input entry's sender, partial counts and index into `sums`."""

    senders: np.ndarray
    known: GlobalCounts
    groups: np.ndarray
    sums: _CountEntries

    def reply(self, sender: int, totals: GlobalCounts) -> pa.Table:
        """Build replies as deltas from each requester's own values, which are mostly zero."""
        counts, origins = totals.take(self.groups)
        encoded_origins = np.where(origins == self.known.origins, 0, origins + 1)
        remote_counts = [
            total - local for total, local in zip(counts, self.known.counts)
        ]
        return _serialize_messages(
            sender, self.senders, [encoded_origins, *remote_counts]
        )


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def _serialize_messages(
    sender: int, destinations: np.ndarray, columns: list[np.ndarray]
) -> pa.Table:
    """Serialize entries into one message per destination. Input must be sorted by destination."""
    offsets = run_offsets(run_start_mask(destinations))
    payloads = zip(*(_compress(column, offsets) for column in columns))
    return pa.table(
        {
            "chunk": destinations[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender),
            "parcel": pa.array(payloads, pa.list_(pa.binary())),
        }
    )


def _compress(column: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress column slices, grouping bytes of equal significance for a better ratio."""
    values = column.astype("<u8")
    width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 8))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    header = bytes([width])
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        header + compress(planes[:, start:end].tobytes())
        for start, end in pairwise(offsets.tolist())
    ]


def _deserialize_messages(messages: pa.Table) -> list[np.ndarray]:
    """Decode messages into a sender column followed by the payload columns, sorted by sender."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_column(payload: bytes) -> np.ndarray:
        planes = np.frombuffer(decompress(payload[1:]), np.uint8).reshape(
            payload[0], -1
        )
        padded = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            padded[:, byte_index] = plane
        return padded.view("<i8").ravel()

    messages = messages.sort_by("sender")
    columns = []
    for column in zip(*messages["parcel"].to_pylist()):
        parts = [decode_column(payload) for payload in column]
        columns.append(np.concatenate(parts))
    return [
        np.repeat(messages["sender"].to_numpy(), [len(part) for part in parts]),
        *columns,
    ]
