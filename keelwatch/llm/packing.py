"""Pack tokenized documents into training sequences of near-equal length.

Each task tokenizes its own documents and bin-packs them in pools by multiway `differencing`, so
there is no shuffle and memory use does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm import arrays, differencing, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.frames import documents
from keelwatch.llm.tokens import CachingEncoder, read_tokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_ID_BYTES = 4

# A batch of pieces, and the indices of the pieces in each window (output sequence).
_PackedBatch = tuple[pa.RecordBatch, RaggedArray]


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    *,
    separator_id: int = 0,
    max_padding: float = 0.03,
    pool_size: int = 1024,
) -> DataFrame:
    """Split tokenized documents into pieces and pack them into sequences of at most `capacity` ids.

    Each document is encoded as its token ids followed by `separator_id`. It first fills whole
    sequences, and the remainders of about `pool_size` documents are then bin-packed together. A
    remainder is split further only if its sequence's padding fraction would exceed `max_padding`
    and a sequence can be saved.

    Returns one row per piece with `doc_id`, `start` (its token offset in the document), `length`,
    `ids` (little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id` and `offset` within
    that sequence. Offsets are contiguous; sequence ids are not.

    A null or empty text is encoded as just the separator. Every row is packed, including duplicates
    and rows with a null id. Ties between pieces of equal length are broken by document order, so
    task retries are deterministic. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1 or pool_size < 1 or max_padding < 0:
        raise ValueError(
            "capacity and pool_size must be positive, and max_padding not negative"
        )
    tokenizer_json = read_tokenizer(tokenizer_path)

    def pack_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_json)
        for partition, partition_batches in groupby(
            texts.split_batches(batches), lambda batch: batch["partition"][0]
        ):
            tokenized = (
                _tokenize_documents(batch, encoder, separator_id)
                for batch in partition_batches
            )
            next_id = partition.as_py() << 32
            for packed, windows in _fill_windows(
                tokenized, capacity, max_padding, pool_size
            ):
                yield _assign_sequence_ids(packed, windows, next_id)
                next_id += len(windows.lengths)

    # Use a partition column, not the task's id: after a coalesce, one task packs several partitions.
    sorted_docs = documents(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partitions, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    Returns `sequence_id`, `length`, the `offsets` of the pieces, and `ids`. `ids` is padded to
    `capacity`, unless `length` is a power of two and can be batched as is.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_size = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(capacity)
        * _ID_BYTES
    )
    padding = F.lit(padding_id.to_bytes(_ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.col("parts.offset").alias("offsets"),
            F.rpad(concatenated_ids, padded_size.cast("int"), padding).alias("ids"),
        )
    )


def _tokenize_documents(
    docs: pa.RecordBatch, encoder: CachingEncoder, separator_id: int
) -> pa.RecordBatch:
    """Tokenize each document into a single piece that ends with the separator."""
    ids = encoder.encode(texts.to_utf8_bytes(docs["text"]))
    terminated_ids = np.insert(ids.values, ids.offsets[1:], separator_id)
    lengths = ids.lengths + 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "start": np.zeros_like(lengths),
            "length": lengths,
            "ids": RaggedArray(
                terminated_ids, arrays.lengths_to_offsets(lengths)
            ).to_binary(),
            "doc_tokens": lengths,
        }
    )


def _cut(pieces: pa.RecordBatch, max_lengths: np.ndarray) -> pa.RecordBatch:
    """Split each piece into parts of the length given in `max_lengths`, plus any remainder."""
    lengths = pieces["length"].to_numpy()
    id_bytes = texts.to_utf8_bytes(pieces["ids"])
    n_parts = -(-lengths // max_lengths)
    piece_indices = np.repeat(np.arange(len(n_parts)), n_parts)
    token_offsets = (
        arrays.concat_ranges(np.zeros_like(n_parts), n_parts)
        * max_lengths[piece_indices]
    )
    byte_offsets = np.append(
        id_bytes.offsets[piece_indices] + token_offsets * _ID_BYTES,
        len(id_bytes.values),
    )
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "start": pieces["start"].to_numpy()[piece_indices] + token_offsets,
            "length": np.diff(byte_offsets) // _ID_BYTES,
            "ids": RaggedArray(id_bytes.values, byte_offsets).to_binary(),
            "doc_tokens": pieces["doc_tokens"].take(piece_indices),
        }
    )


def _fill_windows(
    batches: Iterable[pa.RecordBatch], capacity: int, max_padding: float, pool_size: int
) -> Iterator[_PackedBatch]:
    """Pack documents into windows. The last pool absorbs the leftovers to avoid a small pool."""
    pending = []
    for batch in batches:
        pieces = _cut(batch, np.full(len(batch), capacity))
        lengths = pieces["length"].to_numpy()
        full_indices = np.flatnonzero(lengths == capacity)
        yield pieces, RaggedArray(full_indices, np.arange(len(full_indices) + 1))
        remainders = pa.concat_batches([*pending, pieces.filter(lengths < capacity)])
        while len(remainders) >= 2 * pool_size:
            yield from _rebalance_pool(remainders[:pool_size], capacity, max_padding)
            remainders = remainders[pool_size:]
        pending = [remainders]
    for remainders in pending:
        yield from _rebalance_pool(remainders, capacity, max_padding)


def _rebalance_pool(
    pool: pa.RecordBatch, capacity: int, max_padding: float
) -> Iterator[_PackedBatch]:
    """Bin-pack a pool into windows, splitting and repacking the pieces of underfilled windows."""

    def get_piece_indices(windows: list[differencing.Window]) -> RaggedArray:
        indices = np.array([item for _, items in windows for item in items], np.int64)
        return RaggedArray(
            indices, arrays.lengths_to_offsets([len(items) for _, items in windows])
        )

    min_load = (1 - max_padding) * capacity
    while True:
        windows = differencing.fit(pool["length"].to_pylist(), capacity)
        underfilled = [(load, items) for load, items in windows if load < min_load]
        if sum(capacity - load for load, _ in underfilled) < capacity:
            yield pool, get_piece_indices(windows)
            return
        yield pool, get_piece_indices(
            [(load, items) for load, items in windows if load >= min_load]
        )
        pool = pool.take(get_piece_indices(underfilled).values)
        # Differencing needs unequal sizes, so vary the split point even for equal-length pieces.
        split_ratios = np.linspace(0.5, 1, len(pool), endpoint=False)
        pool = _cut(
            pool, 1 + ((pool["length"].to_numpy() - 1) * split_ratios).astype(np.int64)
        )


def _assign_sequence_ids(
    pieces: pa.RecordBatch, windows: RaggedArray, first_id: int
) -> pa.RecordBatch:
    pieces = pieces.take(windows.values)
    window_indices = windows.row_numbers()
    cumulative_lengths = arrays.lengths_to_offsets(pieces["length"].to_numpy())
    offsets = (
        cumulative_lengths[:-1] - cumulative_lengths[windows.offsets[window_indices]]
    )
    with_sequence_ids = pieces.append_column(
        "sequence_id", pa.array(first_id + window_indices)
    )
    return with_sequence_ids.append_column("offset", pa.array(offsets))
