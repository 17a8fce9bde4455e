"""Vectorized tokenization and hashing of text batches, represented as UTF-8 byte arrays.

Tokenization is defined by a lookup table that maps each byte to a class. A word is a run of bytes
of the same class, and class 0 marks delimiters. Splits only occur at ASCII bytes, so multi-byte
characters stay intact.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keelwatch.llm.arrays import RaggedArray, run_start_mask, split_by_size

SUB_BATCH_BYTES = 2 << 20

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

NON_WHITESPACE_TABLE = bytes(
    byte not in string.whitespace.encode() for byte in range(256)
)
ALPHANUMERIC_TABLE = bytes(byte in _ALPHANUMERIC for byte in range(256))
WORD_AND_PUNCTUATION_TABLE = bytes(
    map(sum, zip(NON_WHITESPACE_TABLE, ALPHANUMERIC_TABLE))
)
NON_NEWLINE_TABLE = bytes(byte != ord("\n") for byte in range(256))


class Words(NamedTuple):
    """A tokenized batch: each word's start and end byte offsets, and each text's first word index."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of every word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.text.values)
        )
        words_and_gaps = RaggedArray(self.text.values, boundaries).to_binary()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def codes(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning each text's codes and the batch's dictionary."""
        encoded = self.spellings().dictionary_encode()
        return RaggedArray(encoded.indices.to_numpy(), self.offsets), encoded.dictionary

    def hashes(self) -> RaggedArray:
        """Return each text's words as 64-bit hashes that are stable across batches."""
        codes, dictionary = self.codes()
        return RaggedArray(hash_words(dictionary)[codes.values], self.offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    binary = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def lower(text: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters only."""
    return RaggedArray(
        np.frombuffer(text.values.tobytes().lower(), np.uint8), text.offsets
    )


def classify_bytes(text: RaggedArray, class_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(text.values.tobytes().translate(class_table), np.uint8)


def split(text: RaggedArray, class_table: bytes) -> Words:
    """Split each text into words using the byte classes in `class_table`."""
    byte_classes = classify_bytes(text, class_table)
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    return Words(
        text, starts, boundaries[word_runs + 1], np.searchsorted(starts, text.offsets)
    )


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to keep intermediate arrays small."""
    for batch in batches:
        for start, end in split_by_size(byte_lengths(batch["text"]), SUB_BATCH_BYTES):
            yield batch[start:end]
    # Python workers are reused across tasks, so Arrow's pool would otherwise stay at peak size.
    pa.default_memory_pool().release_unused()
