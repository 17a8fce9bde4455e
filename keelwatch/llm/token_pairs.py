"""Align the tokens of a byte-level tokenizer (A) with those of a SentencePiece tokenizer (B).

Text is split into *words* at boundaries that no token of either tokenizer can cross. A text's
alignment is therefore the concatenation of its word alignments, and each distinct word only needs
to be aligned once.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.tokens import CachingEncoder, WordCache, find_word_boundaries

# An alignment link is packed into one integer: A's token id, then this many bits for B's token id.
ID_BITS = 24

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# SentencePiece prepends a space to its input. This prefix stops that space merging with the word.
_SENTINEL = b"\n"


class AlignedBatch(NamedTuple):
    """A batch of texts, dictionary-encoded as indices into a table of distinct `words`.

    `words` has the columns `n_a`, `n_b`, `n_groups`, `groups` (serialized as a string) and `links`.
    """

    texts: RaggedArray
    words: pa.RecordBatch


def find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that split two token sequences into groups at their shared end offsets.

    Builds a hash table from B's end offsets to token indices and probes it with A's. Matches are
    returned in A's order, so they are already sorted.
    """
    b_index = pc.index_in(a_ends, pa.array(b_ends))
    common_indices = np.flatnonzero(b_index.is_valid()), b_index.drop_null().to_numpy()
    return tuple(np.append(0, indices + 1) for indices in common_indices)


def overlaps(
    a_ends: RaggedArray, b_ends: RaggedArray
) -> tuple[RaggedArray, RaggedArray]:
    """Return each group's alignment links as the indices of overlapping A and B tokens.

    Within a group, only the final tokens share an end offset. Each distinct end offset therefore
    yields one link, between the two tokens that contain the preceding byte.
    """
    inner_b_ends = np.delete(b_ends.values, b_ends.offsets[1:] - 1)
    link_ends = np.sort(np.append(a_ends.values, inner_b_ends), kind="stable")
    offsets = arrays.lengths_to_offsets(a_ends.lengths + b_ends.lengths - 1)
    token_indices = (
        np.searchsorted(ends.values, link_ends) for ends in (a_ends, b_ends)
    )
    return tuple(RaggedArray(indices, offsets) for indices in token_indices)


class Vocabularies:
    """Both tokenizer models and the bytes of B's pieces, in a serializable form for executors."""

    def __init__(self, a_json: str, b_model: bytes) -> None:
        if CachingEncoder(a_json).token_bytes is None:
            raise ValueError(
                "tokenizer A must be byte-level, without a normalizer or prefix"
            )
        model = SentencePieceProcessor(model_proto=b_model)
        self.a_json, self.b_model = a_json, b_model
        pieces = [
            _piece_bytes(model, piece_id) for piece_id in range(model.get_piece_size())
        ]
        self.b_bytes = pa.array(pieces, pa.binary())
        # Marks byte pairs that can be adjacent within a piece or a multi-byte UTF-8 character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[0x80:, 0x80:0xC0] = True
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            self.joined[left, right] = True
        self.guard_ids = model.encode(_SENTINEL)
        sentinel_round_trips = (
            b"".join(pieces[piece_id] for piece_id in self.guard_ids)
            == b" " + _SENTINEL
        )
        sentinel_never_merges = not (
            self.joined[_SENTINEL[0]].any() or self.joined[:, _SENTINEL[0]].any()
        )
        self.can_cut = sentinel_round_trips and sentinel_never_merges


class Aligner:
    """Aligns successive batches within a task, caching the alignment of each word."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self._known = vocabularies
        self._a = CachingEncoder(vocabularies.a_json, special_as_text=True)
        self._b = SentencePieceProcessor(model_proto=vocabularies.b_model)
        self._b_sizes = texts.byte_lengths(vocabularies.b_bytes)
        self._memo = WordCache()

    def align(self, column: pa.Array) -> AlignedBatch:
        """Align each text with a space prepended. Empty texts and texts B alters yield no words."""
        text = texts.to_utf8_bytes(column)
        non_empty = text.lengths > 0
        prefixed = np.insert(text.values, text.offsets[:-1][non_empty], ord(" "))
        text = RaggedArray(
            prefixed, arrays.lengths_to_offsets(text.lengths + non_empty)
        )
        boundaries = self._edges(text)
        encoded = RaggedArray(text.values, boundaries).to_binary().dictionary_encode()
        words = self._memo.look_up(encoded.dictionary, self._align_words)
        word_ids = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, text.offsets)
        )

        is_lossy_word = pc.equal(words["n_groups"], 0).to_numpy(zero_copy_only=False)
        round_trips = word_ids.count_per_row(is_lossy_word[word_ids.values]) == 0
        return AlignedBatch(
            word_ids.where(np.repeat(round_trips, word_ids.lengths)), words
        )

    def _edges(self, text: RaggedArray) -> np.ndarray:
        is_boundary = np.zeros(len(text.values) + 1, bool)
        if self._known.can_cut:
            candidates = find_word_boundaries(text)[1:-1]
            is_boundary[candidates] = ~self._known.joined[
                text.values[candidates - 1], text.values[candidates]
            ]
        is_boundary[text.offsets] = True
        return np.flatnonzero(is_boundary)

    def _align_words(self, words: pa.Array) -> dict[str, pa.Array]:
        """Align words in bulk. A is lossless; words that B does not round-trip get no tokens."""
        a_ids, b_ids = self._a.encode_words(words), self._encode_b(words)
        decoded = _join_strings(
            self._known.b_bytes.take(b_ids.values), b_ids.offsets, b""
        )
        round_trips = pc.equal(decoded, words).to_numpy(zero_copy_only=False)
        a_ids, b_ids = (
            ids.where(np.repeat(round_trips, ids.lengths)) for ids in (a_ids, b_ids)
        )

        a_ends = np.cumsum(self._a.token_bytes[a_ids.values], dtype=np.int64)
        b_ends = np.cumsum(self._b_sizes[b_ids.values], dtype=np.int64)
        a_splits, b_splits = find_common_boundaries(a_ends, b_ends)
        a_indices, b_indices = overlaps(
            RaggedArray(a_ends, a_splits), RaggedArray(b_ends, b_splits)
        )
        links = (
            a_ids.values[a_indices.values].astype(np.int64) << ID_BITS
            | b_ids.values[b_indices.values]
        )
        id_strings = [
            _join_strings(pa.array(ids.values).cast(pa.string()), splits, ",")
            for ids, splits in ((a_ids, a_splits), (b_ids, b_splits))
        ]
        group_offsets = np.searchsorted(a_splits, a_ids.offsets)
        return {
            "n_a": pa.array(a_ids.lengths, pa.int32()),
            "n_b": pa.array(b_ids.lengths, pa.int32()),
            "n_groups": pa.array(np.diff(group_offsets), pa.int32()),
            "groups": _join_strings(
                pc.binary_join_element_wise(*id_strings, "|"), group_offsets, ";"
            ),
            "links": RaggedArray(links, a_indices.offsets[group_offsets]).to_lists(),
        }

    def _encode_b(self, words: pa.Array) -> RaggedArray:
        """Encode with B, which adds the leading space. Words without one get a sentinel prefix."""
        has_leading_space = pc.and_(
            pc.starts_with(words, " "), pc.greater(pc.binary_length(words), 1)
        )
        with_sentinel = pc.binary_join_element_wise(_SENTINEL, words, b"")
        inputs = pc.if_else(
            has_leading_space, pc.binary_replace_slice(words, 0, 1, b""), with_sentinel
        )
        encoded = self._b.encode(
            inputs.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        ids = arrays.from_lists(pa.array(encoded, pa.list_(pa.int32())))
        prefix_lengths = np.where(has_leading_space, 0, len(self._known.guard_ids))
        return arrays.gather_slices(
            ids.values, ids.offsets[:-1] + prefix_lengths, ids.lengths - prefix_lengths
        )


def _join_strings(
    parts: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(RaggedArray(parts, offsets).to_lists(), separator)


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace(_SPACE_MARKER, " ").encode()
