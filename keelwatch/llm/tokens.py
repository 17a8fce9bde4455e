"""Encode batches of text as token ids with a `tokenizers` vocabulary."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray

ID_TYPE = "<u4"

_REMEMBERED_WORDS = 1 << 18
_BYTES_PER_CALL = 1 << 12


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` under the `TOKENIZER_DIR` directory."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / default_name


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON text. The default is `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`."""
    return resolve_tokenizer_path(path, "byte_bpe_50k.json").read_text(encoding="utf-8")


class WordCache:
    """LRU cache of values computed per word.

    Entries are stored in Arrow arrays. Python objects would use several times the memory, and the
    worker would not release it after the task finishes.
    """

    def __init__(self) -> None:
        self._known: pa.RecordBatch | None = None

    def look_up(
        self, words: pa.Array, compute_fn: Callable[[pa.Array], dict[str, pa.Array]]
    ) -> pa.RecordBatch:
        """Return one row per word, calling `compute_fn` for cache misses. Words must be distinct."""
        if self._known is None:
            self._known = pa.record_batch({"word": words[:0], **compute_fn(words[:0])})
        positions = pc.index_in(self._known["word"], words)
        hits = self._known.filter(positions.is_valid())
        unused = self._known.filter(positions.is_null())
        row_indices = np.full(len(words), -1)
        row_indices[positions.drop_null().to_numpy()] = np.arange(len(hits))
        new_words = words.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(hits) + np.arange(len(new_words))
        new_entries = pa.record_batch({"word": new_words, **compute_fn(new_words)})
        entries = pa.concat_batches([hits, new_entries, unused])
        self._known = entries[:_REMEMBERED_WORDS]
        return entries.take(row_indices)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and adds no special tokens.

    A byte-level tokenizer never merges a word with the whitespace, comma or period that follows
    it, so texts can be split at those boundaries and each piece looked up in the cache. Other
    tokenizers encode whole texts. With `special_as_text`, special token strings are encoded as
    ordinary text.
    """

    def __init__(self, tokenizer_json: str, *, special_as_text: bool = False) -> None:
        # Spark runs one task per core, so tokenizer threads would only contend for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self.token_bytes = _byte_level_lengths(self._tokenizer)
        self._memo = WordCache()

    def encode(self, text: RaggedArray) -> RaggedArray:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        if self.token_bytes is None:
            strings = text.to_binary().view(pa.string()).to_pylist()
            return _unpack_ids(
                pa.array([np.array(self._ids([s]), ID_TYPE).tobytes() for s in strings])
            )
        boundaries = find_word_boundaries(text)
        words = RaggedArray(text.values, boundaries).to_binary().dictionary_encode()
        cached = self._memo.look_up(
            words.dictionary,
            lambda new_words: {"ids": self.encode_words(new_words).to_binary()},
        )
        ids = _unpack_ids(cached["ids"].take(words.indices))
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        strings = _to_strings(words)
        sizes = texts.byte_lengths(words)
        id_batches = (
            self._ids(strings[a:b])
            for a, b in arrays.split_by_size(sizes, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), ID_TYPE)
        token_starts = arrays.lengths_to_offsets(self.token_bytes[ids])
        return RaggedArray(
            ids, np.searchsorted(token_starts, arrays.lengths_to_offsets(sizes))
        )

    def _ids(self, parts: list[str]) -> list[int]:
        encode = self._tokenizer.encode_batch_fast
        return encode([parts], is_pretokenized=True, add_special_tokens=False)[0].ids


def _byte_level_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None if splitting at `find_word_boundaries` is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder().values()
    added_text = texts.to_utf8_bytes(
        pa.array([token.content for token in added], pa.string())
    )
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and all(
            t.content.isascii() and not (t.lstrip or t.rstrip or t.single_word)
            for t in added
        )
        and np.array_equal(find_word_boundaries(added_text), added_text.offsets)
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def find_word_boundaries(text: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word endings."""
    data = text.values
    byte_class = texts.classify_bytes(text, texts.WORD_AND_PUNCTUATION_TABLE)
    splits = np.flatnonzero(byte_class[1:] < byte_class[:-1]) + 1
    following, last, second_last, third_last = (
        data.take(splits - n, mode="clip") for n in range(4)
    )
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    after_non_space = (second_last != 0xC2) & (
        (third_last < 0xE1) | (third_last > 0xE3)
    )
    before_punctuation = (last < 0x80) & (
        (following == ord(".")) | (following == ord(","))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        splits[after_non_space & (byte_class[splits] == 0) | before_punctuation]
    ] = True
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


def _to_strings(words: pa.Array) -> list[str]:
    return words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _unpack_ids(packed: pa.Array) -> RaggedArray:
    raw = texts.to_utf8_bytes(packed)
    return RaggedArray(raw.values.view(ID_TYPE), raw.offsets // 4)
