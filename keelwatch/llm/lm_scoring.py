"""Score documents by the cross-entropy difference of Moore and Lewis, "Intelligent selection of
language model training data" (2010).

Neither language model is collected on a single node. `tally` aggregates the counts, and each chunk
receives the totals for its own n-grams only, so no pruning is needed however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.chunks import CHUNK_BYTES, ChunkedDocuments
from keelwatch.llm.frames import stage
from keelwatch.llm.tally import ChunkCounts, Tally, GlobalCounts, encode_address

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_unknown long, "
    "target_entropy double, background_entropy double, score double"
)
# Sentinel hashes for the special tokens, and for the key that counts the vocabulary size.
_START, _END, _UNKNOWN, _VOCABULARY = arrays.mix64(np.arange(4))


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    *,
    min_count: int = 2,
    prior: float = 2000.0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score how much better a target language model predicts each text than a background model.

    `target_ids` holds the `doc_id` of each target document; the background is the whole corpus.
    Tokens are words and runs of punctuation, followed by an end marker. The models share a
    vocabulary of the tokens that occur at least `min_count` times in the target, and map all others
    to one unknown token. Both are n-gram models of the given `order`, and interpolate each order
    with the next lower one using a Dirichlet prior of weight `prior`, down to a uniform
    distribution. Background counts are scaled to the size of the target so that both models are
    smoothed equally. Scoring is leave-one-out: a document's own counts are excluded.

    Returns one row per input row with `doc_id`, `n_tokens` (excluding the marker), `n_unknown`,
    `target_entropy` and `background_entropy` in bits per token, and `score` (target minus
    background). A lower score means more similar to the target.

    A null text, or one without tokens, contributes to neither model and has null entropies and
    score. Duplicate rows are each counted and scored. A row with a null id is never in the target.
    With an empty target the models are equal and all scores are 0. Other columns are ignored, and
    empty input produces no rows. `chunk_bytes` controls memory use per task and does not affect the
    result.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError("order, min_count and prior must be positive")
    chunks = ChunkedDocuments(docs, chunk_bytes)
    tally = Tally(chunks.count)
    ids = target_ids.select(F.col("doc_id").cast("long"))
    chunk_assignments = chunks.rows.select("chunk", "doc_id")
    targets = stage(chunk_assignments.join(ids, "doc_id", "left_semi"), "targets")

    def build_ngrams(chunk, rows, target, word_replies):
        tokens = _ChunkTokens(rows, target)
        totals = tally.totals(chunk, tokens.counts, word_replies)
        return _ChunkNGrams(tokens, *_build_vocabulary(chunk, totals, min_count), order)

    def score_chunk(chunk, rows, target, word_replies, ngram_replies):
        ngrams = build_ngrams(chunk, rows, target, word_replies)
        return ngrams.scores(
            rows["doc_id"], tally.totals(chunk, ngrams.counts, ngram_replies), prior
        )

    word_totals = tally.replies(
        chunks, lambda _, rows, target: _ChunkTokens(rows, target).counts, targets
    )
    word_totals = stage(word_totals, "vocabulary")
    ngram_totals = tally.replies(
        chunks, lambda *chunk: build_ngrams(*chunk).counts, targets, word_totals
    )
    return chunks.apply(score_chunk, _SCORE_SCHEMA, targets, word_totals, ngram_totals)


class _ChunkTokens:
    """A chunk's dictionary-encoded tokens and their counts in the target documents."""

    def __init__(self, docs: pa.Table, target: pa.Table) -> None:
        self.codes, distinct = texts.split(
            texts.to_utf8_bytes(docs["text"]), texts.WORD_AND_PUNCTUATION_TABLE
        ).codes()
        self.in_target = pc.is_in(
            docs["doc_id"], target["doc_id"].combine_chunks()
        ).to_numpy()
        target_codes = self.codes.values[np.repeat(self.in_target, self.codes.lengths)]
        counts = np.bincount(target_codes, minlength=len(distinct))
        self.counts = ChunkCounts(
            texts.hash_words(distinct), [counts], np.zeros_like(counts)
        )


def _build_vocabulary(
    chunk: int, totals: GlobalCounts, min_count: int
) -> tuple[np.ndarray, int]:
    """Return a mask of the chunk's in-vocabulary tokens, and how many first occur in this chunk."""
    in_vocab = totals.counts[0] >= min_count
    return in_vocab, np.count_nonzero(
        in_vocab & (totals.origins == encode_address(chunk, np.zeros(1)))
    )


class _ChunkNGrams:
    """The n-grams of lengths 0 to `order` that end at each token of a chunk."""

    def __init__(
        self, tokens: _ChunkTokens, in_vocab: np.ndarray, n_first_seen: int, order: int
    ) -> None:
        codes = tokens.codes
        self._n_tokens = codes.lengths
        self._n_unknown = codes.count_per_row(~in_vocab[codes.values])
        has_tokens = codes.lengths > 0
        offsets = arrays.lengths_to_offsets(codes.lengths + 2 * has_tokens)
        self._starts = offsets[:-1][has_tokens]
        marked_tokens = np.full(offsets[-1], _END)
        marked_tokens[self._starts] = _START
        token_hashes = np.where(in_vocab, tokens.counts.keys, _UNKNOWN)[codes.values]
        marked_tokens[arrays.concat_ranges(offsets[:-1] + 1, codes.lengths)] = (
            token_hashes
        )
        self._marked = RaggedArray(marked_tokens, offsets)
        self._in_target = np.repeat(tokens.in_target, self._marked.lengths)

        # The empty n-gram counts every token and marker, which gives each model's training size.
        keys, self._grams = [np.array([_VOCABULARY])], []
        hashes = np.zeros_like(marked_tokens)
        for length in range(order + 1):
            distinct, inverse = np.unique(hashes, return_inverse=True)
            self._grams.append((inverse + sum(map(len, keys))).astype(np.int32))
            keys.append(distinct)
            context_hashes = np.roll(hashes, 1)
            context_hashes[self._starts] = length
            hashes = arrays.mix64(context_hashes + marked_tokens)

        keys = np.concatenate(keys)
        target_counts = sum(
            np.bincount(g[self._in_target], minlength=len(keys)) for g in self._grams
        )
        background_counts = sum(
            np.bincount(g, minlength=len(keys)) for g in self._grams
        )
        background_counts[0] = n_first_seen
        self.counts = ChunkCounts(
            keys, [target_counts, background_counts], np.zeros(len(keys), np.int8)
        )

    def scores(
        self, doc_ids: pa.ChunkedArray, totals: GlobalCounts, prior: float
    ) -> pa.Table:
        target_counts, background_counts = totals.counts
        in_doc_counts = [self._times_in_own_text(ngrams) for ngrams in self._grams]
        uniform_prob = 1 / (background_counts[0] + 2)
        scale = self._size(target_counts) / max(self._size(background_counts), 1)
        entropies = [
            self._entropies(
                target_counts,
                [counts * self._in_target for counts in in_doc_counts],
                1,
                prior,
                uniform_prob,
            ),
            self._entropies(
                background_counts, in_doc_counts, scale, prior, uniform_prob
            ),
        ]
        is_empty = self._n_tokens == 0
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_tokens": self._n_tokens,
                "n_unknown": self._n_unknown,
                "target_entropy": pa.array(entropies[0], mask=is_empty),
                "background_entropy": pa.array(entropies[1], mask=is_empty),
                "score": pa.array(entropies[0] - entropies[1], mask=is_empty),
            }
        )

    def _size(self, counts: np.ndarray) -> int:
        """Return the number of tokens a model was trained to predict, excluding start markers."""
        n_total, n_start_markers = (
            counts[ngrams[:1]].sum() for ngrams in self._grams[:2]
        )
        return n_total - n_start_markers

    def _times_in_own_text(self, ngrams: np.ndarray) -> np.ndarray:
        order = arrays.stable_argsort(ngrams)
        is_run_start = arrays.run_start_mask(ngrams[order]) | arrays.run_start_mask(
            self._marked.row_numbers()[order]
        )
        run_lengths = np.diff(arrays.run_offsets(is_run_start))
        in_doc_counts = np.empty(len(ngrams), np.int32)
        in_doc_counts[order] = np.repeat(run_lengths, run_lengths)
        return in_doc_counts

    def _entropies(
        self,
        counts: np.ndarray,
        in_doc_counts: list[np.ndarray],
        scale: float,
        prior: float,
        uniform_prob: float,
    ) -> np.ndarray:
        """Return each text's cross-entropy in bits per token under `counts` minus `in_doc_counts`."""
        probabilities = np.full(len(self._marked.values), uniform_prob)
        context_counts = scale * (
            self._size(counts) - np.maximum(in_doc_counts[0] - 1, 0)
        )
        for ngrams, held_out_counts in zip(self._grams[1:], in_doc_counts[1:]):
            ngram_counts = scale * (counts[ngrams] - held_out_counts)
            probabilities = (ngram_counts + prior * probabilities) / (
                context_counts + prior
            )
            context_counts = np.roll(ngram_counts, 1)
        probabilities[self._starts] = 1
        return RaggedArray(-np.log2(probabilities), self._marked.offsets).sums() / (
            self._n_tokens + 1
        )
