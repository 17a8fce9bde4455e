"""Align a corpus's tokens across two tokenizers, to transfer labels or logits between them.

Tokenizer A is a byte-level `tokenizers` model and B is a SentencePiece model. Both receive each
text with one leading space. Token boundaries shared by both split a text into *groups*, and two
tokens with overlapping byte ranges form a *link*.

The first pass computes the document frequency of each linked id pair. Counts are pre-aggregated
map-side, so a task shuffles a pair once however frequent it is. The second pass scores each
document's links using those counts. Token ids are several times larger than their text, so they are
never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.chunks import ChunkedDocuments
from keelwatch.llm.frames import documents, stage
from keelwatch.llm.token_pairs import ID_BITS, AlignedBatch, Aligner, Vocabularies
from keelwatch.llm.tokens import read_tokenizer, resolve_tokenizer_path
from keelwatch.operators.lookup import join_dimension

_RESULT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups string"
)
_PAIRS_PER_TASK = 1 << 20
_CHUNK_BYTES = 16 << 20


class _PairCounts(NamedTuple):
    """Sorted id pairs, each with its document count and whether that is the maximum for its A id."""

    pairs: np.ndarray
    n_docs: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _PairCounts:
        table = table.sort_by("pair")
        return cls(*(table[name].to_numpy() for name in ("pair", "n_docs", "is_best")))


def count_token_links(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Build an id mapping table of linked `a_id` and `b_id` pairs with document counts (`n_docs`).

    `is_best` marks the most frequent pairs for each `a_id`, including ties. See `align_tokenizers`.
    """
    return _count_pairs(
        _validate_utf8_text(docs), _load_vocabularies(a_path, b_path)
    ).select(
        F.shiftright("pair", ID_BITS).cast("int").alias("a_id"),
        F.col("pair").bitwiseAND(2**ID_BITS - 1).cast("int").alias("b_id"),
        "n_docs",
        "is_best",
    )


def align_tokenizers(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    *,
    broadcast_pairs: int = 1 << 20,
) -> DataFrame:
    """Align each text's tokens and score its links by the corpus-wide `count_token_links` counts.

    The tokenizers default to `byte_bpe_50k.json` and `piece_bpe_32k.model` in `TOKENIZER_DIR`. No
    special tokens are added, and special-token strings are treated as plain text.

    Returns one row per document with `doc_id`, the token counts `n_a` and `n_b`, `n_groups`,
    `n_links`, `n_best` (links whose pair is the most frequent for its A id, including ties),
    `count_sum` (the sum of its links' document counts) and `groups` (the ids serialized as
    `a1,a2|b1;a3|b2,b3`; see `parse_groups`).

    Text that is null, empty or invalid UTF-8, or that does not round-trip through B byte for byte,
    yields zero counts and empty `groups`. Every row counts as a document and gets a result, even if
    it is a duplicate or has a null id. Other columns are ignored, and an empty input returns no
    rows. Up to `broadcast_pairs` counts are broadcast, at 17 bytes each. Above that threshold, the
    corpus is shuffled into chunks and each chunk receives only the counts for its own pairs. Both
    strategies produce the same result.
    """
    validated_docs = _validate_utf8_text(docs)
    vocabularies = _load_vocabularies(a_path, b_path)
    counts = stage(_count_pairs(validated_docs, vocabularies), "link-counts")
    if counts.count() > broadcast_pairs:
        return _score_by_chunk(validated_docs, counts, vocabularies)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        tuple(_PairCounts.of(counts.toArrow()))
    )
    return validated_docs.mapInArrow(
        lambda batches: _score_batches(
            batches, vocabularies, _PairCounts(*broadcast_counts.value)
        ),
        _RESULT_SCHEMA,
    )


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse a document's `groups` string into an array of structs with id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        id_arrays = (
            F.split(F.substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return F.struct(
            *[ids.cast("array<int>").alias(name) for name, ids in zip("ab", id_arrays)]
        )

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _load_vocabularies(a_path: str | None, b_path: str | None) -> Vocabularies:
    b_model = resolve_tokenizer_path(b_path, "piece_bpe_32k.model").read_bytes()
    return Vocabularies(read_tokenizer(a_path), b_model)


def _validate_utf8_text(docs: DataFrame) -> DataFrame:
    return documents(docs).withColumn("text", F.try_validate_utf8("text"))


def _count_pairs(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    # Each window partition holds one A id, so its size is bounded by B's vocabulary size.
    max_n_docs = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return (
        docs.select("text")
        .mapInArrow(
            lambda batches: _count_pairs_in_partition(batches, vocabularies),
            "pair long, n_docs long",
        )
        .groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumn("is_best", F.col("n_docs") == max_n_docs)
    )


def _score_by_chunk(
    docs: DataFrame, counts: DataFrame, vocabularies: Vocabularies
) -> DataFrame:
    def get_chunk_pairs(chunk_id: int, chunk_docs: pa.Table) -> pa.Table:
        pairs = pa.Table.from_batches(
            _count_pairs_in_partition(chunk_docs.to_batches(), vocabularies)
        )["pair"].unique()
        return pa.table({"chunk": np.full(len(pairs), chunk_id), "pair": pairs})

    def score_chunk(
        chunk_id: int, chunk_docs: pa.Table, chunk_counts: pa.Table
    ) -> pa.Table:
        return pa.Table.from_batches(
            _score_batches(
                chunk_docs.to_batches(), vocabularies, _PairCounts.of(chunk_counts)
            )
        )

    chunks = ChunkedDocuments(docs, _CHUNK_BYTES)
    counts_by_chunk = join_dimension(
        chunks.apply(get_chunk_pairs, "chunk long, pair long"), counts, "pair"
    )
    return chunks.apply(score_chunk, _RESULT_SCHEMA, counts_by_chunk)


def _count_pairs_in_partition(
    batches: Iterable[pa.RecordBatch], vocabularies: Vocabularies
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per pair, flushing above `_PAIRS_PER_TASK` to bound memory."""
    aligner = Aligner(vocabularies)
    pairs = n_docs = np.zeros(0, np.int64)
    for batch in texts.split_batches(batches):
        batch_pairs, batch_n_docs = _count_documents_per_pair(
            aligner.align(batch["text"])
        )
        pairs = np.append(pairs, batch_pairs)
        n_docs = np.append(n_docs, batch_n_docs)
        order = np.argsort(pairs, kind="stable")
        run_offsets = arrays.run_offsets(arrays.run_start_mask(pairs[order]))
        pairs = pairs[order[run_offsets[:-1]]]
        n_docs = RaggedArray(n_docs[order], run_offsets).sums()
        if len(pairs) > _PAIRS_PER_TASK:
            yield pa.record_batch({"pair": pairs, "n_docs": n_docs})
            pairs = n_docs = pairs[:0]
    yield pa.record_batch({"pair": pairs, "n_docs": n_docs})


def _count_documents_per_pair(aligned: AlignedBatch) -> tuple[np.ndarray, np.ndarray]:
    links = arrays.from_lists(aligned.words["links"])
    pairs, pair_indices = np.unique(links.values, return_inverse=True)
    row_indices, word_indices = _distinct_pairs(
        aligned.texts.row_numbers(), aligned.texts.values
    )
    n_links = links.lengths[word_indices]
    linked_pair_indices = pair_indices[
        arrays.concat_ranges(links.offsets[word_indices], n_links)
    ]
    n_docs = np.bincount(
        _distinct_pairs(np.repeat(row_indices, n_links), linked_pair_indices)[1],
        minlength=len(pairs),
    )
    return pairs[n_docs > 0], n_docs[n_docs > 0]


def _distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(row_indices << 32 | values)
    packed = packed[arrays.run_start_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def _score_batches(
    batches: Iterable[pa.RecordBatch], vocabularies: Vocabularies, counts: _PairCounts
) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(vocabularies)
    for batch in texts.split_batches(batches):
        (word_indices, offsets), words = aligner.align(batch["text"])
        links = arrays.from_lists(words["links"])
        word_metrics = {
            **{name: words[name].to_numpy() for name in ("n_a", "n_b", "n_groups")},
            "n_links": links.lengths,
            **_compute_link_scores(links, counts),
        }
        totals = {
            name: RaggedArray(values[word_indices], offsets).sums()
            for name, values in word_metrics.items()
        }
        groups = pc.binary_join(
            RaggedArray(words["groups"].take(word_indices), offsets).to_lists(), ";"
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], **totals, "groups": groups})


def _compute_link_scores(
    links: RaggedArray, counts: _PairCounts
) -> dict[str, np.ndarray]:
    """Compute `n_best` and `count_sum` for each word.

    The scores are meaningless for words that occur only in texts that do not round-trip through B.
    """
    pairs, pair_indices = np.unique(links.values, return_inverse=True)
    positions = RaggedArray(
        np.searchsorted(counts.pairs, pairs)[pair_indices], links.offsets
    )
    positions, offsets = positions.where(positions.values < len(counts.pairs))
    return {
        "n_best": RaggedArray(counts.is_best[positions], offsets).sums(),
        "count_sum": RaggedArray(counts.n_docs[positions], offsets).sums(),
    }
