"""Test corpus chunking under skew, where one row's duplicates far exceed the chunk size."""

from __future__ import annotations

import random

import pytest

from keelwatch.llm.chunks import ChunkedDocuments
from keelwatch.llm.lm_scoring import cross_entropy_difference
from keelwatch.llm.substrings import remove_repeated_words
from tests.llm.corpus import to_multiset, make_corpus_df, make_ids_df, generate_prose

NUM_REPEATS = 300


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(doc_id, generate_prose(rng, 30)) for doc_id in range(600)]
    return make_corpus_df(spark, [*rows, *[rows[7]] * NUM_REPEATS, (600, rows[7][1])])


def test_duplicate_rows_are_distributed_across_chunks_without_loss(docs):
    chunks = ChunkedDocuments(docs, chunk_bytes=20_000)
    chunk_sizes = to_multiset(chunks.rows, "chunk")
    assert len(chunk_sizes) == chunks.count > 8
    assert max(chunk_sizes.values()) < NUM_REPEATS / 2
    assert to_multiset(chunks.rows, "doc_id", "text") == to_multiset(
        docs, "doc_id", "text"
    )


def test_duplicate_rows_across_chunks_are_not_deduplicated_against_each_other(docs):
    actual = to_multiset(
        remove_repeated_words(docs, chunk_bytes=20_000), "doc_id", "n_removed"
    )
    assert actual == {
        **{(doc_id, 0): 1 for doc_id in range(600)},
        (7, 0): NUM_REPEATS + 1,
        (600, 30): 1,
    }


def test_duplicate_rows_across_chunks_match_single_chunk_scores(spark, docs):
    def compute_scores(**options):
        scored = cross_entropy_difference(
            docs, make_ids_df(spark, range(50)), **options
        )
        return [
            score for _, score in sorted(scored.select("doc_id", "score").collect())
        ]

    assert compute_scores(chunk_bytes=20_000) == pytest.approx(compute_scores())
