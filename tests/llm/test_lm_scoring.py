"""Test cross-entropy difference scoring against brute-force leave-one-out n-gram models."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.llm import arrays
from keelwatch.llm.chunks import ChunkedDocuments
from keelwatch.llm.lm_scoring import cross_entropy_difference
from keelwatch.llm.tally import ChunkCounts, Tally, encode_address
from tests.llm.corpus import (
    to_multiset,
    make_corpus_df,
    make_ids_df,
    make_edge_case_corpus,
    generate_prose,
)

TOKEN_PATTERN = (
    r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x00-\x08\x0E-\x1F!-/:-@\[-`{-\x7F]+"
)


def ngrams_per_token(tokens, order):
    """Return the n-grams ending at each predicted token, ordered from shortest to longest."""
    padded = ["<start>"] * order + [*tokens, "<end>"]
    ends = range(order + 1, len(padded) + 1) if tokens else []
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


def counted(ngrams_per_doc):
    all_ngrams = [
        ngram
        for doc_ngrams in ngrams_per_doc
        for token_ngrams in doc_ngrams
        for ngram in token_ngrams
    ]
    return Counter(all_ngrams) + Counter((*ngram[:-1], None) for ngram in all_ngrams)


def brute_force(rows, target_ids, order, prior):
    tokens_per_doc = [re.findall(TOKEN_PATTERN, text or "") for _, text in rows]
    target_mask = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    token_counts = Counter(
        token
        for tokens, is_target in zip(tokens_per_doc, target_mask)
        if is_target
        for token in tokens
    )
    vocabulary = {token for token, count in token_counts.items() if count >= 2}
    ngrams_per_doc = [
        ngrams_per_token([t if t in vocabulary else "<unknown>" for t in tokens], order)
        for tokens in tokens_per_doc
    ]
    target_counts = counted(
        doc_ngrams
        for doc_ngrams, is_target in zip(ngrams_per_doc, target_mask)
        if is_target
    )
    background_counts = counted(ngrams_per_doc)

    def compute_cross_entropy(doc_ngrams, model_counts, held_out_counts, scale):
        loss = 0
        for token_ngrams in doc_ngrams:
            probability = 1 / (len(vocabulary) + 2)
            for ngram in token_ngrams:
                context = (*ngram[:-1], None)
                ngram_count, context_count = (
                    scale * (model_counts[key] - held_out_counts[key])
                    for key in (ngram, context)
                )
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
            loss -= math.log2(probability)
        return loss / len(doc_ngrams) if doc_ngrams else None

    for (doc_id, _), tokens, doc_ngrams, is_target in zip(
        rows, tokens_per_doc, ngrams_per_doc, target_mask
    ):
        yield (
            doc_id,
            len(tokens),
            sum(token not in vocabulary for token in tokens),
            compute_cross_entropy(
                doc_ngrams, target_counts, counted([doc_ngrams] * is_target), 1
            ),
            compute_cross_entropy(
                doc_ngrams,
                background_counts,
                counted([doc_ngrams]),
                target_counts[None,] / background_counts[None,],
            ),
        )


@pytest.mark.parametrize(("order", "sizes"), [(2, {}), (3, {"chunk_bytes": 40_000})])
def test_entropies_match_brute_force(spark, order, sizes):
    rows = make_edge_case_corpus(8)
    target_ids = [
        None,
        10**9,
        *[doc_id for doc_id, text in rows[:60] if len(text or "") < 9000] * 2,
    ]
    scores_df = cross_entropy_difference(
        make_corpus_df(spark, rows),
        make_ids_df(spark, target_ids),
        order,
        prior=30.0,
        **sizes,
    )
    actual = sorted(map(tuple, scores_df.collect()), key=repr)
    expected = sorted(brute_force(rows, target_ids, order, 30.0), key=repr)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, target_entropy, background_entropy, score), expected_row in zip(
        actual, expected
    ):
        assert (target_entropy, background_entropy) == pytest.approx(expected_row[3:])
        assert score == (
            None if background_entropy is None else target_entropy - background_entropy
        )


def test_held_out_in_domain_documents_score_lowest(spark):
    rng = random.Random(9)
    domain_words = "ship port crew engine deck cargo tide sail hull mast".split()
    texts = [
        generate_prose(rng, 80) if n % 3 else " ".join(rng.choices(domain_words, k=80))
        for n in range(120)
    ]
    docs_df = make_corpus_df(spark, list(enumerate(texts)))
    target_ids_df = make_ids_df(spark, range(0, 60, 3))
    ranked_rows = (
        cross_entropy_difference(docs_df, target_ids_df)
        .where("doc_id >= 60")
        .orderBy("score")
        .collect()
    )
    assert [row.doc_id % 3 == 0 for row in ranked_rows] == [True] * 20 + [False] * 40


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b a b"), (2, "b")]])
def test_empty_target_set_gives_zero_or_null_scores(spark, rows):
    scores_df = cross_entropy_difference(
        make_corpus_df(spark, rows), make_ids_df(spark, [])
    )
    assert to_multiset(scores_df, "score") == Counter(
        (0.0 if text else None,) for _, text in rows
    )


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_tally_returns_global_totals_to_each_chunk_for_any_fan_out(spark, fan_out):
    rows = [(i * i % 97, str(i)) for i in range(600)]
    chunks = ChunkedDocuments(make_corpus_df(spark, rows), 1000)
    tally = Tally(chunks.count, fan_out=fan_out)

    def count_doc_ids(_, docs):
        ids, first_indices, counts = np.unique(
            docs["doc_id"], return_index=True, return_counts=True
        )
        return ChunkCounts(arrays.mix64(ids), [counts, counts * ids], first_indices)

    def build_totals_table(chunk, docs, replies):
        local_counts = count_doc_ids(chunk, docs)
        (counts, sums), origins = tally.totals(chunk, local_counts, replies)
        columns = [
            sums // counts,
            counts,
            origins,
            encode_address(chunk, local_counts.places),
        ]
        return pa.table(columns, ["doc_id", "times", "origin", "here"])

    schema = "doc_id long, times long, origin long, here long"
    actual = chunks.apply(
        build_totals_table, schema, tally.replies(chunks, count_doc_ids)
    ).collect()
    assert {(row.doc_id, row.times) for row in actual} == set(
        Counter(doc_id for doc_id, _ in rows).items()
    )
    for row in actual:
        assert row.origin == min(
            other.here for other in actual if other.doc_id == row.doc_id
        )
