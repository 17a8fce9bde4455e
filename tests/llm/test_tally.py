"""Test multi-level aggregation of counts when every chunk contains the same keys."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.llm import arrays, jaccard, lm_scoring
from keelwatch.llm.chunks import ChunkedDocuments
from keelwatch.llm.tally import ChunkCounts, Tally
from tests.llm.corpus import (
    to_multiset,
    make_corpus_df,
    make_ids_df,
    make_edge_case_corpus,
)

FAN_OUT = 3


@pytest.mark.parametrize("short_keys", [False, True])
def test_each_merge_receives_hot_key_at_most_fan_out_times(spark, short_keys):
    rows = [(i if i % 3 else 0, str(i)) for i in range(600)]
    chunks = ChunkedDocuments(make_corpus_df(spark, rows), 1000)
    assert chunks.count > FAN_OUT**2

    class FanOutCheckingTally(Tally):
        def _merge(self, messages):
            merged = super()._merge(messages)
            if np.bincount(merged.groups).max() > FAN_OUT:
                raise AssertionError("a key was not summed on the way")
            return merged

    tally = FanOutCheckingTally(chunks.count, short_keys=short_keys, fan_out=FAN_OUT)

    def count_doc_ids(_, docs):
        doc_ids, first_indices, counts = np.unique(
            docs["doc_id"], return_index=True, return_counts=True
        )
        return ChunkCounts(arrays.mix64(doc_ids), [counts], first_indices)

    def get_totals(chunk, docs, replies):
        (totals,), _ = tally.totals(chunk, count_doc_ids(chunk, docs), replies)
        return pa.table({"doc_id": np.unique(docs["doc_id"]), "times": totals})

    totals_df = chunks.apply(
        get_totals, "doc_id long, times long", tally.replies(chunks, count_doc_ids)
    )
    assert set(to_multiset(totals_df)) == set(
        Counter(doc_id for doc_id, _ in rows).items()
    )


def test_multi_level_aggregation_preserves_scores(spark, monkeypatch):
    def compute_scores():
        docs_df = make_corpus_df(spark, make_edge_case_corpus(3))
        trusted_ids_df = make_ids_df(spark, range(20))
        return to_multiset(
            lm_scoring.cross_entropy_difference(
                docs_df, trusted_ids_df, chunk_bytes=40_000
            )
        )

    expected = compute_scores()
    monkeypatch.setattr(lm_scoring, "Tally", partial(Tally, fan_out=FAN_OUT))
    assert compute_scores() == expected


def test_multi_level_aggregation_preserves_clusters(spark, monkeypatch):
    def compute_clusters():
        clusters_df = jaccard.cluster_by_similarity(
            make_corpus_df(spark, make_edge_case_corpus(4)), chunk_bytes=40_000
        )
        return to_multiset(clusters_df, "doc_id", "n_shingles", "component_id")

    expected = compute_clusters()
    monkeypatch.setattr(jaccard, "Tally", partial(Tally, fan_out=FAN_OUT))
    assert compute_clusters() == expected
