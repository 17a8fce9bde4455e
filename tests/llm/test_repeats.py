"""Test word- and byte-level substring deduplication against a brute-force n-gram lookup."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import arrays, passages, suffixes
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.substrings import FMIndex, remove_repeated_words
from keelwatch.llm.suffixes import remove_repeated_bytes
from keelwatch.llm.wavelets import BurrowsWheeler, build_suffix_array
from tests.llm.corpus import (
    to_multiset,
    make_corpus_df,
    make_edge_case_corpus,
    split_on_whitespace,
    ngrams,
)

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=90)


def brute_force(rows, split_fn, join_fn, width):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in ngrams(split_fn(text), width):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    results = Counter()
    for doc_id, text in rows:
        symbols = split_fn(text)
        removed_mask = [False] * len(symbols)
        for start, ngram in enumerate(ngrams(symbols, width)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        kept_text = join_fn(
            symbol
            for symbol, is_removed in zip(symbols, removed_mask)
            if not is_removed
        )
        results[doc_id, len(symbols), sum(removed_mask), spans, kept_text] += 1
    return results


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (13, {}),
        (13, {"shard_words": 128, "chunk_bytes": 20_000}),
        (1, {"chunk_bytes": 90_000}),
    ],
)
def test_repeated_words_match_brute_force(spark, width, sizes):
    rows = make_edge_case_corpus(1)
    result_df = remove_repeated_words(make_corpus_df(spark, rows), width, **sizes)
    assert to_multiset(result_df) == brute_force(
        rows, split_on_whitespace, " ".join, width
    )


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (50, {"shard_bytes": 600, "chunk_bytes": 20_000}),
        (7, {"chunk_bytes": 90_000}),
    ],
)
def test_repeated_bytes_match_brute_force(spark, width, sizes):
    rows = make_edge_case_corpus(2)
    result_df = remove_repeated_bytes(make_corpus_df(spark, rows), width, **sizes)
    assert to_multiset(result_df) == brute_force(
        rows, lambda text: (text or "").encode(), bytes, width
    )


def test_passage_dedup_within_chunk_groups_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(passages, "FOLDED_CHUNKS", 3)
    rows = make_edge_case_corpus(3)
    word_result_df = remove_repeated_words(
        make_corpus_df(spark, rows), 13, shard_words=128, chunk_bytes=20_000
    )
    assert to_multiset(word_result_df) == brute_force(
        rows, split_on_whitespace, " ".join, 13
    )
    byte_result_df = remove_repeated_bytes(
        make_corpus_df(spark, rows), 50, chunk_bytes=20_000
    )
    assert to_multiset(byte_result_df) == brute_force(
        rows, lambda text: (text or "").encode(), bytes, 50
    )


def test_passage_shared_by_all_chunks_is_routed_at_most_once_per_group(spark):
    rows = [(-7, 5000 - chunk, chunk, [3, 40], 5, b"hello") for chunk in range(1000)]
    deduplicated = passages.deduplicate_passages(
        spark.createDataFrame(rows, passages.PASSAGE_SCHEMA), 1000, 10
    )
    deduplicated = deduplicated.collect()
    chunks_with_content = [row.chunk for row in deduplicated if row.content]
    assert 999 in chunks_with_content
    assert len({chunk // 100 for chunk in chunks_with_content}) == len(
        chunks_with_content
    )
    assert len(
        {row.route for row in deduplicated if not row.content} - {-7}
    ) == 1000 - len(chunks_with_content)
    assert sorted(row[1:5] for row in deduplicated) == sorted(row[1:5] for row in rows)


def test_repeats_are_detected_in_original_text_and_never_span_documents(spark):
    rows = [
        (1, "a b c"),
        (2, "d e f"),
        (3, "b c d e"),
        (4, "x a b c y"),
        (5, "b c y z"),
    ]
    result_df = remove_repeated_words(make_corpus_df(spark, rows), 3)
    assert dict(result_df.select("doc_id", "kept_text").collect()) == {
        1: "a b c",
        2: "d e f",
        3: "b c d e",
        4: "x y",
        5: "z",
    }


@pytest.mark.parametrize(
    ("remove", "size"), [(remove_repeated_words, 1), (remove_repeated_bytes, 3)]
)
def test_heavily_repeated_word_is_kept_only_in_first_document(spark, remove, size):
    rows = [(1, "ha " * 10**6), (2, "ha " * (10**6 + 5)), (3, "ha " * 20)]
    result_df = remove(make_corpus_df(spark, rows), chunk_bytes=10**6).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 0, 2: size * 1_000_005, 3: size * 20}


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_removes_nothing_from_input_without_text(spark, remove, rows):
    assert to_multiset(remove(make_corpus_df(spark, rows)), "doc_id", "n_removed") == {
        (doc_id, 0): 1 for doc_id, _ in rows
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), SYMBOLS), min_size=1, max_size=6),
    st.integers(1, 7),
)
def test_matching_statistics_equal_longest_matches_in_earlier_documents(
    passage_rows, depth
):
    doc_ids = np.array([doc_id for doc_id, _ in passage_rows])
    texts = [bytes(symbols) for _, symbols in passage_rows]
    shard = RaggedArray(
        np.array(list(b"".join(texts))),
        arrays.lengths_to_offsets(list(map(len, texts))),
    )

    def longest_match_length(doc_id, pattern):
        earlier_texts = [
            text for other_id, text in zip(doc_ids, texts) if other_id < doc_id
        ]
        return sum(
            any(pattern[: n + 1] in text for text in earlier_texts)
            for n in range(len(pattern))
        )

    assert FMIndex(shard, doc_ids, depth).matching_statistics(
        shard, doc_ids
    ).tolist() == [
        longest_match_length(doc_id, text[start : start + depth])
        for doc_id, text in zip(doc_ids, texts)
        for start in range(len(text))
    ]


@settings(deadline=None, database=None)
@given(SYMBOLS, st.integers(1, 40))
def test_lcp_array_matches_brute_force(symbols, limit):
    text = np.array(symbols, np.uint8) * 127
    suffix_array = build_suffix_array(text, limit)
    rotations = [
        np.resize(np.roll(text, -start), limit).tolist() for start in suffix_array
    ]
    expected_lcp = [
        int(np.cumprod(np.equal(a, b)).sum()) for a, b in zip(rotations, rotations[1:])
    ]
    assert rotations == sorted(rotations)
    assert suffixes.compute_lcp_array(
        BurrowsWheeler(text, suffix_array), limit
    ).tolist() == [0, *expected_lcp]
