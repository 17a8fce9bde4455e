"""Test tokenization and sequence packing with exact round trips against the reference tokenizer."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelwatch.llm import differencing, queries, texts, tokens
from keelwatch.llm.packing import pack_documents, assemble_sequences
from keelwatch.llm.tokens import CachingEncoder, read_tokenizer
from tests.llm.corpus import make_corpus_df, make_edge_case_corpus

SPACES = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [*SPACES, *".,'-1aZé船\0", "'s", "'ll", "<|endoftext|>"]
TEXTS = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join) | st.text()
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(Path(os.environ["TOKENIZER_DIR"]) / request.param)
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_reencodes_words_evicted_from_cache(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    encoder, tokenizer = encoders
    for _, text in make_edge_case_corpus()[:60]:
        ids = encoder.encode(texts.to_utf8_bytes(pa.array([text], pa.string())))
        assert (
            ids.values.tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, batch):
    encoder, tokenizer = encoders
    ids = encoder.encode(texts.to_utf8_bytes(pa.array(batch)))
    assert [ids.row(i).tolist() for i in range(len(batch))] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]


@pytest.mark.parametrize("capacity", [1024, 50])
def test_packs_each_token_once_with_bounded_padding(spark, capacity):
    rows = make_edge_case_corpus(4)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for segment in (
        pack_documents(make_corpus_df(spark, rows), capacity, pool_size=32)
        .orderBy("offset")
        .collect()
    ):
        ids = unpack_token_ids(segment.ids)
        actual.update(
            (segment.doc_id, segment.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, segment.start)
        )
        assert (
            segment.length == len(ids) > 0
            and segment.offset == sequence_lengths[segment.sequence_id]
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    assert expected.total() >= 0.97 * capacity * len(sequence_lengths)


def test_sequence_ids_do_not_collide_when_one_task_packs_multiple_files(
    spark, tmp_path
):
    rows = list(enumerate(text for _, text in make_edge_case_corpus(4)))
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encode = Tokenizer.from_str(read_tokenizer()).encode
    ids = [np.array([*encode(text or "").ids, 0], "<u4") for _, text in rows]
    segments = queries.sequence_packing(spark, str(tmp_path)).coalesce(1).collect()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 1
    assert max(sequence_lengths.values()) <= 1024 and sequence_lengths.total() == sum(
        map(len, ids)
    )


@pytest.mark.parametrize(("max_padding", "n_sequences"), [(1, 100), (0.03, 60)])
def test_splits_documents_only_to_reduce_padding(spark, max_padding, n_sequences):
    docs_df = make_corpus_df(
        spark, [(doc_id, " a" * 599) for doc_id in range(100)]
    ).coalesce(1)
    segments = pack_documents(docs_df, 1000, max_padding=max_padding).collect()
    assert len({segment.sequence_id for segment in segments}) in (
        n_sequences,
        n_sequences + 1,
    )
    assert (len(segments) == 100) == (max_padding == 1)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def pack_token_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    segments = [
        (0, 1, 2, pack_token_ids(6, 7)),
        (0, 0, 1, pack_token_ids(5)),
        (1, 0, 4, pack_token_ids(1, 2, 3, 4)),
    ]
    segments = spark.createDataFrame(
        segments, "sequence_id long, offset long, length long, ids binary"
    )
    rows = (
        assemble_sequences(segments, 6, padding_id=300).orderBy("sequence_id").collect()
    )
    assert [(row.length, row.offsets, unpack_token_ids(row.ids)) for row in rows] == [
        (3, [0, 1], [5, 6, 7, 300, 300, 300]),
        (4, [0], [1, 2, 3, 4]),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_input_without_text_yields_only_separator_tokens(spark, rows):
    assert [
        unpack_token_ids(segment.ids)
        for segment in pack_documents(make_corpus_df(spark, rows)).collect()
    ] == [[0]] * len(rows)


def test_differencing_matches_textbook_partitions():
    def sorted_loads(bins):
        return sorted(load for load, _ in bins)

    assert sorted_loads(differencing.partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted_loads(differencing.partition([8, 7, 6, 5, 4], 3)) == [8, 11, 11]
    assert sorted_loads(differencing.fit([8, 7, 6, 5, 4], 16)) == [14, 16]
    assert sorted_loads(differencing.fit([8, 7, 6, 5, 4], 15)) == [7, 9, 14]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_fit_assigns_each_item_once_within_bin_capacity(sizes):
    bins = differencing.fit(sizes, 30)
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(sizes))
    )
    assert all(load == sum(sizes[item] for item in items) <= 30 for load, items in bins)


@pytest.mark.parametrize("count", [2, 3, 7])
def test_differencing_matches_dense_reference_implementation(count):
    sizes = np.random.default_rng(count).integers(1, 10**9, 60).tolist()
    partials = [[0] * (count - 1) + [size] for size in sizes]
    while len(partials) > 1:
        *partials, second, first = sorted(
            partials, key=lambda loads: loads[-1] - loads[0]
        )
        partials.append(sorted(map(sum, zip(first, reversed(second)))))
    assert (
        sorted(load for load, _ in differencing.partition(sizes, count)) == partials[0]
    )
