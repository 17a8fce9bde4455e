"""Test tokenizer alignment against a reference that encodes whole texts and maps bytes to tokens."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelwatch.llm import queries
from keelwatch.llm.alignment import align_tokenizers, count_token_links, parse_groups
from keelwatch.llm.tokens import read_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import to_multiset, make_corpus_df, make_edge_case_corpus

FRAGMENTS = [
    *"the ing 's 'll . , ... ); {} 2026 7 é ﬁ １ 船 🚢 <s> </s> <unk> <|endoftext|> <0x41>".split(),
    *[" ", " ", "  ", " " * 19, "\n", "\n\n", "\r\n", "\t", "\xa0", " ", "\x85", "\0"],
]
_RNG = random.Random(12)
ROWS = [
    *make_edge_case_corpus(12),
    *[(n, "".join(_RNG.choices(FRAGMENTS, k=_RNG.randint(1, 40)))) for n in range(400)],
    (7, "a space mark \N{LOWER ONE EIGHTH BLOCK} comes back as a space, zyzzyva"),
]


@pytest.fixture(scope="module")
def encode():
    """Return a function that encodes text as (token ID, byte length) pairs for tokenizers A and B."""
    tokenizer_a = Tokenizer.from_str(read_tokenizer())
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(None, "piece_bpe_32k.model"))
    )

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def encode(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return [], []
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return list(zip(a_encoding.ids, map(len, a_encoding.tokens))), [
            (n, len(decode_piece(n))) for n in b_ids
        ]

    return encode


@pytest.fixture(scope="module")
def expected(encode):
    """Compute the expected document count per token pair and the alignment result per row."""
    aligned = []
    for doc_id, text in ROWS:
        a, b = encode(text)
        byte_to_token = (
            [n for n, (_, size) in enumerate(tokens) for _ in range(size)]
            for tokens in (a, b)
        )
        links, groups, prev_link = sorted(set(zip(*byte_to_token))), [], (-1, -1)
        for link in links:
            if link[0] != prev_link[0] and link[1] != prev_link[1]:
                groups.append(([], []))
            for side, tokens in enumerate((a, b)):
                if link[side] != prev_link[side]:
                    groups[-1][side].append(str(tokens[link[side]][0]))
            prev_link = link
        aligned.append(
            (doc_id, len(a), len(b), groups, [(a[i][0], b[j][0]) for i, j in links])
        )

    counts = Counter(pair for *_, pairs in aligned for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    results = [
        (
            *id_and_lengths,
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join("|".join(map(",".join, group)) for group in groups),
        )
        for *id_and_lengths, groups, links in aligned
    ]
    return [(*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()], results


def test_query_matches_brute_force_on_edge_cases(spark, tmp_path, expected):
    make_corpus_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.tokenizer_alignment(spark, str(tmp_path))) == Counter(
        (*counts, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups in expected[1]
    )


def test_results_match_when_pair_counts_exceed_broadcast_limit(spark, expected):
    assert to_multiset(
        align_tokenizers(make_corpus_df(spark, ROWS), broadcast_pairs=10)
    ) == Counter(expected[1])


def test_token_link_counts_are_document_frequencies(spark, expected):
    assert to_multiset(count_token_links(make_corpus_df(spark, ROWS))) == Counter(
        expected[0]
    )


def test_parsed_groups_contain_all_token_ids_of_long_text(spark, encode):
    texts = ["".join(f"word{i % 977}, " for i in range(300_000)), "x" * 50_000, None]
    parsed = align_tokenizers(
        make_corpus_df(spark, list(enumerate(texts))).coalesce(1)
    ).select("doc_id", *[F.flatten(parse_groups()[side]) for side in "ab"])
    for doc_id, *ids_by_side in parsed.collect():
        assert ids_by_side == [
            [token_id for token_id, _ in tokens] for tokens in encode(texts[doc_id])
        ]


def test_input_without_tokens_returns_zero_counts_or_no_rows(spark):
    # Deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert align_tokenizers(invalid_df).collect() == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert align_tokenizers(make_corpus_df(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokenizers(
            make_corpus_df(spark, []),
            str(resolve_tokenizer_path(None, "word_bpe_49k.json")),
        )
