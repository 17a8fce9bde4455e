"""Test SimHash fingerprints and clustering against per-bit voting and all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from keelwatch.llm import queries
from keelwatch.llm.simhash import (
    cluster_fingerprints,
    compute_fingerprints,
    select_routes,
)
from tests.llm.corpus import (
    to_multiset,
    make_corpus_df,
    lower,
    make_edge_case_corpus,
    generate_prose,
    split_on_whitespace,
    ngrams,
)
from tests.spark_options import options


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, width=3):
    words = split_on_whitespace(lower(text))
    shingles = ngrams(words, min(width, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def reference_components(rows, max_distance):
    """Map each fingerprint to the smallest document ID in its connected component."""
    unvisited, component_ids = {bits for _, bits in rows}, {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        doc_ids = [
            doc_id
            for doc_id, bits in rows
            if bits in set(members) and doc_id is not None
        ]
        component_ids |= dict.fromkeys(members, min(doc_ids, default=None))
    return component_ids


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_query_matches_brute_force_on_edge_cases(spark, tmp_path):
    make_corpus_df(spark, make_edge_case_corpus(13)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in make_edge_case_corpus(13)
    ]
    component_ids = reference_components(rows, 3)
    assert len(set(component_ids.values())) < len(component_ids)
    assert to_multiset(queries.simhash_dedup(spark, str(tmp_path))) == Counter(
        (doc_id, f"{bits:016x}", component_ids[bits]) for doc_id, bits in rows
    )


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_handle_long_texts_and_leave_tied_bits_unset(spark, width):
    texts = [
        "a b",
        generate_prose(random.Random(1), 140_000),
        None,
        "a b c d e f",
        "A  B",
    ]
    fingerprints_df = compute_fingerprints(
        make_corpus_df(spark, list(enumerate(texts))).coalesce(1), width
    )
    assert dict(fingerprints_df.collect()) == {
        doc_id: to_signed_int64(reference_fingerprint(text, width))
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 512), (3, 16), (0, 64), (7, 300)]
)
def test_clustering_handles_chains_and_skewed_buckets(spark, max_distance, block_size):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints += [
        flip_random_bits(rng, bits, max_distance + rng.randint(0, 1))
        for bits in fingerprints
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[5], rng.randint(1, 5)) for _ in range(500)
    ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], max_distance))
    rows = list(zip(rng.sample(range(10_000), len(fingerprints)), fingerprints))
    component_ids = reference_components(rows, max_distance)

    input_rows = [
        *[(doc_id, to_signed_int64(bits)) for doc_id, bits in rows],
        (-1, None),
        (-2, None),
    ]
    input_df = spark.createDataFrame(
        pa.table(list(zip(*input_rows)), names=["doc_id", "fingerprint"])
    )
    with options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        clusters_df = cluster_fingerprints(
            input_df, max_distance, block_size=block_size
        )
        actual = dict(clusters_df.select("doc_id", "component_id").collect())
    assert actual == {
        **{doc_id: component_ids[bits] for doc_id, bits in rows},
        -1: -1,
        -2: -2,
    }


@pytest.mark.parametrize("min_matches", range(1, 9))
def test_routes_cover_every_combination_of_matching_bytes(min_matches):
    routes = select_routes(min_matches)
    for matching_bytes in combinations(range(8), min_matches):
        assert any(set(route) <= set(matching_bytes) for route in routes)


def test_empty_input_produces_no_clusters(spark):
    assert (
        cluster_fingerprints(compute_fingerprints(make_corpus_df(spark, []))).collect()
        == []
    )
