"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import arrays
from keelwatch.llm.jaccard import drop_near_duplicates, cluster_by_similarity
from keelwatch.llm.prefix_tree import TokenSets, find_similar_sets
from tests.llm.corpus import (
    to_multiset,
    apply_random_edits,
    make_corpus_df,
    lower,
    make_edge_case_corpus,
    generate_prose,
    split_on_whitespace,
    ngrams,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


def brute_force(rows, width, threshold):
    """Return multisets of the expected rows and of each connected component's smallest doc ID."""
    doc_words = [split_on_whitespace(lower(text)) for _, text in rows]
    shingle_sets = [
        set(ngrams(words, min(width, len(words)))) if words else set()
        for words in doc_words
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a & b and len(a & b) >= threshold * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    results, representatives = Counter(), {}
    for row_index, (doc_id, _) in enumerate(rows):
        component = {row_index}
        while frontier := set().union(*(neighbors[i] for i in component)) - component:
            component |= frontier
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        results[
            doc_id,
            len(shingle_sets[row_index]),
            component_id,
            len(neighbors[row_index]),
        ] += 1
        representatives[min(component)] = (component_id,)
    return results, Counter(representatives.values())


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [(4, 85, {}), (5, 80, {}), (2, 60, {"block_tokens": 4000, "chunk_bytes": 20_000})],
)
def test_clusters_and_link_counts_match_brute_force(spark, width, percent, sizes):
    rows = make_edge_case_corpus(3)
    clusters_df = cluster_by_similarity(
        make_corpus_df(spark, rows), width, percent / 100, **sizes
    )
    expected, representatives = brute_force(rows, width, Fraction(percent, 100))
    assert to_multiset(clusters_df, *COLUMNS) == expected
    assert to_multiset(clusters_df.where("is_first"), "doc_id") == representatives


def test_near_duplicate_clusters_match_brute_force_without_link_counts(spark):
    rng = random.Random(12)
    original = generate_prose(rng, 120)
    rows = [
        (doc_id, apply_random_edits(rng, original, rng.randint(1, 7)))
        for doc_id in range(200)
    ]
    rows += [
        (doc_id + 200, apply_random_edits(rng, text, 1)) for doc_id, text in rows[:100]
    ]
    clusters_df = cluster_by_similarity(
        make_corpus_df(spark, rows), 4, 0.85, count_links=False, block_tokens=5000
    )
    expected, representatives = brute_force(rows, 4, Fraction(85, 100))
    assert to_multiset(clusters_df, *COLUMNS[:3]) == Counter(
        row[:3] for row in expected
    )
    assert 10 < len(representatives) < 200


def make_templated_texts(prefix, n_unique_words, count):
    """Build texts that share a 40-word template, each followed by its own unique words."""
    template_words = [f"{prefix}{position}" for position in range(40)]
    unique_words = (
        [f"{prefix}-{text_index}-{position}" for position in range(n_unique_words)]
        for text_index in range(count)
    )
    return [" ".join(template_words + words) for words in unique_words]


@pytest.mark.parametrize("count_links", [True, False])
def test_templated_texts_are_linked_only_when_similar(spark, count_links):
    at_threshold = make_templated_texts("a", 5, 6)
    below_threshold = make_templated_texts("b", 6, 6)
    linked_via_template = [
        *make_templated_texts("c", 9, 6),
        *make_templated_texts("c", 10, 6),
        *make_templated_texts("c", 0, 1),
    ]
    rows = list(enumerate([*at_threshold, *below_threshold, *linked_via_template]))
    clusters_df = cluster_by_similarity(
        make_corpus_df(spark, rows), 1, count_links=count_links, chunk_bytes=2000
    )
    expected, representatives = brute_force(rows, 1, Fraction(4, 5))
    columns = COLUMNS if count_links else COLUMNS[:3]
    assert to_multiset(clusters_df, *columns) == Counter(
        row[: len(columns)] for row in expected
    )
    assert len(representatives) == 1 + 6 + 1


def test_counts_all_links_in_large_templated_and_duplicate_clusters(spark):
    rows = [
        *enumerate(make_templated_texts("a", 1, 30_000)),
        *[(-1, *make_templated_texts("b", 0, 1))] * 30_000,
    ]
    clusters_df = cluster_by_similarity(
        make_corpus_df(spark, rows), chunk_bytes=1 << 20
    )
    assert to_multiset(clusters_df, "component_id", "n_links") == {
        (0, 29_999): 30_000,
        (-1, 29_999): 30_000,
    }


def test_dedup_threshold_is_inclusive_and_keeps_one_row_per_cluster(spark):
    def make_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    rows = [
        (3, make_text(0, 20)),
        (2, make_text(0, 17)),
        (4, make_text(100, 120)),
        (5, make_text(100, 116)),
    ]
    docs_df = make_corpus_df(
        spark, [*rows, rows[2], (6, None), (7, None), (None, "alone")]
    )
    deduplicated_df = drop_near_duplicates(docs_df, 1, 0.85)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == {
        (2,): 1,
        (4,): 1,
        (5,): 1,
        (6,): 1,
        (7,): 1,
        (None,): 1,
    }


def test_empty_input_returns_no_clusters(spark):
    assert not to_multiset(cluster_by_similarity(make_corpus_df(spark, [])), *COLUMNS)


@settings(deadline=None, database=None)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=20))
def test_prefix_tree_finds_exactly_the_similar_pairs(indexed, probes, threshold):
    def expand_tokens(tokens):
        return sorted(
            20 * token + offset for token in tokens for offset in range(token + 8)
        )

    def to_token_sets(records):
        tokens = [expand_tokens(shared_tokens) for shared_tokens, _ in records]
        ragged = arrays.RaggedArray(
            np.concatenate(tokens), arrays.lengths_to_offsets(list(map(len, tokens)))
        )
        return TokenSets(ragged, ragged.lengths + [n_unique for _, n_unique in records])

    matches = find_similar_sets(
        to_token_sets(indexed), to_token_sets(probes), threshold
    )
    assert sorted((i, j) for i, probe_indices in matches for j in probe_indices) == [
        (i, j)
        for i, (a, n_unique_a) in enumerate(indexed)
        for j, (b, n_unique_b) in enumerate(probes)
        if len(expand_tokens(a & b))
        >= threshold * (len(expand_tokens(a | b)) + n_unique_a + n_unique_b)
    ]
