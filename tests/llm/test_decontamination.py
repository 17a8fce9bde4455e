"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from keelwatch.llm.decontamination import (
    PositionalIndex,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    to_multiset,
    apply_random_edits,
    make_corpus_df,
    make_edge_case_corpus,
    normalized_words,
    ngrams,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated", "near_items")


def brute_force(rows, items, width, slop):
    ngrams_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = normalized_words(text)
        for ngram in ngrams(words, min(width, len(words))) if words else []:
            ngrams_by_first_word[ngram[0]].append((item_id, ngram))

    def format_ids(ids):
        return tuple(sorted(map(str, ids - {None})))

    results = Counter()
    for doc_id, text in rows:
        words = normalized_words(text)
        hit_positions = set()
        exact_ids = set()
        near_ids = set()
        for start, word in enumerate(words):
            for item_id, ngram in ngrams_by_first_word[word]:
                lookahead = iter(words[start : start + len(ngram) + slop])
                if all(term in lookahead for term in ngram):
                    near_ids.add(item_id)
                if tuple(words[start : start + len(ngram)]) == ngram:
                    exact_ids.add(item_id)
                    hit_positions.update(range(start, start + len(ngram)))
        results[
            doc_id,
            len(words),
            len(hit_positions),
            format_ids(exact_ids),
            bool(hit_positions),
            format_ids(near_ids - exact_ids),
        ] += 1
    return results


@pytest.mark.parametrize(
    ("width", "slop", "options"), [(10, 1, {}), (4, 3, {"broadcast_bytes": 0})]
)
def test_exact_and_near_matches_agree_with_brute_force(spark, width, slop, options):
    rng = random.Random(7)
    rows = make_edge_case_corpus(7)
    source_texts = rng.sample(
        [text for _, text in rows if text and len(text) > 300], 30
    )
    texts = [
        apply_random_edits(rng, text[40 : rng.randint(90, 200)], rng.randint(0, 3))
        for text in source_texts
    ]
    texts += ["ONE, two!", "one", "É é", "ha " * 12, "", None, "?", "nowhere"]
    items = list(enumerate(texts))
    items += [
        items[0],
        (None, source_texts[0][200:]),
        (3, source_texts[1][200:]),
        (100, texts[2]),
    ]
    benchmark_df = make_corpus_df(spark, items, "item_id")
    result_df = detect_contamination(
        make_corpus_df(spark, rows), benchmark_df, width, slop, **options
    )
    expected = brute_force(rows, items, width, slop)
    assert to_multiset(result_df, *COLUMNS) == expected
    assert any(near_items for *_, near_items in expected)


def test_search_returns_span_and_gap_count_per_match(spark):
    index = PositionalIndex(
        make_corpus_df(spark, [(1, "A b c. a x b y c, a c b; a x x x b c")])
    )
    phrases_df = spark.createDataFrame(
        [(9, ["a", "b", "c"])], "phrase int, terms array<string>"
    )
    matches_df = index.search(phrases_df, slop=2)
    assert to_multiset(matches_df, "phrase", "start", "end", "gaps") == {
        (9, 0, 3, 0): 1,
        (9, 3, 8, 2): 1,
    }


def test_drops_only_contaminated_rows(spark):
    docs_df = make_corpus_df(
        spark,
        [(1, "the Answer is 42"), (1, "clean"), (None, "answer: is"), (None, None)],
    )
    clean_df = drop_contaminated(
        docs_df, make_corpus_df(spark, [(5, "answer is")], "item_id")
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df, "doc_id", "text") == {(1, "clean"): 1, (None, None): 1}


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result_df = detect_contamination(
        make_corpus_df(spark, rows), make_corpus_df(spark, items, "item_id")
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force(rows, items, 10, 1)
