"""Test quality metrics against a Python reference and filter decisions against held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from keelwatch.llm.quality import QualityRules, assess_quality
from keelwatch.llm.queries import read_table, read_trusted_ids
from tests.llm.corpus import (
    to_multiset,
    make_corpus_df,
    make_ids_df,
    make_edge_case_corpus,
    split_on_whitespace,
    ngrams,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams(words, 8))
    repeat_starts = [
        start for start, ngram in enumerate(ngrams(words, 8)) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_reference_and_input_columns_are_preserved(spark):
    distinct_words = [f"w{i}" for i in range(51)]
    text_at_threshold = " ".join(distinct_words + distinct_words[:9])
    rows = [
        *make_edge_case_corpus(10),
        (1, "a\n \na\n \n\na \n<#> 5% a|b\na"),
        (2, text_at_threshold),
    ]
    docs_df = make_corpus_df(spark, [*rows, (3, text_at_threshold.replace(" w50", ""))])
    assessed_df = assess_quality(
        docs_df, make_ids_df(spark, [None, 10**9, 1, 1, *range(2000)])
    )
    assert to_multiset(assessed_df, "row.doc_id", *MEASURES) == Counter(
        (row.doc_id, *reference_measures(row.text or "")) for row in docs_df.collect()
    )
    assert to_multiset(assessed_df, "row.*") == to_multiset(docs_df)
    for base_failed, log_ratio, is_kept in to_multiset(
        assessed_df, "base_failed", "log_ratio", "kept"
    ):
        assert is_kept is (not base_failed and log_ratio >= QualityRules.min_log_ratio)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs_df = make_corpus_df(spark, [(1, "a b"), (2, "a!"), (3, None)])
    scores = (
        assess_quality(docs_df, make_ids_df(spark, [1])).orderBy("row.doc_id").collect()
    )
    trusted_log_ratio = math.log(2 / 1.5)
    untrusted_log_ratio = math.log(1 / 1.5)
    assert [row.log_ratio for row in scores] == pytest.approx(
        [2 * trusted_log_ratio / 3, 2 * untrusted_log_ratio / 3, None]
    )


@pytest.mark.parametrize("rules", [QualityRules(), QualityRules(max_trusted=80)])
def test_rejects_low_quality_and_keeps_high_quality_held_out_documents(
    spark, sample_folder, rules
):
    trusted_ids_df = read_trusted_ids(spark, sample_folder).where("doc_id % 2 = 0")
    held_out_df = read_table(spark, sample_folder, "labels").where("doc_id % 2 = 1")
    assessed_df = assess_quality(
        read_table(spark, sample_folder, "documents"), trusted_ids_df, rules
    )
    base_passed_df = assessed_df.where("NOT base_failed").select("row.doc_id", "kept")
    confusion_matrix = to_multiset(
        base_passed_df.join(held_out_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


@pytest.mark.parametrize("rows", [[], [(1, " ".join(map(str, range(20))))]])
def test_falls_back_to_base_rules_without_trusted_documents(spark, rows):
    assessed_df = assess_quality(make_corpus_df(spark, rows), make_ids_df(spark, []))
    assert to_multiset(assessed_df, "log_ratio", "kept") == Counter(
        [(0.0, True)] * len(rows)
    )
