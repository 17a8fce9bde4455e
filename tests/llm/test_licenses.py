"""Test license scanning. Notices are deliberately altered and the surrounding text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from keelwatch.llm import queries
from keelwatch.llm.license_templates import TEMPLATES, Template
from keelwatch.llm.licenses import scan_licenses
from tests.llm.corpus import (
    apply_random_edits,
    make_corpus_df,
    make_edge_case_corpus,
    normalized_words,
    generate_prose,
    ngrams,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
FRAGMENTS = [
    *"MIT mit License LICENSE licensed Apache general Public é 2".split(),
    "_",
    "-",
    "\n",
]
PARAGRAPHS = [
    template for template in TEMPLATES if not (template.base or template.exact)
]


def get_notice_paragraphs(label):
    return [template.text for template in PARAGRAPHS if template.label == label]


def best_similarity(words, template_words):
    """Return the highest longest-common-subsequence (LCS) similarity of a span to the template.

    Tries every span that starts with a word from the first quarter of the template.
    """
    best = 0
    for start in (
        position
        for position, word in enumerate(words)
        if word in template_words[: len(template_words) // 4]
    ):
        lcs = [0] * (len(template_words) + 1)
        for length, word in enumerate(words[start:], 1):
            prev_lcs = lcs[:]
            for i, template_word in enumerate(template_words):
                lcs[i + 1] = max(
                    prev_lcs[i] + (word == template_word), prev_lcs[i + 1], lcs[i]
                )
            best = max(best, lcs[-1] / max(length, len(template_words)))
    return best


def scan_license_matches(spark, texts, **options):
    result_df = scan_licenses(
        make_corpus_df(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [row.matches for row in result_df.collect()]


def test_base_phrase_positions_match_brute_force(spark):
    rng = random.Random(6)
    rows = make_edge_case_corpus(6)
    rows += [
        (rng.choice([n, 7, None]), " ".join(rng.choices(FRAGMENTS, k=60)))
        for n in range(150)
    ]
    rows += [
        rows[-1],
        (1, "MIT License " * 3000),
        (2, generate_prose(rng, 30_000) + "Apache license"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = normalized_words(text)
        candidates = [
            pair for n in (2, 3) for pair in enumerate(map(" ".join, ngrams(words, n)))
        ]
        occurrences = sorted(
            (start, PHRASES[phrase])
            for start, phrase in candidates
            if phrase in PHRASES
        )
        expected[doc_id, len(words), tuple(occurrences)] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((m.start, m.label) for m in row.matches if m.base),
        )
        for row in scan_licenses(make_corpus_df(spark, rows)).collect()
    )


def test_edited_notice_matches_as_one_span_and_reordered_notice_does_not_match(spark):
    words = normalized_words(get_notice_paragraphs("bsd")[0])
    edited = [*words[:5], "extra", "words", *words[5:14], *words[15:]]
    reordered = [
        *words[:4],
        *words[8:12],
        *words[4:8],
        *words[16:20],
        *words[12:16],
        *words[20:],
    ]
    texts = [["one", "two", *edited, "end"], [*words, *words], reordered, words[:12]]
    matches_per_doc = scan_license_matches(spark, map(" ".join, texts))
    n = len(words)
    assert [
        [(m.label, m.start, m.end) for m in matches] for matches in matches_per_doc
    ] == [
        [("bsd", 2, n + 3)],
        [("bsd", 0, n), ("bsd", n, 2 * n)],
        [],
        [],
    ]
    assert matches_per_doc[0][0].similarity == pytest.approx((n - 1) / (n + 1))


def test_each_template_matches_itself_over_similar_templates(spark):
    matches_per_doc = scan_license_matches(
        spark, [template.text for template in TEMPLATES]
    )
    for template, matches in zip(TEMPLATES, matches_per_doc):
        assert {m.label for m in matches if m.base == template.base} == {template.label}
        assert all(match.similarity == 1 for match in matches)


def test_offset_voting_has_high_recall_against_brute_force_alignment(spark):
    rng = random.Random(4)
    templates = [
        Template(str(i), paragraph.text) for i, paragraph in enumerate(PARAGRAPHS[:12])
    ]
    texts, expected = [], []
    for template in templates * 10:
        words = normalized_words(template.text)
        edited = apply_random_edits(
            rng, " ".join(words), rng.randint(1, len(words) // 3)
        )
        texts.append(f"{generate_prose(rng, 9)} {edited} {generate_prose(rng, 9)}")
        expected.append(
            (template.label, best_similarity(normalized_words(texts[-1]), words))
        )
    similarity_pairs = [
        (max((m.similarity for m in matches if m.label == label), default=0), best)
        for matches, (label, best) in zip(
            scan_license_matches(spark, texts, templates=templates), expected
        )
    ]
    assert all(similarity <= best for similarity, best in similarity_pairs)
    recalled = [
        similarity >= 0.8 for similarity, best in similarity_pairs if 0.8 <= best < 1
    ]
    assert len(recalled) > 80 and sum(recalled) >= 0.97 * len(recalled)


def test_license_scan_query_labels_common_headers(spark, tmp_path):
    # The copyright lines are fictitious test data.
    lgpl_notice = (
        " ".join(get_notice_paragraphs("lgpl"))
        .replace("program", "library")
        .replace(" 3 ", " 2.1 ")
    )
    expected_labels = {
        "Copyright 2026 Nobody. All rights reserved. "
        + " ".join(get_notice_paragraphs("bsd")): "bsd",
        "Copyright 2026 Nobody. All rights reserved.": "proprietary",
        "See the MIT License, or else the Apache License.": "apache,mit",
        get_notice_paragraphs("mit")[1].replace("Software", "Library"): "mit",
        get_notice_paragraphs("mit")[2]: "mit",
        " ".join(get_notice_paragraphs("unlicense")): "unlicense",
        lgpl_notice: "gpl,lgpl",
        "under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Creative Commons Attribution-Non-Commercial-Share Alike 3.0": "cc-by-nc-sa",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "# SPDX-License-Identifier: AGPL-3.0-only": "agpl",
        "SPDX-License-Identifier: MPL-2.0": "mpl",
        "Please cc by Friday all who hold a license.": "",
    }
    make_corpus_df(spark, list(enumerate(expected_labels))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.license_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(expected_labels.values())
    assert rows[2][2:6] == (2, 2, 7, "apache,mit") and rows[3][2:6] == (
        0,
        None,
        None,
        "",
    )
    assert [row.score for row in (rows[2], rows[3], rows[-1])] == [1, 0.95, 0]


def test_supports_custom_templates_and_empty_input(spark):
    (matches,) = scan_license_matches(
        spark, ["Secret secret, MIT License"], templates=[Template("s", "secret")]
    )
    assert [(match.label, match.start) for match in matches] == [("s", 0), ("s", 1)]
    assert scan_license_matches(spark, []) == []
