"""Test per-site removal of boilerplate lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from keelwatch.llm.boilerplate import extract_host, remove_boilerplate
from tests.llm.corpus import to_multiset, make_corpus_df


def run_boilerplate_removal(spark, pages, **options):
    docs = make_corpus_df(
        spark, list(enumerate(text for _, text in pages)), source=[s for s, _ in pages]
    )
    rows = remove_boilerplate(docs, **options).orderBy("row.doc_id").collect()
    return [(row.n_lines, row.n_removed, row.kept_text) for row in rows]


def reference_boilerplate_removal(pages, counted_pages, max_share):
    page_counts = Counter(site for site, _ in counted_pages)
    line_counts = Counter()
    for site, text in counted_pages:
        line_counts.update(
            {(site, line.strip()) for line in text.split("\n") if line.strip()}
        )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if n > 1 and n / page_counts[key[0]] > max_share
    }
    return [
        "\n".join(
            line for line in text.split("\n") if (site, line.strip()) not in boilerplate
        )
        for site, text in pages
    ]


@pytest.mark.parametrize("spare_copies", [False, True])
def test_removal_matches_reference_implementation(spark, spare_copies):
    rng = random.Random(2)

    def generate_line():
        return rng.choice(["", " "]) + rng.choice(
            [*[f"line {int(300 ** rng.random())}"] * 5, ""]
        )

    pages = [
        (rng.choice("aaaabbc"), "\n".join(generate_line() for _ in range(n % 9)))
        for n in range(200)
    ]
    pages += [("b", "line 1\nthe body of a page\nthat has many copies")] * 30
    expected = reference_boilerplate_removal(pages, pages, 0.1)
    if spare_copies:
        non_duplicates = [
            page
            for page, kept_text in zip(pages, expected)
            if 2 * len(kept_text) >= len(page[1])
        ]
        expected = reference_boilerplate_removal(pages, non_duplicates, 0.1)
    actual = run_boilerplate_removal(
        spark, pages, max_share=0.1, spare_copies=spare_copies
    )
    assert [kept_text for _, _, kept_text in actual] == expected
    assert expected[-1] == (
        "the body of a page\nthat has many copies" if spare_copies else ""
    )


def test_boilerplate_is_detected_per_site(spark):
    pages = [
        ("a", "Menu\none\n\nMenu"),
        ("a", " Menu \r\ntwo\n\n"),
        ("a", "Menu"),
        ("a", "menu\nthree\nthree\nthree\n"),
        ("b", "Menu\none"),
        ("b", None),
        ("b", ""),
    ]
    assert run_boilerplate_removal(spark, pages, max_share=0.5, min_pages=2) == [
        (4, 2, "one\n"),
        (4, 1, "two\n\n"),
        (1, 1, ""),
        (5, 0, "menu\nthree\nthree\nthree\n"),
        (2, 0, "Menu\none"),
        (0, 0, None),
        (1, 0, ""),
    ]


def test_removal_requires_exceeding_max_share_and_reaching_min_pages(spark):
    pages_at_threshold = [("a", "x"), ("a", "x"), ("a", "y"), ("a", None)]
    pages_without_site = [(None, "x"), ("", "x"), (None, "y")]
    actual = run_boilerplate_removal(
        spark,
        [*pages_at_threshold, *pages_without_site, ("c", "x")],
        max_share=0.5,
        min_pages=2,
    )
    assert [n_removed for _, n_removed, _ in actual] == [0, 0, 0, 0, 1, 1, 0, 0]


def test_supports_url_hosts_as_sites_and_long_pages(spark):
    body = "\n".join(map(str, range(100_000)))
    urls = ["http://A.example/1", "https://a.example:8/", "%"]
    pages = list(zip(urls, [f"Home\n{body}", "Home", "Home"]))
    actual = run_boilerplate_removal(
        spark, pages, site=extract_host("source"), min_pages=2
    )
    assert actual == [(100_001, 1, body), (1, 1, ""), (1, 0, "Home")]


def test_removes_any_number_of_interleaved_boilerplate_lines(spark):
    line_counts = [*range(1, 18), 60_000]
    pages, expected = [], []
    for n_lines in line_counts:
        for page in "ab":
            content_lines = [f"{page}{i}" for i in range(n_lines)]
            interleaved = (f"menu {i}\n{line}" for i, line in enumerate(content_lines))
            pages.append((f"site {n_lines}", "\n".join(interleaved)))
            expected.append((2 * n_lines, n_lines, "\n".join(content_lines)))
    assert run_boilerplate_removal(spark, pages, min_pages=2) == expected


def test_duplicate_rows_count_as_pages_and_preserve_all_columns(spark):
    docs = make_corpus_df(spark, [(None, "x")] * 5, source=["a"] * 5)
    pages = remove_boilerplate(docs)
    assert to_multiset(pages, "row.*") == to_multiset(docs)
    assert to_multiset(pages, "kept_text") == {("",): 5}


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, []) == []
