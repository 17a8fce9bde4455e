"""Detect license notices in documents by diagonal voting.

Each word n-gram of a document is hashed and joined to the template positions with the same n-gram.
Each hit votes for a *diagonal*: its position in the document minus its position in the template. A
verbatim copy puts all its votes on one diagonal, while insertions and deletions shift later votes
to a nearby one. Nearby diagonals are merged into bands, and each candidate span with enough votes
is verified by word-level alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    documents,
    row_key,
    stage,
)
from keelwatch.llm.license_templates import TEMPLATES, Template

_NGRAM_SCHEMA = "row_key string, hashes array<long>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, matches "
    "array<struct<start: long, end: long, label: string, base: boolean, similarity: double>>"
)


class _Match(NamedTuple):
    start: int
    end: int
    label: str
    base: bool
    similarity: float

    @property
    def margin(self) -> float:
        """The span's matched length minus its unmatched length, in words."""
        return (self.end - self.start) * (2 * self.similarity - 1)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find all exact and fuzzy matches of the license templates in each document.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    span's similarity is the number of its words that align with the template, divided by the length
    of the longer of the two. When two matches overlap by more than half of the shorter one, the one
    with the larger margin of matched words is kept, so "CC BY-NC-SA" is not also reported as "CC
    BY-NC". See `Template` for the exceptions.

    Returns one row per input row with `doc_id`, `n_words` and `matches`. Matches are in text order
    and have `start` and `end` (half-open word offsets), `label`, `base` and `similarity`.

    A null or empty text has no words and no matches. Each row gets the matches for its own text,
    even if its id is null or duplicated. Tied matches are all kept. Other columns are ignored, and
    empty input produces no rows.
    """
    if gram_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "gram_words must be positive, and min_similarity above 0 and at most 1"
        )
    index = _TemplateIndex(templates, gram_words, min_similarity)
    rows = documents(docs).select("*", row_key())

    postings = index.places()
    postings_df = docs.sparkSession.createDataFrame(postings)
    hits = (
        rows.mapInArrow(index.hash_grams, _NGRAM_SCHEMA)
        .select("row_key", F.posexplode("hashes").alias("position", "hash"))
        .join(
            (
                F.broadcast(postings_df)
                if postings.nbytes <= BROADCAST_THRESHOLD_BYTES
                else postings_df
            ),
            "hash",
        )
    )
    candidates = broadcast_if_small(stage(_candidates(hits), "license-candidates"))
    return rows.join(candidates, "row_key", "left").mapInArrow(
        index.verify, _RESULT_SCHEMA
    )


def _candidates(hits: DataFrame) -> DataFrame:
    """Return each document's candidate `spans`: diagonal bands with enough votes for a template."""
    diagonal_window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "max_edits"
    )
    return (
        hits.withColumn("diagonal", F.col("position") - F.col("place"))
        .groupBy("row_key", "template", "max_edits", "min_votes", "diagonal")
        .agg(F.size(F.collect_set("place")).alias("votes"))
        .repartition("row_key")
        .withColumn("band", F.count_if(is_new_band).over(diagonal_window))
        .groupBy("row_key", "template", "min_votes", "band")
        .agg(
            F.sum("votes").alias("votes"), F.collect_list("diagonal").alias("diagonals")
        )
        .where("votes >= min_votes")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("template", "diagonals")).alias("spans"))
    )


def _words(column: pa.Array) -> texts.Words:
    return texts.split(
        texts.lower(texts.to_utf8_bytes(column)), texts.ALPHANUMERIC_TABLE
    )


def _suppress_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Drop matches that mostly overlap a better one, except base matches. Input must be sorted."""
    suppressed, overlapping = set(), []
    for match in (match for match in matches if not match.base):
        overlapping = [other for other in overlapping if other.end > match.start]
        for other in overlapping:
            overlap = min(match.end, other.end) - match.start
            shorter_length = min(match.end - match.start, other.end - other.start)
            if 2 * overlap > shorter_length and match.margin != other.margin:
                suppressed.add(min(match, other, key=lambda m: m.margin))
        overlapping.append(match)
    return [match for match in matches if match not in suppressed]


class _TemplateIndex:
    """Tokenized templates and the maximum number of word edits allowed for each."""

    def __init__(
        self, templates: Sequence[Template], gram_words: int, min_similarity: float
    ) -> None:
        words = _words(pa.array([template.text for template in templates], pa.string()))
        if not templates or not words.counts.all():
            raise ValueError("give at least one template, and a word in each")
        self._templates = list(templates)
        self._min_similarity = min_similarity
        self._hashes = words.hashes()
        self._spellings = RaggedArray(
            words.spellings().to_numpy(zero_copy_only=False), words.offsets
        )
        self._widths = np.minimum(words.counts, gram_words).tolist()
        self._max_edits = [
            (
                0
                if template.base or template.exact
                else length - math.ceil(round(length * min_similarity, 9))
            )
            for template, length in zip(templates, words.counts.tolist())
        ]

    def places(self) -> pa.Table:
        """Return the hash and position of every template n-gram.

        One edit invalidates at most `width` n-grams, which determines `min_votes`.
        """
        postings = []
        for template_idx, (width, max_edits) in enumerate(
            zip(self._widths, self._max_edits)
        ):
            words = self._hashes.row(template_idx)
            ngram_hashes = arrays.rolling_hashes(words, width)[
                : len(words) - width + 1
            ].view(np.int64)
            limits = {
                "max_edits": max_edits,
                "min_votes": max(1, len(ngram_hashes) - max_edits * width),
            }
            postings += [
                {
                    "hash": ngram_hash,
                    "template": template_idx,
                    "place": position,
                    **limits,
                }
                for position, ngram_hash in enumerate(ngram_hashes.tolist())
            ]
        return pa.Table.from_pylist(postings)

    def hash_grams(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's n-gram hashes, with one row per n-gram size in use."""
        for batch in texts.split_batches(batches):
            words = _words(batch["text"]).hashes()
            for width in set(self._widths):
                ngram_hashes = arrays.rolling_hashes(words.values, width).view(np.int64)
                hashes = (
                    RaggedArray(ngram_hashes, words.offsets)
                    .where(words.fits(width))
                    .to_lists()
                )
                yield pa.record_batch({"row_key": batch["row_key"], "hashes": hashes})

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify the candidate spans and yield each document's word count and confirmed matches."""
        field_types = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.float64()]
        match_type = pa.struct(zip(_Match._fields, field_types))
        for batch in texts.split_batches(batches):
            words = _words(batch["text"])
            word_strings = words.spellings()
            matches = [
                self._matches(word_strings[start:end], spans) if spans else []
                for spans, (start, end) in zip(
                    batch["spans"].to_pylist(), pairwise(words.offsets)
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "matches": pa.array(matches, pa.list_(match_type)),
                }
            )

    def _matches(self, words: pa.Array, spans: list[dict]) -> list[_Match]:
        def find_matches(fallback: bool) -> set[_Match]:
            alignments = (
                self._align(words, span["template"], diagonal)
                for span in spans
                if self._templates[span["template"]].fallback == fallback
                for diagonal in span["diagonals"]
            )
            return {match for match in alignments if match}

        return _suppress_overlapping_matches(
            sorted(find_matches(fallback=False) or find_matches(fallback=True))
        )

    def _align(
        self, words: pa.Array, template_idx: int, diagonal: int
    ) -> _Match | None:
        """Align a template with the words on a diagonal, extended by `max_edits` on each side."""
        template_words = self._spellings.row(template_idx).tolist()
        max_edits = self._max_edits[template_idx]
        span_start = max(0, diagonal - max_edits)
        span = words[
            span_start : diagonal + len(template_words) + max_edits
        ].to_pylist()
        *blocks, _ = SequenceMatcher(
            None, span, template_words, autojunk=False
        ).get_matching_blocks()
        label, _, base, *_ = self._templates[template_idx]
        best = None
        for i, first_block in enumerate(blocks):
            n_matched = 0
            for last_block in blocks[i:]:
                n_matched += last_block.size
                start = span_start + first_block.a
                end = span_start + last_block.a + last_block.size
                similarity = n_matched / max(len(template_words), end - start)
                if similarity >= (best.similarity if best else self._min_similarity):
                    best = _Match(start, end, label, base, similarity)
        return best if best and (max_edits or best.similarity == 1) else None
