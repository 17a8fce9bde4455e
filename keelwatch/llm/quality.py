"""Score document quality by the n-gram likelihood ratio of trusted text to the raw corpus.

The score is the log importance weight of Xie et al., "Data selection for language models via
importance resampling" (2023), divided by the number of n-grams. It is compared with a threshold
rather than used for sampling, so the result for each document is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.frames import nest_row, documents

_COUNT_SCHEMA = "bucket long, raw long, good long"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_STARTS_WORD_CHARACTER = bytes(
    texts.NON_WHITESPACE_TABLE[b] and b >> 6 != 0b10 for b in range(256)
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model parameters for the quality filter.

    Attributes:
        min_words: Minimum word count required by the base rules.
        max_repeat_percent: Maximum percentage of words in repeated windows under the base rules.
        repeat_window: Window length, in words, for detecting repetition.
        min_log_ratio: Minimum mean log-likelihood ratio per n-gram, in nats, to keep a document. At
            0 a document fits both models equally well; the margin allows for noise in short texts.
        buckets: Number of hash buckets for unigrams and bigrams.
        prior: Smoothing count added to each bucket of both models after scaling to the same total.
        max_trusted: Maximum number of trusted ids used to fit the target model. If there are more,
            those with the lowest hashes are sampled. The raw model always uses every document.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    min_log_ratio: float = -0.5
    buckets: int = 1 << 18
    prior: float = 1.0
    max_trusted: int = 200_000


def assess_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and filter flags. `trusted_ids` lists known-good `doc_id` values.

    Each output row has `row` (the input columns, nested in a struct to avoid name collisions) and:

    - `n_words`: words delimited by ASCII whitespace, and `word_chars`: the code points in them;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words in windows that occur at least twice in the text;
    - `log_ratio`: the score, over unigrams and bigrams of words and punctuation marks;
    - `base_failed`: whether the text has too few words or too much repetition;
    - `kept`: whether it passes the base rules and its score is at least the threshold.

    A null or empty text has zero counts and a null score, and is not kept. Duplicate rows are each
    counted and scored. Null, duplicate and unknown trusted ids are tolerated; with no trusted
    documents, all scores are 0 and only the base rules apply. Empty input returns no rows.
    """
    metrics = _quality_metrics_udf(compute_log_ratios(docs, trusted_ids, rules), rules)
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    meets_threshold = (F.col("log_ratio") >= rules.min_log_ratio).eqNullSafe(True)
    return (
        nest_row(docs, metrics.alias("measures"))
        .select("row", "measures.*")
        .withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & meets_threshold)
    )


def compute_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> np.ndarray:
    """Return each bucket's log ratio of its probability in trusted text to that in all documents.

    Raw counts are scaled to the trusted total so that the prior has equal weight in both models.
    A bucket with few observations therefore scores near 0.
    """
    trusted_sample = (
        trusted_ids.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(rules.max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    counts = (
        documents(docs)
        .join(F.broadcast(trusted_sample), "doc_id", "left")
        .mapInArrow(
            lambda batches: _count_buckets(batches, rules.buckets), _COUNT_SCHEMA
        )
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
        .toArrow()
    )
    bucket_ids, raw_counts, trusted_counts = (
        column.to_numpy() for column in counts.columns
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(rules.buckets)
    log_ratios[bucket_ids] = np.log(
        (trusted_counts + rules.prior) / (expected_counts + rules.prior)
    )
    return log_ratios


def _ngram_buckets(text: RaggedArray, n_buckets: int) -> list[RaggedArray]:
    """Return the hash buckets of each text's unigrams and bigrams, as two arrays."""
    unigrams = texts.split(text, texts.WORD_AND_PUNCTUATION_TABLE).hashes()
    bigrams = RaggedArray(arrays.rolling_hashes(unigrams.values, 2), unigrams.offsets)
    return [
        RaggedArray(
            ((ngrams.values >> 32) * n_buckets >> 32).astype(np.int64), ngrams.offsets
        )
        for ngrams in (unigrams, bigrams.where(bigrams.fits(2)))
    ]


def _count_buckets(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    raw_counts, trusted_counts = np.zeros((2, n_buckets), np.int64)
    for batch in texts.split_batches(batches):
        is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
        for ngrams in _ngram_buckets(texts.to_utf8_bytes(batch["text"]), n_buckets):
            raw_counts += np.bincount(ngrams.values, minlength=n_buckets)
            trusted_counts += np.bincount(
                ngrams.values[np.repeat(is_trusted, ngrams.lengths)],
                minlength=n_buckets,
            )
    nonempty = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty,
            "raw": raw_counts[nonempty],
            "good": trusted_counts[nonempty],
        }
    )


def _quality_metrics_udf(log_ratios: np.ndarray, rules: QualityRules) -> Column:
    def compute_text_metrics(column: pa.Array) -> pa.Array:
        batches = texts.split_batches([pa.record_batch({"text": column})])
        metrics = [
            _compute_metrics(texts.to_utf8_bytes(batch["text"]), log_ratios, rules)
            for batch in batches
        ]
        return pa.concat_batches(metrics).to_struct_array()

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return F.arrow_udf(compute_text_metrics, _METRICS_SCHEMA).asNondeterministic()(
        F.col("text").cast("string")
    )


def _compute_metrics(
    text: RaggedArray, log_ratios: np.ndarray, rules: QualityRules
) -> pa.RecordBatch:
    words = texts.split(text, texts.NON_WHITESPACE_TABLE)
    ngram_buckets = _ngram_buckets(text, rules.buckets)
    ngram_counts = sum(ngrams.lengths for ngrams in ngram_buckets)
    log_ratio_sums = sum(
        RaggedArray(log_ratios[ngrams.values], ngrams.offsets).sums()
        for ngrams in ngram_buckets
    )
    return pa.record_batch(
        {
            "n_words": words.counts,
            "word_chars": RaggedArray(
                texts.classify_bytes(text, _STARTS_WORD_CHARACTER), text.offsets
            ).sums(),
            "n_symbols": text.count_per_row(
                texts.classify_bytes(text, _IS_SYMBOL).view(bool)
            ),
            "n_dup_lines": _count_duplicate_lines(words),
            "n_repeat_words": _count_repeated_words(
                words.hashes(), rules.repeat_window
            ),
            "log_ratio": pa.array(
                log_ratio_sums / np.maximum(ngram_counts, 1), mask=ngram_counts == 0
            ),
        }
    )


def _count_duplicate_lines(words: texts.Words) -> np.ndarray:
    lines = texts.split(words.text, texts.NON_NEWLINE_TABLE)
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    codes = lines.codes()[0].where(first_word < end_word)
    return codes.count_per_row(
        ~arrays.run_start_mask(np.sort(codes.row_numbers() << 32 | codes.values))
    )


def _count_repeated_words(words: RaggedArray, width: int) -> np.ndarray:
    starts = np.flatnonzero(words.fits(width))
    row_salted_hashes = arrays.rolling_hashes(
        words.values, width
    ) + words.row_numbers().astype(np.uint64)
    _, window_ids, counts = np.unique(
        row_salted_hashes[starts], return_inverse=True, return_counts=True
    )
    starts = starts[counts[window_ids] > 1]
    covered = np.zeros(len(words.values), bool)
    for offset in range(width):
        covered[starts + offset] = True
    return words.count_per_row(covered)
