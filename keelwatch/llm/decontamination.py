"""Find benchmark passages in training documents using a positional inverted index.

No Python runs on the executors. The index is a materialized table of postings. A phrase search
begins with the rarest term, whose few postings give the candidate start positions; the other terms
are probed only at those candidates. This avoids join explosion on common terms or large benchmarks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    nest_row,
    broadcast_if_small,
    documents,
    row_key,
    stage,
)
from keelwatch.sources.scratch import cleanup_unreferenced

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_END_SENTINEL = ""


class PositionalIndex:
    """The postings (`term`, `doc`, `position`) of a corpus, materialized in shared scratch storage.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. `doc`
    is a surrogate key for the input row. Each document ends with a sentinel posting (the empty
    term) that carries its `doc_id` and `row_key`. Intermediate results larger than
    `broadcast_bytes` are shuffled instead of broadcast.
    """

    def __init__(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
    ) -> None:
        # These keys only link postings written by the same task, so a retry can safely change them.
        surrogate_key = F.monotonically_increasing_id().alias("doc")
        keyed_docs = documents(docs).select("*", row_key(), surrogate_key)
        words = keyed_docs.select(
            "*", F.posexplode(_words("text")).alias("position", "word")
        )
        identity = F.when(
            F.col("word") == _END_SENTINEL, F.struct("doc_id", "row_key")
        ).alias("identity")
        self.postings = stage(
            words.select(_normalize_term("word"), "doc", "position", identity),
            "postings",
        )
        self._broadcast_bytes = broadcast_bytes

    def documents(self) -> DataFrame:
        """Return the `doc`, `doc_id`, `row_key` and `n_words` of each indexed row."""
        sentinels = self.postings.where("identity IS NOT NULL")
        return sentinels.select(
            "doc", "identity.*", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for phrases, each given as a unique `phrase` id and its `terms`.

        A match contains the terms in order, with at most `slop` intervening words in total. Returns
        `doc`, `phrase`, `start` and `end` (half-open word offsets) and `gaps` (the number of
        intervening words). Only the shortest match is returned for each occurrence of the rarest
        term.
        """
        terms = self._by_rarity(phrases)
        rare_postings = self._postings_of(terms.where("rank <= 2").select("term"))
        rare_postings = stage(rare_postings, "rare-postings")
        candidates = rare_postings.join(
            self._small(terms.where("rank = 1")), "term"
        ).select(
            "doc",
            "phrase",
            "length",
            (F.col("position") - F.col("offset")).alias("origin"),
        )
        second_term_hits = self._probe(
            candidates, terms.where("rank = least(2, length)"), rare_postings, slop
        )
        candidates = stage(
            second_term_hits.select(candidates.columns).distinct(), "phrase-starts"
        )

        candidate_postings = self._postings_of(
            candidates.select("doc"), terms.select("term")
        )
        term_hits = (
            self._probe(candidates, terms, candidate_postings, slop)
            .groupBy(*candidates.columns, "pivot")
            .agg(F.collect_list(F.struct("offset", "drift")).alias("found"))
            .where("size(found) >= length")
        )
        slop_before = _min_slop(F.sequence("pivot", F.lit(0), F.lit(-1)))
        slop_after = _min_slop(F.sequence("pivot", F.col("length") - 1))
        return (
            term_hits.withColumns({"before": slop_before, "after": slop_after})
            .where(F.col("before") + F.col("after") <= slop)
            .selectExpr(
                "doc",
                "phrase",
                "origin - before AS start",
                "origin + length + after AS end",
                "before + after AS gaps",
            )
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by rarity, adding `rank` and `pivot` (the rarest term's offset)."""
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        frequencies = self._postings_of(terms.select("term")).groupBy("term").count()
        rarity_window = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked = terms.join(frequencies, "term", "left").withColumns(
            {
                "rank": F.row_number().over(rarity_window),
                "pivot": F.first("offset").over(rarity_window),
                "least": F.first("count").over(rarity_window),
            }
        )
        return stage(ranked.where("least > 0").drop("count", "least"), "phrase-terms")

    def _postings_of(self, *filters: DataFrame) -> DataFrame:
        """Semi-join the postings with each filter, using the filter's columns as the join keys."""
        postings = self.postings.drop("identity")
        for filter_df in filters:
            keys = self._small(stage(filter_df.distinct(), "wanted-postings"))
            postings = postings.join(keys, filter_df.columns, "left_semi")
        return postings

    def _probe(
        self, candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
    ) -> DataFrame:
        """Look up each term at its expected position, or up to `slop` further from the pivot."""
        direction = F.signum(F.col("offset") - F.col("pivot")).cast("int")
        return (
            candidates.join(self._small(terms.drop("length")), "phrase")
            .withColumn(
                "drift", F.explode(F.sequence(F.lit(0), slop * F.abs(direction)))
            )
            .withColumn(
                "position",
                F.col("origin") + F.col("offset") + direction * F.col("drift"),
            )
            .join(postings, ["doc", "position", "term"])
        )

    def _small(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self._broadcast_bytes)


@cleanup_unreferenced
def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 1,
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with `benchmark` (`item_id`, `text`).

    Items are matched in windows of `window_words` consecutive words; a shorter item is one window.

    Returns one row per input row, with `doc_id`, `row_key`, `n_words`, `n_hit` (the number of words
    covered by exact matches), `items` (the ids of items with an exact match, as sorted strings),
    `contaminated` (whether there is any exact match) and `near_items` (the ids of items that match
    only with up to `slop` intervening words).

    Null or empty text has no words: such a document is clean, and such an item matches nothing. An
    item with a null id counts as contamination but is not listed. Duplicate items count once. Each
    row is evaluated on its own text, even if its id is null or duplicated. Other columns are
    ignored. An empty corpus returns no rows, and an empty benchmark marks every document clean.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive, and slop not negative")
    index = PositionalIndex(docs, broadcast_bytes)
    windows = stage(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    matches = stage(
        index.search(windows.select("phrase", "terms").distinct(), slop), "matches"
    )

    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.col("end") - F.greatest("start", F.max("end").over(preceding_rows))
    hit_counts = (
        matches.where("gaps = 0")
        .withColumn("new_words", F.greatest(new_words, F.lit(0)))
        .groupBy("doc")
        .agg(F.sum("new_words").alias("n_hit"))
    )
    matched_items = (
        matches.groupBy("doc", "phrase")
        .agg(F.min("gaps").alias("gaps"))
        .join(broadcast_if_small(windows.drop("terms"), broadcast_bytes), "phrase")
        .groupBy("doc")
        .agg(
            F.expr("collect_set(item) FILTER (WHERE gaps = 0) AS exact"),
            F.expr("collect_set(item) AS near"),
        )
    )
    return (
        index.documents()
        .join(hit_counts, "doc", "left")
        .join(matched_items, "doc", "left")
        .selectExpr(
            "doc_id",
            "row_key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "array_sort(coalesce(exact, array())) AS items",
            "n_hit IS NOT NULL AS contaminated",
            "array_sort(coalesce(array_except(near, exact), array())) AS near_items",
        )
    )


@cleanup_unreferenced
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows in which `detect_contamination` finds an exact match, preserving all columns."""
    contaminated = detect_contamination(docs, benchmark, window_words, slop=0).where(
        "contaminated"
    )
    keys = broadcast_if_small(
        stage(contaminated.select("row_key").distinct(), "contaminated")
    )
    return nest_row(docs, row_key()).join(keys, "row_key", "left_anti").select("row.*")


def _words(text_col: str) -> Column:
    """Tokenize a text column into words, followed by the empty-string end sentinel."""
    padded = F.concat(
        F.lit(" "), F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(" ")
    )
    return F.slice(F.split(padded, _SEPARATOR_PATTERN), 2, 2**31 - 2)


def _normalize_term(word: Column | str) -> Column:
    """Lowercase only A to Z. `lower` is much faster, but is only equivalent for ASCII words."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(translated).alias("term")


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each `item`'s distinct sliding windows as `terms`, hashed into a `phrase` id."""
    words = F.transform(F.array_remove(_words("text"), _END_SENTINEL), _normalize_term)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (
        benchmark.select(
            F.col("item_id").cast("string").alias("item"), words.alias("words")
        )
        .where("size(words) > 0")
        .withColumn("start", F.explode(starts))
        .select("item", F.slice("words", F.col("start"), width).alias("terms"))
        .distinct()
        .withColumn("phrase", F.unhex(F.md5(F.array_join("terms", " "))))
    )


def _min_slop(offsets: Column) -> Column:
    """Return the minimum slop needed to match the terms at `offsets` in order, or null if none."""

    def next_drift(drift: Column, offset: Column) -> Column:
        hits = F.filter(
            "found", lambda hit: (hit.offset == offset) & (hit.drift >= drift)
        )
        return F.array_min(hits["drift"])

    return F.aggregate(offsets, F.lit(0), next_drift)
