"""Cluster documents by Jaccard similarity of their word shingles, with an exact prefix-tree join.

1. Shingles are counted across the corpus and ordered globally by ascending frequency. Similar sets
   share a shingle among their first few, the *prefix* (Bayardo, Ma and Srikant, 2007). A document
   whose prefix has only shingles unique to it cannot match any other.
2. Sets of equal size that differ only in unique shingles would take the same path through the trie,
   so they collapse into one *equivalence class*. Exact duplicates and documents filled in from the
   same template are therefore never compared pairwise.
3. Each class gets one routing key (`route`) per document that holds the first occurrence of one of
   its prefix shingles. Sets that share such a shingle are co-located, yet a near-duplicate is
   shuffled once rather than once per shingle.
4. A route that is too large for one task is split into blocks, and each pair of blocks is a *tile*.
   `prefix_tree` joins each tile, which emits a link count and a group per set instead of pairs.
5. The groups from all tiles are merged into connected components.

Counting the links among `n` similar classes takes quadratic time. Finding their component does not:
when counts are not requested, each block is first joined with just one other, and the sets that
this connects are not compared with each other again.

Shingles are compared by 57 bits of their hash. Two texts of 20,000 words have a collision
probability of about three in a billion.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm import arrays, texts
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.chunks import CHUNK_BYTES, ChunkedDocuments
from keelwatch.llm.frames import nest_row, row_key, stage
from keelwatch.llm.prefix_tree import TokenSets, find_similar_sets
from keelwatch.llm.tally import ChunkCounts, Tally, GlobalCounts, encode_address
from keelwatch.operators.frames import union_all
from keelwatch.operators.graph import find_connected_components
from keelwatch.operators.lookup import join_dimension
from keelwatch.sources.scratch import cleanup_unreferenced

_PROFILE_SCHEMA = (
    "place long, doc_id long, row_key string, n_shingles long, "
    "digest binary, links_within boolean, routes array<long>, tokens array<long>"
)
_LINK_SCHEMA = "node long, group long, n_links long"
_HASH_BITS = 57
_MIN_WEIGHT = 512


@cleanup_unreferenced
def cluster_by_similarity(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    block_tokens: int = 1 << 19,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its connected component), `is_first` (true for one row per component, which has that smallest
    id), `row_key` and, if `count_links` is set, `n_links` (the number of other rows similar to it).

    A null text, or one without words, has no shingles and no links. Duplicate rows are linked like
    any other identical texts. Rows with a null id are linked too, but never supply the component
    id: a component of only such rows has a null `component_id`. Other columns are ignored, and
    empty input produces no rows. `block_tokens` and `chunk_bytes` control memory use per task and
    do not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    profiles = stage(
        _build_profiles(ChunkedDocuments(docs, chunk_bytes), shingle_words, ratio),
        "shingle-sets",
    )
    classes = stage(
        profiles.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("place").alias("node"), F.count("*").alias("copies")),
        "shingle-classes",
    )
    routed_classes = _RoutedClasses(profiles, classes, ratio, block_tokens)
    components = (
        routed_classes.roots_and_links() if count_links else routed_classes.roots()
    )
    linked_classes = classes.join(components, "node", "left")

    rows = profiles.drop("routes", "tokens")
    members = join_dimension(
        rows.where("digest IS NOT NULL"), linked_classes, "digest", "inner"
    )
    root = F.expr("coalesce(root, IF(links_within, node, place))")
    members = stage(members.withColumn("root", root), "shingle-members")
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "place")
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("first"))
    n_links_expr = (
        "coalesce(IF(links_within, copies - 1, 0), 0) + coalesce(n_links, 0) AS n_links"
    )
    return (
        join_dimension(members, representatives, "root", "inner")
        .unionByName(rows.where("digest IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(first.place = place, true) AS is_first",
            "row_key",
            *([n_links_expr] if count_links else []),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each cluster from `cluster_by_similarity`, with all its columns.

    Rows with the same id and text are deduplicated, even if the text has no words.
    """
    representatives = cluster_by_similarity(
        docs, shingle_words, threshold, count_links=False
    ).where("is_first")
    dedup_window = Window.partitionBy("row_key").orderBy(F.xxhash64(F.to_json("row")))
    return (
        nest_row(docs, row_key())
        .join(representatives, "row_key", "left_semi")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where("repeat = 1")
        .select("row.*")
    )


def _build_profiles(
    chunks: ChunkedDocuments, shingle_words: int, threshold: Fraction
) -> DataFrame:
    # Short keys are safe: overcounting a few shingles only moves them later in the global order.
    tally = Tally(chunks.count, short_keys=True)

    def profile_chunk(chunk, docs, replies):
        shingles = _ChunkShingles(docs, shingle_words)
        return shingles.profiles(
            chunk, tally.totals(chunk, shingles.counts, replies), threshold
        )

    replies = tally.replies(
        chunks, lambda _, docs: _ChunkShingles(docs, shingle_words).counts
    )
    return chunks.apply(profile_chunk, _PROFILE_SCHEMA, replies)


class _ChunkShingles:
    """The shingle sets of one chunk, dictionary-encoded as indices into its distinct shingles."""

    def __init__(self, docs: pa.Table, shingle_words: int) -> None:
        words = texts.split(
            texts.lower(texts.to_utf8_bytes(docs["text"])), texts.NON_WHITESPACE_TABLE
        ).hashes()
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        shingles = RaggedArray(
            arrays.rolling_hashes(padded, shingle_words),
            arrays.lengths_to_offsets(words.lengths + pad_lengths),
        )
        shingles = shingles.where(shingles.fits(shingle_words))
        keys, codes = np.unique(arrays.mix64(shingles.values), return_inverse=True)

        pairs = np.sort(shingles.row_numbers() << 32 | codes)
        rows, codes = np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)
        first_rows = np.full(len(keys), len(docs))
        np.minimum.at(first_rows, codes, rows)
        self._docs = docs
        self._sets = RaggedArray(codes, np.searchsorted(rows, np.arange(len(docs) + 1)))
        self.counts = ChunkCounts(keys, [np.bincount(codes)], first_rows)

    def profiles(
        self, chunk: int, totals: GlobalCounts, threshold: Fraction
    ) -> pa.Table:
        """Return each row's set size and, if it can match another row, the digest of its class.

        `links_within` indicates whether two sets in that class are similar to each other. `routes`
        and `tokens` are populated only for the first row of each class in the chunk.
        """
        (frequency,) = totals.counts
        frequency_bucket = np.minimum(np.ceil(2 * np.log2(frequency)), 63).astype(
            np.int64
        )
        sort_keys = frequency_bucket << _HASH_BITS | (
            self.counts.keys >> 64 - _HASH_BITS
        ).astype(np.int64)
        sizes = self._sets.lengths
        addresses = encode_address(chunk, np.arange(len(sizes)))
        shared = self._sets.where(frequency[self._sets.values] > 1)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.where(sizes > 0, shared.lengths - min_overlap + 1, 0)
        union_sizes = 2 * sizes - shared.lengths
        links_within = (
            shared.lengths * threshold.denominator >= union_sizes * threshold.numerator
        )

        digests, routes, tokens = ([None] * len(sizes) for _ in range(3))
        seen = set()
        for row in np.flatnonzero(prefix_lengths > 0):
            codes = shared.row(row)
            codes = codes[np.argsort(sort_keys[codes])]
            digests[row] = xxhash.xxh3_128_digest(
                np.append(sort_keys[codes], sizes[row])
            )
            if digests[row] not in seen:
                seen.add(digests[row])
                routes[row] = np.unique(totals.origins[codes[: prefix_lengths[row]]])
                tokens[row] = sort_keys[codes]
        return pa.table(
            {
                "place": addresses,
                "doc_id": self._docs["doc_id"],
                "row_key": self._docs["row_key"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "links_within": links_within,
                "routes": pa.array(routes, pa.list_(pa.int64())),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
            }
        )


class _RoutedClasses:
    """Equivalence classes exploded by route. A class's id, `node`, is its first row's address."""

    def __init__(
        self,
        profiles: DataFrame,
        classes: DataFrame,
        threshold: Fraction,
        block_tokens: int,
    ) -> None:
        self._threshold = threshold
        self._block_tokens = block_tokens
        self._sets = profiles.where("routes IS NOT NULL").selectExpr(
            "place AS node", "n_shingles", "routes", "tokens"
        )
        self._trips = self._sets.join(classes, "node").select(
            "node", "copies", "n_shingles", F.explode("routes").alias("route")
        )

    def roots_and_links(self) -> DataFrame:
        """Like `roots`, plus `n_links`: how many rows of other classes each row is linked to."""
        return _merged(
            self._links(self._in_blocks(self._trips), "sequence(0, blocks - 1)")
        )

    def roots(self) -> DataFrame:
        """Return the `root` of each linked class: the smallest node in its connected component."""
        routed = stage(self._in_blocks(self._trips), "shingle-trips")
        links = self._links(
            routed, "IF(block = 0, sequence(0, blocks - 1), array(0, block))"
        )
        roots = _find_component_roots(links)
        skewed = routed.where("blocks > 2").select(self._trips.columns)
        if skewed.isEmpty():
            return roots

        skewed = skewed.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        component_sizes = skewed.groupBy("route", "root").count()
        core_roots = component_sizes.groupBy("route").agg(
            F.max(F.struct("count", "root")).root.alias("core")
        )
        skewed = stage(join_dimension(skewed, core_roots, "route"), "crowded-trips")
        non_core = self._in_blocks(skewed.where("root <> core"), least_sets=1)
        # The core (a route's largest component so far) gets negative block ids, so its blocks are
        # joined with all non-core blocks but not with each other.
        core = self._in_blocks(skewed.where("root = core"), least_sets=1).drop("blocks")
        core = join_dimension(
            core, non_core.select("route", "blocks").distinct(), "route", "inner"
        )
        core = core.withColumn("block", -1 - F.col("block"))
        non_core = join_dimension(
            non_core, core.groupBy("route").agg(F.min("block").alias("lowest")), "route"
        )
        extra_links = self._links(
            union_all([non_core, core]), "sequence(coalesce(lowest, 0), blocks - 1)"
        )
        return _find_component_roots(links.unionByName(extra_links))

    def _in_blocks(self, routed: DataFrame, least_sets: int = 2) -> DataFrame:
        """Add each route's block count (`blocks`) and hash each row into a `block`.

        Routes with fewer than `least_sets` sets are dropped.
        """
        weight = F.least(
            F.greatest("n_shingles", F.lit(_MIN_WEIGHT)), F.lit(self._block_tokens)
        )
        n_blocks = F.ceil(F.sum(weight) / self._block_tokens).alias("blocks")
        route_stats = routed.groupBy("route").agg(F.count("*").alias("sets"), n_blocks)
        eligible = join_dimension(
            routed, route_stats.where(F.col("sets") >= least_sets), "route", "inner"
        )
        return eligible.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))

    def _links(self, routed: DataFrame, other_blocks_expr: str) -> DataFrame:
        """Join each block with the blocks listed by the SQL expression `other_blocks_expr`."""
        threshold = self._threshold
        return stage(
            routed.withColumn("other", F.explode(F.expr(other_blocks_expr)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .select("node", "copies", "route", "block", "low", "high")
            .join(self._sets, "node")
            .groupBy("route", "low", "high")
            .applyInArrow(lambda tile: _join_tile(tile, threshold), _LINK_SCHEMA),
            "shingle-links",
        )


def _merged(links: DataFrame) -> DataFrame:
    """Merge the per-tile results into each class's total `n_links` and component `root`."""
    totals = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_roots = totals.join(
        find_connected_components(links, "node", "group"), "node", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "node"))


def _find_component_roots(links: DataFrame) -> DataFrame:
    return _merged(links).drop("n_links")


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the link count of each linked class in a tile, and the smallest node in its group.

    Classes that share several routes are linked only on the lowest one, to avoid double counting.
    """
    route, low, high = (tile[name][0].as_py() for name in ("route", "low", "high"))
    tile = tile.sort_by("node")
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    build_rows = np.flatnonzero(blocks == low)
    probe_rows = np.flatnonzero(blocks == high)
    routes = arrays.from_lists(tile["routes"])
    earlier_routes = routes.where(routes.values < route)

    def get_token_sets(rows: np.ndarray) -> TokenSets:
        block = tile.take(rows)
        return TokenSets(
            arrays.from_lists(block["tokens"]), block["n_shingles"].to_numpy()
        )

    groups = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for build_idx, probe_indices in find_similar_sets(
        get_token_sets(build_rows), get_token_sets(probe_rows), threshold
    ):
        row = build_rows[build_idx]
        neighbors = probe_rows[probe_indices]
        if low == high:
            neighbors = neighbors[neighbors < row]
        if len(neighbors) and len(earlier_routes.row(row)):
            n_shared_routes = earlier_routes.count_per_row(
                np.isin(earlier_routes.values, earlier_routes.row(row))
            )
            neighbors = neighbors[n_shared_routes[neighbors] == 0]
        if len(neighbors):
            n_links[row] += copies[neighbors].sum()
            n_links[neighbors] += copies[row]
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[groups[neighbors]] = merge_mask[groups[row]] = True
            groups[merge_mask[groups]] = merge_mask.argmax()
    links = pa.table(
        {"node": tile["node"], "group": tile["node"].take(groups), "n_links": n_links}
    )
    return links.filter(pc.field("n_links") > 0)
