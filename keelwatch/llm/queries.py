"""Convenience wrappers that run each corpus operator on all documents in a folder of tables.

Each returns a compact per-document report, with digests in place of text. Call the underlying
operators to get the full texts, spans and ids. Where a report can be expressed in SQL, `sql/` has
an independent DuckDB query of the same name that the tests use as a reference.
"""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.alignment import align_tokenizers
from keelwatch.llm.boilerplate import remove_boilerplate
from keelwatch.llm.decontamination import detect_contamination
from keelwatch.llm.frames import stage
from keelwatch.llm.jaccard import cluster_by_similarity
from keelwatch.llm.licenses import scan_licenses
from keelwatch.llm.lm_scoring import cross_entropy_difference
from keelwatch.llm.packing import pack_documents
from keelwatch.llm.quality import assess_quality
from keelwatch.llm.sharding import assign_shards
from keelwatch.llm.simhash import cluster_fingerprints, compute_fingerprints
from keelwatch.llm.substrings import remove_repeated_words
from keelwatch.llm.suffixes import remove_repeated_bytes
from keelwatch.llm.vector_codes import compress_vectors
from keelwatch.operators.lookup import join_dimension
from keelwatch.sources.scratch import cleanup_unreferenced

SQL_FOLDER = Path(__file__).parent / "sql"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings`, `labels` or `benchmark` table from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of documents labelled as both high quality and non-toxic."""
    return (
        read_table(spark, folder, "labels")
        .where("quality = 1 AND toxic = 0")
        .select("doc_id")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over 4-word shingles."""
    clusters = cluster_by_similarity(
        read_table(spark, folder, "documents"), 4, 0.85, count_links=False
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear on more than 2% of a source's pages and on at least two pages."""
    pages = remove_boilerplate(
        read_table(spark, folder, "documents"), "source", 0.02, min_pages=2
    )
    return pages.select("row.doc_id", "row.source", "n_lines", "n_removed", "kept_text")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and report each segment's position."""
    segments = pack_documents(read_table(spark, folder, "documents"), 1024)
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and summarize the result."""
    return remove_repeated_words(read_table(spark, folder, "documents"), 13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"), 50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licences each document names or quotes, and the similarity of its best match."""

    def format_labels(labels: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["base"])
    ).select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and the items it matches."""
    contamination = detect_contamination(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        _array_size("near_items").alias("n_near_items"),
    )


def best_fit_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, folder, "documents"), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy under the trusted model minus the corpus model."""
    docs = read_table(spark, folder, "documents")
    return cross_entropy_difference(docs, read_trusted_ids(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, log-likelihood ratio and filter result."""
    assessed = assess_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "row.doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


@cleanup_unreferenced
def vector_code_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each embedding to eight codebook indices and report per-row and per-label error."""
    compressed = compress_vectors(
        read_table(spark, folder, "embeddings"), 8, 16, 6, keep=["vec_id", "label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    label_key = F.struct("row.label").alias("label")
    codes = stage(
        compressed.codes.select("row.vec_id", label_key, "code", "error"), "codes"
    )
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, compressed.codebooks.flat)).encode()).hexdigest()
    return join_dimension(codes, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its links are."""
    aligned = align_tokenizers(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups", digest).withColumnRenamed(
        "groups", "groups_sha256"
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SimHashes over 3-word shingles and cluster them within a Hamming distance of 3."""
    clusters = cluster_fingerprints(
        compute_fingerprints(read_table(spark, folder, "documents"), 3), 3
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("long")
