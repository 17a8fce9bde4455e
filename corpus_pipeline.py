"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. See `keelwatch.llm` for how each operator handles
nulls, ties, duplicate rows and very long texts. Every stage returns an empty result for an empty
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.boilerplate import remove_boilerplate
from keelwatch.llm.decontamination import drop_contaminated
from keelwatch.llm.frames import stage
from keelwatch.llm.jaccard import drop_near_duplicates
from keelwatch.llm.packing import pack_documents
from keelwatch.llm.quality import assess_quality
from keelwatch.llm.queries import read_table, read_trusted_ids
from keelwatch.sources.scratch import cleanup_intermediates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, such as those with null or empty text."""
    return (
        assess_quality(docs, read_trusted_ids(spark, sf_dir))
        .where("kept")
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    A line is removed if it appears on more than 2% of a source's pages and on at least five, since
    fewer pages can share short lines by chance. Exact duplicates, near-duplicates and repeated rows
    keep their body text however often they occur, so the next stage can retain one of them.
    `n_chars` is recomputed for documents that lose a line. All other documents are unchanged.
    """
    is_modified = F.col("n_removed") > 0
    text = F.col("kept_text")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length(text)).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    cleaned = remove_boilerplate(
        docs, "source", max_share=0.02, min_pages=5, spare_copies=True
    )
    return (
        cleaned.where(~is_modified | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and return each chunk's token ids and position in a sequence (max 1024 tokens)."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, clean, deduplicate, decontaminate and pack the documents in `sf_dir`.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back by the next
    stage. Only the final stage's output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with cleanup_intermediates():
        for name, transform in STAGES:
            with cleanup_intermediates():
                docs = stage(transform(spark, docs, sf_dir), name)
    return docs
