"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.session import configure
from keelwatch.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 16 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session count of threads that rely on this module having enabled `_SHUFFLE_CLEANUP_CONF`.
_cleanup_ref_counts = Counter()
_cleanup_lock = Lock()


def documents(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, and apply the session config that operators expect."""
    conf = configure(docs.sparkSession).conf
    # A default Arrow batch is tens of megabytes of text, held off-heap by both the JVM and Python.
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key() -> Column:
    """Build a non-null key that is equal only for rows with the same id and text."""
    text_hash = F.hex(F.xxhash64(F.col("text").cast("string")))
    return F.concat_ws("/", text_hash, F.col("doc_id").cast("long")).alias("row_key")


def nest_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and append `columns`."""
    return docs.select(F.struct("*").alias("row"), *columns)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and delete the shuffle files it produced.

    Otherwise Spark keeps those files until the next garbage collection, alongside the next phase's.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether a staged DataFrame is at most `max_bytes` when serialized as JSON."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a staged DataFrame within `max_bytes`. Larger ones are shuffled."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session until the last concurrent context exits."""
    with _cleanup_lock:
        is_overridden = (
            bool(_cleanup_ref_counts[spark])
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
        )
        _cleanup_ref_counts[spark] += is_overridden
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= is_overridden
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, not is_overridden)
