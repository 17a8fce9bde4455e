"""Spark session options that the jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Maximum number of IDs in an IN filter pushed down to Parquet for row group and page skipping.
MAX_PUSHDOWN_VALUES = 200

REQUIRED_OPTIONS = {
    # Fetch dates, load windows and timestamps without an offset are all in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value of a duplicate JSON key instead of treating the record as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Tuning defaults that do not affect results. Values already set on the session take precedence.
PREFERRED_OPTIONS = {
    # This is also the minimum input split size. At the default 4 MB, a split of compressed JSON
    # would keep one core busy for seconds while the others idle.
    "spark.sql.files.openCostInBytes": "256k",
    # Spark estimates table size from file size when planning broadcast joins. These feeds compress
    # so well that millions of records would otherwise fall under the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Time series tables are partitioned by day. For a few months of partitions, launching a
    # parallel listing job takes longer than listing them on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Longer IN lists are pushed down only as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
}

# Additional defaults for jobs that use a store. They keep task memory bounded as the fleet grows.
STORE_OPTIONS = {
    # Shuffle partitions are coalesced or split to this compressed size. At the default 64 MB, the
    # pre-write sort holds two million readings, and each bucket is written by a single core.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Use a shuffled hash join when every build-side partition is within that size at runtime. The
    # other side is then streamed, instead of each task sorting all the records of its vessels.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}

# Static options that only affect performance and must be set before the session starts.
STARTUP_OPTIONS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the required options and any unset preferred or extra defaults; return the session."""
    for name, value in REQUIRED_OPTIONS.items():
        spark.conf.set(name, value)
    for name, value in {**PREFERRED_OPTIONS, **(extra_defaults or {})}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def start_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured for the jobs. `options` holds extra Spark properties."""
    builder = SparkSession.builder.appName("keelwatch")
    return configure(
        builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    )
