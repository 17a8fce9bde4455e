"""Test the size of Arrow batches sent to Python workers and staging's effect on session config."""

from __future__ import annotations

import pyarrow as pa

from keelwatch.concurrency import map_parallel
from keelwatch.llm.frames import documents, stage


def test_arrow_batch_size_is_bounded_for_long_documents(spark):
    docs_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "repeat('ab', 50000) AS text"
    )

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    batch_sizes = [
        size
        for (size,) in documents(docs_df)
        .mapInArrow(measure_batch_sizes, "size long")
        .collect()
    ]
    assert sum(batch_sizes) > 30_000_000
    assert max(batch_sizes) < 3_000_000


def test_concurrent_staging_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    map_parallel(
        spark, lambda exponent: stage(spark.range(10**exponent), "numbers"), range(6)
    )
    assert spark.conf.get(config_key) == original_value
