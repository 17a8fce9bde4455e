"""Hash-partition a corpus into chunks of a few megabytes for multi-pass operators.

Documents are assigned to chunks by a hash of their id and text, so duplicates and sources are
distributed evenly. Row order within a chunk is deterministic, so a later pass or a task retry can
refer to a position in a chunk by index alone. All passes of a query reuse one shuffle of the text.

Rows with the same id and text have the same hash. If the duplicates of one row would overflow a
chunk, every row gets a unique number that is hashed instead. The numbers are materialized so that
they are stable across retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.frames import documents, row_key, stage
from keelwatch.operators.frames import union_all

CHUNK_BYTES = 4 << 20

_ROW_BYTES = 32
_ROW_ORDER = [("doc_id", "ascending"), ("text", "ascending")]


class ChunkedDocuments:
    """Documents split into `count` chunks. `rows` has `chunk`, `doc_id`, `text` and `row_key`."""

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> None:
        docs = documents(docs)
        partition_hash = F.xxhash64("doc_id", "text")
        row_size = (F.zeroifnull(F.octet_length("text")) + _ROW_BYTES).alias("size")
        total_bytes, max_duplicate_bytes = (
            docs.groupBy(partition_hash, row_size)
            .count()
            .selectExpr(
                "coalesce(sum(size * count), 1)", "coalesce(max(size * (count - 1)), 0)"
            )
            .first()
        )
        if max_duplicate_bytes > chunk_bytes:
            docs = stage(
                docs.withColumn("number", F.monotonically_increasing_id()), "numbered"
            )
            partition_hash = F.xxhash64("number")
        self.count = math.ceil(total_bytes / chunk_bytes)
        chunk_id = F.pmod(partition_hash, F.lit(self.count))
        self.rows = docs.select(chunk_id.alias("chunk"), "doc_id", "text", row_key())

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call `func(chunk_id, docs, *side_tables)` with the rows belonging to each chunk.

        Each DataFrame in `side_inputs` must have a `chunk` column, which is used as the cogroup key.
        """
        side_columns = [df.columns for df in side_inputs]

        def process_chunk(key, docs, side_rows):
            side_tables = [
                side_rows.filter(pc.field("note") == index).select(columns)
                for index, columns in enumerate(side_columns)
            ]
            return func(key[0].as_py(), docs.sort_by(_ROW_ORDER), *side_tables)

        # Side inputs usually derive from these rows, so re-alias to avoid self-join ambiguity.
        grouped = self.rows.toDF(*self.rows.columns).groupBy("chunk")
        if not side_inputs:
            return grouped.applyInArrow(
                lambda key, docs: process_chunk(key, docs, None), schema
            )
        side_df = union_all(
            df.withColumn("note", F.lit(i)) for i, df in enumerate(side_inputs)
        )
        return grouped.cogroup(side_df.groupBy("chunk")).applyInArrow(
            process_chunk, schema
        )
