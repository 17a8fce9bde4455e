"""Aggregate the intervals that cover each point, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.frames import union_all
from keelwatch.operators.ordered import (
    Aggregator,
    Ordering,
    time_slice,
    add_running_aggregates,
)


def aggregate_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Add `covering` to each point: the aggregated `value` of the intervals covering it, or null.

    An interval (`keys`, `first_rank`, `last_rank`, `at`, `value`) covers a point (`keys`, `rank`,
    `at`, any other columns) when their keys match, `first_rank <= rank <= last_rank`, and the
    interval's `at` is no later than the point's. Ranks are 1-based, and point rows must be distinct.

    A range join would be quadratic per key. Instead, as in a segment tree, each interval is split
    into aligned blocks of 2^level ranks, and each point is assigned to the block containing its
    rank at every level. An interval shares exactly one block with each point in its rank range, so
    a time-ordered running aggregate within each block is sufficient. The row count grows by a
    factor logarithmic in the maximum rank.
    """
    level = F.col("_level")
    first_block = _block_index(F.col("first_rank") - 1, level) + 1
    last_block = _block_index(F.col("last_rank") + 1, level) - 1
    # A fully covered block whose sibling is also covered is handled at a higher level.
    unpaired_blocks = F.array(
        F.when(first_block % 2 == 1, first_block),
        F.when(last_block % 2 == 0, last_block),
    )
    interval_blocks = (
        intervals.where(F.col("first_rank") <= F.col("last_rank"))
        .withColumn(
            "_level", _explode_levels(F.col("last_rank") - F.col("first_rank") + 1)
        )
        .where(first_block <= last_block)
        .select(
            *keys, "_level", F.explode(unpaired_blocks).alias("_block"), "at", "value"
        )
        .where(F.col("_block").isNotNull())
    )
    point_blocks = points.withColumn(
        "_level", _explode_levels(F.col("rank"))
    ).withColumn("_block", _block_index(F.col("rank"), level))

    block_keys = [*keys, "_level", "_block"]
    is_point = F.col("rank").isNotNull()
    per_block_df = add_running_aggregates(
        union_all([point_blocks, interval_blocks]),
        Ordering(block_keys, ["at", is_point], time_slice("at")),
        {"covering": (aggregator, F.col("value"))},
        keep=is_point,
    )
    return per_block_df.groupBy(points.columns).agg(
        aggregator.aggregate(F.col("covering")).alias("covering")
    )


def _explode_levels(max_block_size: Column) -> Column:
    """Generate one row for each level whose blocks contain at most `max_block_size` ranks."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(max_block_size)) - 1))


def _block_index(rank: Column, level: Column) -> Column:
    return F.call_function("shiftright", rank, level)
