"""Bin-pack documents into shards by size, keeping each group in a single shard.

Spark computes the group sizes, ranks the groups and numbers the rows. `best_fit` plans from the
size histogram, which is the only data collected to the driver: `n` distinct sizes sum to at least
`n * n / 2` bytes, so the histogram grows no faster than the square root of the corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm import best_fit
from keelwatch.llm.frames import nest_row, row_key, stage
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import Ordering, add_row_number
from keelwatch.session import configure
from keelwatch.sources.scratch import cleanup_unreferenced

_RANKS_PER_BLOCK = 256


@cleanup_unreferenced
def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: Column | str = "text",
) -> DataFrame:
    """Assign every document to a shard, co-locating documents with the same `group` value.

    A document's size is its text length in UTF-8 bytes plus 1. Pass either `capacity`, to pack into
    few shards of at most that size, or `n_shards`, for that many shards of near-equal size. A group
    larger than the capacity, or than an even share, gets a dedicated shard. With `n_shards`, the
    other shards differ by at most one group, and none is empty unless there are too few groups.

    Each output row has `doc_id`, `size`, `text_crc32`, `shard` (zero-based) and `slot`, its
    zero-based, contiguous position in the shard. Slots are ordered by a hash, so each shard is read
    in pseudorandom order.

    A null text has size 1 and checksum 0. Rows with a null or empty group form a single group. Every
    row gets its own slot, including duplicates and rows with a null id. Ties are broken by digest
    for groups of equal size, and by shard number for shards that fit equally well. Other columns
    are ignored, and empty input returns no rows.
    """
    members = stage(_build_group_members(docs, group).drop("row"), "shard-members")
    assigned = join_dimension(
        members, _assign_group_shards(members, capacity, n_shards), "group"
    )
    # Materialize a unique id as a tiebreaker, so large runs of duplicate rows can be split too.
    assigned = stage(
        assigned.withColumn("number", F.monotonically_increasing_id()), "shards"
    )
    return add_row_number(
        assigned, Ordering(["shard"], ["order", "group", "number"]), "slot"
    ).select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(
    docs: DataFrame, path: str, capacity: int = 512 << 20, group: Column | str = "text"
) -> None:
    """Write each shard defined by `assign_shards` to `path/shard=<n>` as Parquet, in slot order.

    A large shard is written by multiple tasks; sorting its files by name preserves the order. All
    columns are written, but an existing `shard` column is replaced. `path` must not already exist.
    """
    members = _build_group_members(docs, group)
    (
        join_dimension(members, _assign_group_shards(members, capacity, None), "group")
        .orderBy("shard", "order", "group")
        .select(
            *[F.col("row")[name].alias(name) for name in docs.drop("shard").columns],
            "shard",
        )
        .write.partitionBy("shard")
        .parquet(path)
    )


def _build_group_members(docs: DataFrame, group: Column | str) -> DataFrame:
    configure(docs.sparkSession)
    text_bytes = _as_bytes("text")
    group_bytes = _as_bytes(group)
    return nest_row(
        docs,
        F.col("doc_id").cast("long"),
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(group_bytes, 256)).alias("group"),
        F.xxhash64(row_key()).alias("order"),
    )


def _as_bytes(value: Column | str) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def _assign_group_shards(
    members: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Return the `shard` assigned to each `group`."""
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    groups = stage(
        members.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups"
    )
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    capacity = capacity or best_fit.compute_balanced_capacity(histogram, n_shards)
    runs = best_fit.pack_best_fit(histogram, capacity, n_shards or 0)
    plan = pa.table(
        list(np.fromiter(runs, (np.int64, 3)).T), names=best_fit.ShardRun._fields
    )

    # Each run is a range of ranks. Bucket the ranks into blocks so the range join is an equi-join.
    blocks = F.expr(
        f"sequence(first DIV {_RANKS_PER_BLOCK}, (end - 1) DIV {_RANKS_PER_BLOCK})"
    )
    rank_ranges = members.sparkSession.createDataFrame(plan).withColumn(
        "block", F.explode(blocks)
    )
    return (
        add_row_number(groups, Ordering([], [F.desc("size"), "group"]), "rank")
        .withColumn("block", F.expr(f"(rank - 1) DIV {_RANKS_PER_BLOCK}"))
        .join(rank_ranges, "block")
        .where("first < rank AND rank <= end")
        .select("group", F.col("shard").cast("int"))
    )
