"""Partition layout of stored tables: Parquet folders split by period and by key hash bucket.

    v00000007/period=2026-05-30/bucket=3-of-8

holds that day's rows whose key hash modulo 8 is 3. Because each path identifies the keys it can
contain, every write may choose its own bucket count. As a table grows, its buckets are split when
they are next rewritten, so the cost of updating one key does not grow with the table.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass, fields
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.schema.tables import Table
from keelwatch.settings import CONF_PREFIX

_PARTITION_PATH_PATTERN = re.compile(
    r"v(\d+)(?:/period=([^/]+))?(?:/bucket=(\d+)-of-(\d+))?"
)
# Past these limits buckets grow in size instead, which keeps a table's partition list fast to read.
_MAX_BUCKETS = 1 << 16
_MAX_BUCKETS_PER_PERIOD = 1 << 12


@dataclass(frozen=True)
class Layout:
    """Bucket and Parquet sizing options. They affect a job's performance but never its result.

    Attributes:
        bucket_bytes: Target maximum bucket size, which sets the bucket count of a table or period.
            Updating a row rewrites its whole bucket.
        row_group_rows: Maximum rows per Parquet row group, which filters skip by min/max statistics.
        page_rows: Maximum rows per Parquet page, the smallest unit that a lookup reads from a file.
    """

    bucket_bytes: int = 32 << 20
    row_group_rows: int = 1 << 15
    page_rows: int = 1 << 9

    @classmethod
    def from_conf(cls, spark: SparkSession) -> Layout:
        """Build a layout from the defaults and any `spark.keelwatch.<attribute>` overrides."""
        overrides = {
            field.name: spark.conf.get(CONF_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls(**{name: int(value) for name, value in overrides.items() if value})

    @property
    def parquet_options(self) -> dict[str, int]:
        """Parquet writer options that limit row group and page sizes."""
        return {
            "parquet.block.row.count.limit": self.row_group_rows,
            "parquet.page.row.count.limit": self.page_rows,
        }

    def buckets_for(self, table: Table, size_bytes: int) -> int:
        """Return the bucket count for `size_bytes`: a power of two, so that buckets split cleanly."""
        max_buckets = _MAX_BUCKETS_PER_PERIOD if table.period else _MAX_BUCKETS
        return min(
            1 << (max(size_bytes - 1, 0) // self.bucket_bytes).bit_length(), max_buckets
        )


class Partition(NamedTuple):
    """A partition's path within its table, its size in bytes, and the values parsed from the path.

    `period` is the empty string if the table is not partitioned by period.
    """

    folder: str
    size: int
    version: int
    period: str
    bucket: int
    buckets: int

    @classmethod
    def parse(cls, folder: str, size_bytes: int) -> Partition:
        version, period, bucket, num_buckets = _PARTITION_PATH_PATTERN.fullmatch(
            folder
        ).groups()
        return cls(
            folder,
            size_bytes,
            int(version),
            period or "",
            int(bucket or 0),
            int(num_buckets or 1),
        )


Partitions = frozenset[Partition]


def period_expr(table: Table) -> Column:
    """Return an expression for each row's period partition value."""
    return (
        F.date_format(table.period.column, table.period.pattern)
        if table.period
        else F.lit("")
    )


def bucket_expr(table: Table, num_buckets: Column) -> Column:
    """Return an expression for each row's hash bucket, out of `num_buckets`."""
    return F.pmod(F.xxhash64(*table.bucket_key), num_buckets)


def collect_periods(df: DataFrame, table: Table) -> list[str]:
    """Collect the distinct periods in `df`. Their count is bounded by date range, not row count."""
    return sorted(row[0] for row in df.select(period_expr(table)).distinct().collect())


def total_bytes(partitions: Iterable[Partition]) -> int:
    """Return the total size of the partitions in bytes."""
    return sum(partition.size for partition in partitions)


def get_scan_paths(partitions: Partitions) -> list[str]:
    """Return the paths to scan, collapsing each complete set of buckets into its parent folder."""
    sibling_counts = Counter((p.version, p.period) for p in partitions)
    collapsible = {
        p for p in partitions if sibling_counts[p.version, p.period] == p.buckets > 1
    }
    return sorted(
        {
            p.folder.rpartition("/")[0] if p in collapsible else p.folder
            for p in partitions
        }
    )


def find_compaction_candidates(partitions: Partitions, threshold: int) -> Partitions:
    """Return the partitions of buckets where appends have left at least `threshold` partitions."""
    counts = Counter((p.period, p.bucket, p.buckets) for p in partitions)
    return frozenset(
        p for p in partitions if counts[p.period, p.bucket, p.buckets] >= threshold
    )


def group_by_period(partitions: Partitions) -> dict[str, list[Partition]]:
    """Group partitions by period."""
    grouped = defaultdict(list)
    for partition in partitions:
        grouped[partition.period].append(partition)
    return grouped


def filter_by_periods(partitions: Partitions, periods: Collection[str]) -> Partitions:
    """Return the partitions that belong to the given periods."""
    period_set = set(periods)
    return frozenset(
        partition for partition in partitions if partition.period in period_set
    )


def since(partitions: Partitions, start_date: date) -> Partitions:
    """Return the partitions on or after `start_date`. The table must be partitioned by day."""
    # Years with more than four digits are formatted with a plus sign, which sorts before digits.
    return frozenset(
        p
        for p in partitions
        if p.period >= start_date.isoformat() or p.period[0] == "+"
    )


def partition_addresses_agg(
    table: Table,
    partitions: Partitions,
    *,
    any_period: bool = False,
    where: Column | None = None,
) -> Column:
    """Return an aggregate of the rows' distinct `<period>/<bucket>` partition addresses.

    If `where` is given, only matching rows are included. Buckets use the highest bucket count in
    `partitions`, and the result has at most one entry per period and bucket, whatever the row count.
    """
    max_buckets = F.lit(max((partition.buckets for partition in partitions), default=1))
    period = F.lit("") if any_period else period_expr(table)
    address = F.concat(period, F.lit("/"), bucket_expr(table, max_buckets))
    return F.collect_set(address if where is None else F.when(where, address))


def filter_by_addresses(partitions: Partitions, addresses: Iterable[str]) -> Partitions:
    """Return the partitions that match addresses collected by `partition_addresses_agg`."""
    bucket_counts = {partition.buckets for partition in partitions}
    address_parts = (address.split("/") for address in addresses)
    targets = {
        (period, int(bucket) % n, n)
        for period, bucket in address_parts
        for n in bucket_counts
    }
    return frozenset(
        p
        for p in partitions
        if any((period, p.bucket, p.buckets) in targets for period in (p.period, ""))
    )


def prune_by_keys(
    partitions: Partitions, table: Table, keys_df: DataFrame
) -> Partitions:
    """Return the partitions that may contain any key in `keys_df`.

    `keys_df` must include the bucket key and may include the period column. It is scanned once,
    unless no partition could be pruned anyway.
    """
    has_period = table.period is not None and table.period.column in keys_df.columns
    if not any(has_period or partition.buckets > 1 for partition in partitions):
        return partitions
    (addresses,) = keys_df.agg(
        partition_addresses_agg(table, partitions, any_period=not has_period)
    ).first()
    return filter_by_addresses(partitions, addresses)
