"""Versioned Parquet table storage with atomic commits.

    <root>/<table>/v00000007/             output of one write, split into `partitions`
    <root>/<table>/v00000007/_COMMITTED   manifest of the live partitions, written last

Parquet has no transactions, and overwriting a directory exposes readers to partial data, so each
write creates a new version. Readers need only the latest manifest, regardless of history length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.frames import empty_frame
from keelwatch.schema.tables import Table
from keelwatch.session import STORE_OPTIONS, configure
from keelwatch.sources import folders
from keelwatch.sources.folders import Folder
from keelwatch.sources.partitions import (
    Layout,
    Partition,
    Partitions,
    bucket_expr,
    group_by_period,
    get_scan_paths,
    filter_by_periods,
    period_expr,
    total_bytes,
)


class TableSource(Protocol):
    """Interface through which KPIs and reports read tables."""

    spark: SparkSession

    def read(self, table: Table, *, bookkeeping: bool = False) -> DataFrame:
        """Read a table, optionally including its bookkeeping columns."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot with its commit metadata in `note`. Version 0 is the empty table."""

    number: int = 0
    partitions: Partitions = frozenset()
    note: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, folder: Folder, manifest_json: str) -> TableVersion:
        """Build a snapshot from a version directory and its commit manifest."""
        return cls._parse(int(folder.name[1:]), manifest_json)

    @classmethod
    @lru_cache(maxsize=32)
    def _parse(cls, version_number: int, manifest_json: str) -> TableVersion:
        manifest = json.loads(manifest_json)
        partitions = frozenset(
            Partition.parse(*entry) for entry in manifest["partitions"].items()
        )
        return cls(version_number, partitions, manifest["note"])


class Store:
    """Versioned tables under one root directory. Each table supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout | None = None
    ) -> None:
        self.spark = configure(spark, STORE_OPTIONS)
        self.root = Folder(spark, root)
        self.layout = layout or Layout.from_conf(spark)

    def open(self, table: Table) -> TableVersion:
        """Return the table's latest committed version."""
        latest_commit = folders.get_latest_commit(self.root / table.name)
        return TableVersion.parse(*latest_commit) if latest_commit else TableVersion()

    def reopen(self, table: Table, version_number: int) -> TableVersion | None:
        """Return the given version, or None if a retention job has deleted any part of it."""
        latest = self.open(table)
        table_dir = self.root / table.name
        if version_number in (0, latest.number):
            return latest if version_number else TableVersion()
        if not (commit := folders.get_commit(table_dir, version_number)):
            return None
        snapshot = TableVersion.parse(*commit)
        stale_versions = {
            partition.version for partition in snapshot.partitions - latest.partitions
        }
        return (
            snapshot
            if all(folders.get_commit(table_dir, n) for n in stale_versions)
            else None
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self.open(table).number > 0

    def periods(self, table: Table) -> list[str]:
        """List the non-empty periods of a partitioned table, oldest first."""
        return sorted(group_by_period(self.open(table).partitions))

    def read(
        self,
        table: Table,
        *,
        bookkeeping: bool = False,
        periods: Collection[str] | None = None,
        partitions: Partitions | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or only the given periods or partitions.

        Later writes do not affect the returned DataFrame. It is empty if the table does not exist.
        """
        columns = table.stored_columns if bookkeeping else table.columns
        partitions = self.open(table).partitions if partitions is None else partitions
        partitions = (
            partitions if periods is None else filter_by_periods(partitions, periods)
        )
        if not partitions:
            return empty_frame(self.spark, columns)
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
        paths = [
            (self.root / table.name / name).path for name in get_scan_paths(partitions)
        ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        replaces: Collection[str | Partition] | None = None,
        period_bytes: int = 0,
        note: Mapping[str, Any] | None = None,
        counts: Mapping[str, str] | None = None,
        worth_keeping: Callable[[Mapping[str, int]], bool] = lambda metrics: True,
    ) -> dict[str, int]:
        """Overwrite the periods or partitions in `replaces`, or the whole table by default.

        An empty `replaces` appends. Each period's bucket count is based on its previous size or on
        `period_bytes`, the size estimate for the new rows, whichever is larger.

        Returns the row count for each SQL condition in `counts`, computed without a second pass. If
        `worth_keeping` returns False for these, the new version is deleted without being committed.
        """
        existing, counts = self.open(table).partitions, counts or {}
        replaces = existing if replaces is None else set(replaces)
        replaced = frozenset(
            part for part in existing if part in replaces or part.period in replaces
        )
        partition_cols = self._places(
            table, filter_by_periods(existing, group_by_period(replaced)), period_bytes
        )
        rows = rows.selectExpr(
            *[
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in table.stored_columns.items()
            ],
            *[f"{condition} AS _{name}" for name, condition in counts.items()],
        )
        if partition_cols:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows = rows.withColumns(partition_cols).hint("rebalance", *partition_cols)
        # Observe after the shuffle, or Spark would double-count rows recomputed after executor loss.
        observation = Observation()
        if counts:
            rows = rows.observe(
                observation, *[F.count_if(f"_{name}").alias(name) for name in counts]
            )
        rows = rows.drop(*[f"_{name}" for name in counts])
        writer = rows.sortWithinPartitions(*partition_cols, *table.file_order).write

        version_dir = folders.next_version(self.root / table.name)
        writer.options(**folders.WRITE_OPTIONS, **self.layout.parquet_options)
        writer.parquet(version_dir.path, partitionBy=list(partition_cols) or None)
        metrics = observation.get if counts else {}
        if worth_keeping(metrics):
            written = {
                Partition.parse(*entry)
                for entry in version_dir.sizes(len(partition_cols)).items()
            }
            _commit(version_dir, (existing - replaced) | written, note or {})
        else:
            version_dir.remove()
        return metrics

    def annotate(self, table: Table, note: Mapping[str, Any]) -> None:
        """Update a table's commit metadata without rewriting its data."""
        if (latest := self.open(table)).note != note:
            _commit(
                folders.next_version(self.root / table.name), latest.partitions, note
            )

    def compact(self, table: Table) -> None:
        """Rewrite each period whose buckets overlap or are far from the target size."""
        latest = self.open(table)

        def needs_compaction(parts: list[Partition]) -> bool:
            num_buckets, *other_counts = {partition.buckets for partition in parts}
            has_overlap = other_counts or len(
                {partition.bucket for partition in parts}
            ) < len(parts)
            target_buckets = self.layout.buckets_for(table, total_bytes(parts))
            return (
                bool(has_overlap)
                or not num_buckets / 2 <= target_buckets <= num_buckets * 2
            )

        if to_compact := [
            name
            for name, parts in group_by_period(latest.partitions).items()
            if needs_compaction(parts)
        ]:
            df = self.read(table, bookkeeping=True, periods=to_compact)
            output_df = df if table.period else df.hint("rebalance")
            self.write(table, output_df, replaces=to_compact, note=latest.note)

    def superseded(self, table: Table) -> list[str]:
        """List the paths of older versions that the latest commit no longer references.

        The store never deletes them, because existing readers may still be using them. Cleanup is
        left to a retention job.
        """
        latest = self.open(table)
        live_versions = {partition.version for partition in latest.partitions}
        versions = (
            (int(v.name[1:]), v) for v in folders.list_versions(self.root / table.name)
        )
        return [
            v.path
            for number, v in versions
            if number < latest.number and number not in live_versions
        ]

    def _places(
        self, table: Table, existing: Partitions, period_bytes: int
    ) -> dict[str, Column]:
        """Build the partition columns, omitting `bucket` if every period has a single bucket."""
        partition_cols = {"period": period_expr(table)} if table.period else {}
        min_buckets = self.layout.buckets_for(table, period_bytes)
        bucket_overrides = {
            period: count
            for period, parts in group_by_period(existing).items()
            if (count := self.layout.buckets_for(table, total_bytes(parts)))
            > min_buckets
        }
        if bucket_overrides or min_buckets > 1:
            buckets_by_period = F.create_map(
                *map(F.lit, chain(*{"": min_buckets, **bucket_overrides}.items()))
            )
            num_buckets = F.coalesce(
                F.try_element_at(buckets_by_period, period_expr(table)),
                F.lit(min_buckets),
            )
            partition_cols["bucket"] = F.concat(
                bucket_expr(table, num_buckets), F.lit("-of-"), num_buckets
            )
        return partition_cols


def _commit(
    version_dir: Folder, partitions: Partitions, note: Mapping[str, Any]
) -> None:
    sizes = {partition.folder: partition.size for partition in sorted(partitions)}
    folders.commit(version_dir, json.dumps({"partitions": sizes, "note": note}))
