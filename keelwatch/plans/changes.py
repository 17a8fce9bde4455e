"""Collect change counts during a write, and discard the write if nothing changed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelwatch.schema.tables import Table
from keelwatch.sources.store import Store


@dataclass(frozen=True)
class ChangeCounts:
    """Row counts for a write. See `audit.EntityAudit` for the field definitions."""

    inserted: int = 0
    updated: int = 0
    revised_deltas: int = 0
    oversized_deltas: int = 0


def write_changes(
    store: Store, table: Table, rows: DataFrame, counts: Mapping[str, str], **options
) -> ChangeCounts:
    """Write rows and return their `ChangeCounts`. The write is discarded if `changed` is 0."""
    write_metrics = store.write(
        table,
        rows,
        counts=counts,
        worth_keeping=lambda metrics: metrics["changed"] > 0,
        **options,
    )
    return ChangeCounts(
        **{name: count for name, count in write_metrics.items() if name != "changed"}
    )
