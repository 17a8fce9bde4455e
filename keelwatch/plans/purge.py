"""Delete vessels, components and crew from the store, cascading along foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel
from keelwatch.operators.frames import any_of
from keelwatch.operators.lookup import join_dimension
from keelwatch.plans.readings import drop_meters_from_state
from keelwatch.schema import tables
from keelwatch.schema.tables import ENTITIES, Table
from keelwatch.sources import partitions
from keelwatch.sources.scratch import materialize
from keelwatch.sources.store import Store

# Tables referenced by foreign keys, in dependency order (parents first).
PARENT_TABLES = (tables.VESSELS, tables.COMPONENTS, tables.CREW_MEMBERS)


@dataclass(frozen=True)
class PurgeCounts:
    """An entity's counts of deleted rows and of retained rows whose foreign key was set to null."""

    entity: str
    deleted: int
    unassigned: int


def find_retired_ids(
    store: Store, active_ids: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Return the stored vessel, component and crew ids that are not in `active_ids`."""
    return {
        table: store.read(table)
        .select(*table.key)
        .join(ids, list(table.key), "left_anti")
        for table, ids in active_ids.items()
    }


def delete(store: Store, ids: Mapping[Table, DataFrame]) -> list[PurgeCounts]:
    """Delete the given vessels, components and crew members, and their dependent rows.

    Deletes cascade to child rows, except that a vessel's crew are only unassigned. Child tables are
    rewritten before their parents, so referential integrity always holds and an interrupted purge
    can be rerun. Unaffected partitions are not rewritten.
    """
    if not set(ids) <= set(PARENT_TABLES):
        raise ValueError(
            "only vessels, components and crew members can be deleted by id"
        )
    keys_to_delete: dict[Table, DataFrame] = {}
    for table in PARENT_TABLES:
        requested_keys = {table: ids[table].distinct()} if table in ids else {}
        flagged_df = _add_purge_flags(
            store.read(table), table, {**keys_to_delete, **requested_keys}
        )
        keys_to_delete[table] = materialize(
            flagged_df.where("deleted").select(*table.key), "doomed"
        )

    def purge_table(table: Table) -> PurgeCounts:
        def apply_deletes(df: DataFrame) -> DataFrame:
            return _add_purge_flags(df, table, keys_to_delete).where("NOT deleted")

        previous_version = store.open(table)
        stored_partitions = previous_version.partitions
        flagged_df = _add_purge_flags(
            store.read(table, partitions=stored_partitions), table, keys_to_delete
        )
        addresses_agg = partitions.partition_addresses_agg(table, stored_partitions)
        deleted_count, unassigned_count, affected_addresses = (
            flagged_df.where("deleted OR unassigned")
            .agg(F.count_if("deleted"), F.count_if("unassigned"), addresses_agg)
            .first()
        )
        if affected_partitions := partitions.filter_by_addresses(
            stored_partitions, affected_addresses
        ):
            df = store.read(table, bookkeeping=True, partitions=affected_partitions)
            store.write(table, apply_deletes(df), replaces=affected_partitions)
        if table is tables.RUNNING_HOURS:
            drop_meters_from_state(store, previous_version, apply_deletes)
        return PurgeCounts(table.name, deleted_count, unassigned_count)

    results: dict[Table, PurgeCounts] = {}
    for level in reversed(tables.DEPENDENCY_LEVELS):
        results |= map_parallel(store.spark, purge_table, level)
    return [results[table] for table in ENTITIES]


def _add_purge_flags(
    df: DataFrame, table: Table, keys_to_delete: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add `deleted` and `unassigned` flags, and null optional foreign keys to deleted parents."""

    def flag_name(parent: Table) -> str:
        return f"_gone_{parent.name}"

    optional_fks = [fk for fk in table.foreign_keys if fk.optional]
    cascade_sources = [fk.parent for fk in table.foreign_keys if not fk.optional]
    if table in keys_to_delete:
        cascade_sources.append(table)
    for parent in (*cascade_sources, *[fk.parent for fk in optional_fks]):
        df = join_dimension(
            df,
            keys_to_delete[parent].withColumn(flag_name(parent), F.lit(True)),
            parent.key,
        )
    is_deleted = any_of(F.isnotnull(flag_name(parent)) for parent in cascade_sources)
    is_orphaned = any_of(F.isnotnull(flag_name(fk.parent)) for fk in optional_fks)
    updated_fks = {
        fk.column: F.when(F.isnull(flag_name(fk.parent)), F.col(fk.column))
        for fk in optional_fks
    }
    return df.withColumns(
        {"deleted": is_deleted, "unassigned": is_orphaned & ~is_deleted, **updated_fks}
    )
