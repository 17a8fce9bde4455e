"""Read all stored data for a few vessels without scanning the whole fleet.

Stored files are sorted by vessel, so predicate pushdown on `vessel_id` lets Parquet skip the row
groups and pages of other vessels. The two time series are looked up through the vessel's meters and
crew, which prunes the scan to the day partitions and buckets that hold their rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel
from keelwatch.operators import meters
from keelwatch.operators.frames import labels, union_all
from keelwatch.plans import readings
from keelwatch.schema import tables
from keelwatch.schema.tables import METER_STATE, RUNNING_HOURS, Table
from keelwatch.sources import pruning
from keelwatch.sources.partitions import prune_by_keys
from keelwatch.sources.store import Store, TableSource

# Common output schema for all entities: each column's type and its candidate source columns.
_OUTPUT_COLUMNS = {
    "event_at": (
        "timestamp",
        (
            "recorded_at",
            "period_date",
            "due_date",
            "expires_at",
            "departure_date",
            "contract_end",
        ),
    ),
    "label": (
        "string",
        (
            "name",
            "last_name",
            "job_name",
            "cert_name",
            "arrival_port",
            "part_name",
            "title",
        ),
    ),
    "status": ("string", ("status", "severity")),
    "amount": (
        "decimal(12,2)",
        ("hours_value", "deficit_hours", "duration_days", "quantity"),
    ),
}


class VesselTables:
    """A view of the store filtered to the given vessel ids. An unknown id matches no rows.

    Has the same read interface as `Store`, so every report runs on it.
    """

    def __init__(self, store: Store, vessel_ids: Iterable[str]) -> None:
        self.spark = store.spark
        self._store = store
        self._ids = sorted(set(vessel_ids))
        self._is_own = F.col("vessel_id").isin(self._ids)

    def read(self, table: Table, *, bookkeeping: bool = False) -> DataFrame:
        """Return the vessels' `own_rows`, plus components with readings on them that have moved."""
        df = self.own_rows(table)
        if table is tables.COMPONENTS:
            readings_df = (
                self.own_rows(RUNNING_HOURS)
                if (state_df := self._meters()) is None
                else state_df
            )
            components_df = pruning.read_by_bucket_keys(
                self._store, table, readings_df.select(*table.key)
            )
            df = df.unionByName(components_df.where(~self._is_own))
        return df.select(*(table.stored_columns if bookkeeping else table.columns))

    def own_rows(self, table: Table) -> DataFrame:
        """Return the rows stored for these vessels, with `vessel_id` and the bookkeeping columns.

        A rest violation is attributed to its crew member's current vessel.
        """
        if table is tables.REST_VIOLATIONS:
            crew_df = self.own_rows(tables.CREW_MEMBERS).select(
                "crew_member_id", "vessel_id"
            )
            violations_df = pruning.read_by_bucket_keys(
                self._store, table, crew_df.select("crew_member_id")
            )
            return violations_df.join(crew_df, "crew_member_id")
        partitions = self._store.open(table).partitions if self._ids else frozenset()
        if table.bucket_key == ("vessel_id",):
            partitions = prune_by_keys(
                partitions, table, labels(self.spark, "vessel_id", self._ids)
            )
        elif table is RUNNING_HOURS and (state_df := self._meters()) is not None:
            partitions = prune_by_keys(
                partitions, table, meters.get_reading_days(state_df)
            )
        return self._store.read(table, bookkeeping=True, partitions=partitions).where(
            self._is_own
        )

    def _meters(self) -> DataFrame | None:
        """Return the vessels' meter state, or None if it is stale between a load's two writes."""
        is_current = readings.is_state_current(
            *map(self._store.open, (METER_STATE, RUNNING_HOURS))
        )
        return self.own_rows(METER_STATE) if is_current else None


def filter_by_vessel_name(store: Store, vessel_name: str) -> TableSource:
    """Return the tables for all vessels with this name, or the whole store if too many match."""
    matching_vessels_df = store.read(tables.VESSELS).where(F.col("name") == vessel_name)
    vessel_ids = pruning.collect_pushdown_values(
        matching_vessels_df.select("vessel_id")
    )
    return store if vessel_ids is None else VesselTables(store, vessel_ids)


def records(store: Store, *vessel_ids: str) -> DataFrame:
    """Return every stored row for the vessels, including the vessel rows, in a common schema.

    The columns are `vessel_id`, `entity`, `record_id` (the row's first key column) and, where the
    entity has them, `event_at`, `label`, `status` and `amount`. Dates become midnight UTC.
    """
    source = VesselTables(store, vessel_ids)

    def to_common_schema(table: Table) -> DataFrame:
        value_exprs = [
            f"CAST({next((c for c in candidates if c in table.columns), 'NULL')} AS {dtype}) AS {name}"
            for name, (dtype, candidates) in _OUTPUT_COLUMNS.items()
        ]
        id_exprs = [
            "vessel_id",
            f"'{table.name}' AS entity",
            f"{table.key[0]} AS record_id",
        ]
        return source.own_rows(table).selectExpr(*id_exprs, *value_exprs)

    return union_all(
        map_parallel(store.spark, to_common_schema, tables.ENTITIES).values()
    )
