"""Compute the daily snapshot of thirteen KPIs per vessel.

Joining a vessel's child tables to each other would cause row fan-out. Instead, each table is
projected to narrow *contributions* to the measures. These are unioned and summed in a single
aggregation, where partial aggregation leaves one row per vessel per task. Only the totals are
joined to the vessels table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.constraints import TableReader
from keelwatch.operators.frames import union_all
from keelwatch.plans.readings import is_state_current
from keelwatch.schema import tables
from keelwatch.schema.tables import KPI_MEASURES, KPI_SNAPSHOTS, Table
from keelwatch.settings import Settings
from keelwatch.sources.partitions import Partitions, since, total_bytes
from keelwatch.sources.store import Store, TableVersion

SNAPSHOT_KEY = list(KPI_SNAPSHOTS.key)
ENGINE_MEASURES = ("engine_hours_total", "engine_hours_last_7d")
CREW_MEASURES = ("rest_violations_30d", "crew_onboard")

# Count measures and their SQL predicates, by table. Statuses are used as stored, not recomputed.
COUNT_CONDITIONS = {
    tables.MAINTENANCE_JOBS: {
        "jobs_open": "status = 'open'",
        "jobs_overdue": "status = 'overdue'",
    },
    tables.CERTIFICATES: {
        "certs_valid": "status = 'valid'",
        "certs_expiring_30d": "status = 'expiring_soon'",
        "certs_expiring_7d": "status = 'critical'",
        "certs_expired": "status = 'expired'",
    },
    tables.PARTS: {"parts_below_min": "below_minimum"},
    tables.QHSE_REPORTS: {
        "qhse_open": "status IN ('open', 'due_soon')",
        "qhse_overdue": "status = 'overdue'",
    },
}

# The KPIs read only these tables and their parents.
MEASURED_TABLES = (tables.RUNNING_HOURS, tables.REST_VIOLATIONS, *COUNT_CONDITIONS)

# Open parent tables last so that they contain every ID referenced by the child table versions.
_SOURCE_TABLES = (
    *MEASURED_TABLES,
    tables.METER_STATE,
    tables.CREW_MEMBERS,
    tables.VESSELS,
)
_WINDOW_SETTINGS = ("engine_hours_days", "violation_days")


@dataclass(frozen=True)
class SnapshotInputs:
    """The inputs to a snapshot: pinned source table versions and the as-of time in `settings`."""

    settings: Settings
    versions: Mapping[Table, TableVersion]

    @classmethod
    def current(cls, store: Store, settings: Settings) -> SnapshotInputs:
        """Pin the current version of each source table."""
        return cls(settings, {table: store.open(table) for table in _SOURCE_TABLES})

    @classmethod
    def last_published(cls, store: Store) -> SnapshotInputs | None:
        """Return the last published snapshot's inputs, or None if unrecorded or not all readable."""
        if not (metadata := store.open(KPI_SNAPSHOTS).note):
            return None
        versions = {
            table: store.reopen(table, metadata["versions"][table.name])
            for table in _SOURCE_TABLES
        }
        settings = Settings(
            datetime.fromisoformat(metadata["now"]), **metadata["windows"]
        )
        return None if None in versions.values() else cls(settings, versions)

    @property
    def note(self) -> dict[str, Any]:
        """Commit metadata for the snapshot; empty if it cannot be refreshed incrementally."""
        metadata = {
            "now": self.settings.now.isoformat(),
            "windows": {
                name: getattr(self.settings, name) for name in _WINDOW_SETTINGS
            },
            "versions": {
                table.name: self.versions[table].number for table in _SOURCE_TABLES
            },
        }
        return metadata if self._has_meter_state else {}

    def counted(self, table: Table) -> Partitions:
        """Return a table's partitions, pruned to the KPI window for the two time series tables."""
        start_dates = {
            tables.RUNNING_HOURS: self.settings.recent_since.date(),
            tables.REST_VIOLATIONS: self.settings.day(-self.settings.violation_days),
        }
        partitions = self.versions[table].partitions
        return (
            since(partitions, start_dates[table])
            if table in start_dates
            else partitions
        )

    def read(self, store: Store, table: Table) -> DataFrame:
        """Read the `counted` partitions. Readings always include the latest one for each meter."""
        df = store.read(table, bookkeeping=True, partitions=self.counted(table))
        if table is not tables.RUNNING_HOURS:
            return df
        if not self._has_meter_state:
            return store.read(table, partitions=self.versions[table].partitions)
        return union_all([df, self.read(store, tables.METER_STATE).drop("days")])

    @property
    def _has_meter_state(self) -> bool:
        return is_state_current(
            self.versions[tables.METER_STATE], self.versions[tables.RUNNING_HOURS]
        )


def compute_vessel_kpis(
    read_table: TableReader,
    settings: Settings,
    measures: Collection[str] = KPI_MEASURES,
) -> DataFrame:
    """Compute one row per vessel for the run date, reading only the tables `measures` require."""

    def read_daily(table: Table) -> DataFrame:
        return read_table(table).withColumn("kpi_date", F.lit(settings.today))

    return compute_daily_kpis(read_daily, settings, measures)


def compute_daily_kpis(
    read_daily: TableReader,
    settings: Settings,
    measures: Collection[str] = KPI_MEASURES,
    snapshot_time: Column | None = None,
) -> DataFrame:
    """Compute KPIs for any number of days from tables that have a `kpi_date` column.

    `snapshot_time` is each day's as-of timestamp. It defaults to the run's time of day on that date.
    """
    if snapshot_time is None:
        snapshot_time = F.col("kpi_date").cast("timestamp") + F.lit(
            settings.now - settings.midnight()
        )
    contributions = [
        counted(read_daily(table), conditions)
        for table, conditions in COUNT_CONDITIONS.items()
        if any(name in measures for name in conditions)
    ]
    if any(name in measures for name in ENGINE_MEASURES):
        contributions.append(
            _engine_hours(read_daily(tables.RUNNING_HOURS), settings, snapshot_time)
        )
    if any(name in measures for name in CREW_MEASURES):
        crew = read_daily(tables.CREW_MEMBERS)
        violations = read_daily(tables.REST_VIOLATIONS)
        contributions.append(_compute_crew_contributions(crew, violations, settings))
    return sum_contributions(read_daily(tables.VESSELS), contributions, measures)


def counted(rows: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Project each row to a contribution of 1 for every measure whose SQL condition it meets."""
    indicator_exprs = [
        f"CAST({condition} AS BIGINT) AS {name}"
        for name, condition in conditions.items()
    ]
    return rows.selectExpr(*SNAPSHOT_KEY, *indicator_exprs)


def sum_contributions(
    vessels: DataFrame, contributions: Iterable[DataFrame], measures: Collection[str]
) -> DataFrame:
    """Sum contributions into one row per vessel and day in `vessels`; missing measures are 0."""
    totals = (
        union_all(contributions)
        .groupBy(SNAPSHOT_KEY)
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    measure_exprs = [
        f"CAST(coalesce({name}, 0) AS {KPI_MEASURES[name]}) AS {name}"
        for name in measures
    ]
    return vessels.join(totals, SNAPSHOT_KEY, "left").selectExpr(
        "vessel_id", "name AS vessel_name", "kpi_date", *measure_exprs
    )


def publish(store: Store, settings: Settings) -> None:
    """Recompute the run date's snapshot from the stored tables and overwrite only that day.

    After a small change, `movements.refresh_snapshot` produces the same result at lower cost.
    """
    inputs = SnapshotInputs.current(store, settings)
    store.write(
        KPI_SNAPSHOTS,
        compute_vessel_kpis(partial(inputs.read, store), settings),
        replaces=[settings.today.isoformat()],
        period_bytes=total_bytes(inputs.counted(tables.VESSELS)),
        note=inputs.note,
    )


def get_last_snapshot_time(store: Store) -> datetime | None:
    """Return the as-of time of the last published snapshot, or None if unknown."""
    iso_timestamp = store.open(KPI_SNAPSHOTS).note.get("now")
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def read_snapshot(store: Store, day: date | None = None) -> DataFrame:
    """Read the snapshot for `day` (default: latest). The result is empty if none was published."""
    periods = [day.isoformat()] if day else store.periods(KPI_SNAPSHOTS)[-1:]
    return store.read(KPI_SNAPSHOTS, periods=periods)


def _engine_hours(
    readings: DataFrame, settings: Settings, snapshot_time: Column
) -> DataFrame:
    """Compute each component's latest meter value and its running hours in the lookback window."""
    is_recent = F.col("recorded_at") >= snapshot_time - F.lit(
        timedelta(days=settings.engine_hours_days)
    )
    return (
        readings.groupBy(*SNAPSHOT_KEY, "component_id")
        .agg(
            F.max_by("hours_value", "recorded_at").alias("engine_hours_total"),
            F.sum(F.when(is_recent, F.col("delta_hours"))).alias(
                "engine_hours_last_7d"
            ),
        )
        .drop("component_id")
    )


def _compute_crew_contributions(
    members: DataFrame, violations: DataFrame, settings: Settings
) -> DataFrame:
    """Attribute each member's headcount and recent violations to their current vessel."""
    join_keys = ["crew_member_id", "kpi_date"]
    violation_counts = (
        violations.where(
            F.col("period_date") >= F.date_sub("kpi_date", settings.violation_days)
        )
        .groupBy(join_keys)
        .agg(F.count("*").alias("rest_violations_30d"))
    )
    return members.join(violation_counts, join_keys, "left").select(
        *SNAPSHOT_KEY, F.lit(1).alias("crew_onboard"), "rest_violations_30d"
    )
