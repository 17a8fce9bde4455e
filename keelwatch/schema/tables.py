"""Table definitions: columns, keys, constraints and merge rules for duplicate keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Stored with every entity row: the sequence number and fetch time of its source record.
LINEAGE = {"seq": "bigint", "fetched_at": "timestamp"}
# Upsertable rows also track whether `seq` comes from a raw response rather than from their feed.
UPSERT_LINEAGE = {**LINEAGE, "from_response": "boolean"}
# Rows with insert-only (`kept`) columns also store the lineage of their first record. `first_seq`
# is null if that record came from a raw response.
FIRST_LINEAGE = {"first_seq": "bigint", "first_fetched_at": "timestamp"}


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the key column of the same name in `parent`.

    Deletes cascade from parent to child. An `optional` foreign key is nullable and is set to null
    on delete instead.
    """

    parent: Table
    optional: bool = False

    @property
    def column(self) -> str:
        """The join key column, which has the same name in both tables."""
        return self.parent.key[0]


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitions a table into directories by `column`, formatted with the date `pattern`."""

    column: str
    pattern: str = "yyyy-MM-dd"


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The directory name in the store and, for entities, the name in options and audits.
        columns: Column names and their Spark SQL types, in order.
        key: The natural key.
        kept: Insert-only columns, taken from a key's first record; all others use its latest.
        append_only: Whether rows are never updated, so the first record for each key is retained.
        required: Non-nullable columns.
        allowed: The permitted values of enumerated columns.
        defaults: Default values for columns missing from a record.
        foreign_keys: References to parent tables that must contain a record's IDs.
        bookkeeping: Metadata columns stored alongside the business columns, and their types.
        row_id: The metadata column that holds the numeric surrogate key.
        period: The date partitioning, if any.
        hashed: Columns that override the default `bucket_key`.
        sql_name: The table name in ad-hoc SQL, if different from `name`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    kept: tuple[str, ...] = ()
    append_only: bool = False
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=UPSERT_LINEAGE.copy)
    row_id: str | None = None
    period: PeriodPartitioning | None = None
    hashed: tuple[str, ...] = ()
    sql_name: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def stored_columns(self) -> dict[str, str]:
        """The business columns followed by the metadata columns."""
        return {
            **self.columns,
            **self.bookkeeping,
            **(FIRST_LINEAGE if self.kept else {}),
        }

    @property
    def bucket_key(self) -> tuple[str, ...]:
        """The hash bucketing columns: by default, the key without the date partition column."""
        partition_column = self.period and self.period.column
        return self.hashed or tuple(
            name for name in self.key if name != partition_column
        )

    @property
    def file_order(self) -> tuple[str, ...]:
        """The sort columns for data files, chosen to cluster rows by vessel."""
        return tuple(
            name
            for name in dict.fromkeys(["vessel_id", *self.key])
            if name in self.stored_columns
        )


VESSELS = Table(
    "vessels",
    columns={
        "vessel_id": "string",
        "name": "string",
        "imo_number": "string",
        "flag": "string",
        "synced_at": "timestamp",
    },
    key=("vessel_id",),
)

COMPONENTS = Table(
    "components",
    columns={
        "component_id": "string",
        "vessel_id": "string",
        "name": "string",
        "code": "string",
        "component_type": "string",
        "is_counter": "boolean",
    },
    key=("component_id",),
    defaults={"is_counter": False},
    foreign_keys=(ForeignKey(VESSELS),),
)

CREW_MEMBERS = Table(
    "crew_members",
    columns={
        "crew_member_id": "string",
        "vessel_id": "string",
        "first_name": "string",
        "last_name": "string",
        "rank": "string",
        "nationality": "string",
        "contract_start": "date",
        "contract_end": "date",
    },
    key=("crew_member_id",),
    kept=("first_name", "last_name"),
    foreign_keys=(ForeignKey(VESSELS, optional=True),),
)

RUNNING_HOURS = Table(
    "running_hours",
    columns={
        "component_id": "string",
        "vessel_id": "string",
        "recorded_at": "timestamp",
        "hours_value": "decimal(10,2)",
        "delta_hours": "decimal(8,2)",
    },
    key=("component_id", "recorded_at"),
    append_only=True,
    required=("recorded_at", "hours_value"),
    foreign_keys=(ForeignKey(VESSELS), ForeignKey(COMPONENTS)),
    bookkeeping={"snapshot_id": "bigint", **LINEAGE},
    row_id="snapshot_id",
    period=PeriodPartitioning("recorded_at"),
    sql_name="running_hours_snapshots",
)

# Per component and vessel: the latest reading and a bitmap of days with readings, in 64-bit words.
METER_STATE = Table(
    "meter_state",
    columns={
        "component_id": "string",
        "vessel_id": "string",
        "recorded_at": "timestamp",
        "hours_value": "decimal(10,2)",
        "days": "map<int,bigint>",
    },
    key=("component_id", "vessel_id"),
    bookkeeping={},
    hashed=("component_id",),
)

MAINTENANCE_JOBS = Table(
    "maintenance_jobs",
    columns={
        "job_id": "string",
        "component_id": "string",
        "vessel_id": "string",
        "job_name": "string",
        "status": "string",
        "due_date": "date",
        "closed_at": "timestamp",
        "maintenance_type": "string",
        "hours_at_due": "decimal(10,2)",
    },
    key=("job_id",),
    kept=("component_id", "vessel_id", "job_name"),
    allowed={"status": ("open", "done", "overdue")},
    defaults={"component_id": "", "maintenance_type": "unknown"},
    foreign_keys=(ForeignKey(VESSELS),),
)

CERTIFICATES = Table(
    "certificates",
    columns={
        "cert_id": "string",
        "vessel_id": "string",
        "crew_member_id": "string",
        "cert_type": "string",
        "cert_name": "string",
        "issued_at": "date",
        "expires_at": "date",
        "status": "string",
        "days_until_expiry": "int",
    },
    key=("cert_id",),
    kept=("vessel_id", "crew_member_id"),
    allowed={"status": ("valid", "expiring_soon", "critical", "expired", "unknown")},
    foreign_keys=(ForeignKey(VESSELS),),
)

REST_VIOLATIONS = Table(
    "rest_hours",
    columns={
        "crew_member_id": "string",
        "period_date": "date",
        "rest_hours_actual": "decimal(5,2)",
        "rest_hours_required": "decimal(5,2)",
        "deficit_hours": "decimal(5,2)",
        "severity": "string",
    },
    key=("crew_member_id", "period_date"),
    append_only=True,
    required=("period_date",),
    allowed={"severity": ("minor", "major", "critical")},
    defaults={"rest_hours_required": 10},
    foreign_keys=(ForeignKey(CREW_MEMBERS),),
    bookkeeping={"violation_id": "bigint", "reporting_vessel_id": "string", **LINEAGE},
    row_id="violation_id",
    period=PeriodPartitioning("period_date"),
    sql_name="rest_hours_violations",
)

VOYAGES = Table(
    "voyages",
    columns={
        "voyage_id": "string",
        "vessel_id": "string",
        "departure_port": "string",
        "arrival_port": "string",
        "departure_date": "timestamp",
        "arrival_date": "timestamp",
        "duration_days": "decimal(6,1)",
        "voyage_type": "string",
    },
    key=("voyage_id",),
    kept=("vessel_id",),
    defaults={"voyage_type": "sea"},
    foreign_keys=(ForeignKey(VESSELS),),
)

PARTS = Table(
    "parts",
    columns={
        "part_id": "string",
        "vessel_id": "string",
        "part_name": "string",
        "part_number": "string",
        "quantity": "int",
        "min_quantity": "int",
        "below_minimum": "boolean",
        "unit": "string",
    },
    key=("part_id", "vessel_id"),
    defaults={"min_quantity": 2, "unit": "pcs"},
    foreign_keys=(ForeignKey(VESSELS),),
)

QHSE_REPORTS = Table(
    "qhse_reports",
    columns={
        "report_id": "string",
        "vessel_id": "string",
        "report_type": "string",
        "title": "string",
        "due_date": "date",
        "closed_at": "timestamp",
        "status": "string",
        "priority": "string",
    },
    key=("report_id",),
    kept=("vessel_id", "report_type"),
    allowed={"status": ("open", "due_soon", "overdue", "closed")},
    defaults={"priority": "normal"},
    foreign_keys=(ForeignKey(VESSELS),),
)

# The ten entities in topological order, parents first.
ENTITIES = (
    VESSELS,
    COMPONENTS,
    CREW_MEMBERS,
    RUNNING_HOURS,
    MAINTENANCE_JOBS,
    CERTIFICATES,
    REST_VIOLATIONS,
    VOYAGES,
    PARTS,
    QHSE_REPORTS,
)

# Entities grouped by dependency level; each depends only on entities in earlier levels.
DEPENDENCY_LEVELS = (ENTITIES[:1], ENTITIES[1:3], ENTITIES[3:])

KPI_MEASURES = {
    "engine_hours_total": "decimal(20,2)",
    "engine_hours_last_7d": "decimal(20,2)",
    "jobs_open": "bigint",
    "jobs_overdue": "bigint",
    "certs_valid": "bigint",
    "certs_expiring_30d": "bigint",
    "certs_expiring_7d": "bigint",
    "certs_expired": "bigint",
    "rest_violations_30d": "bigint",
    "crew_onboard": "bigint",
    "parts_below_min": "bigint",
    "qhse_open": "bigint",
    "qhse_overdue": "bigint",
}

KPI_SNAPSHOTS = Table(
    "kpi_vessel_daily",
    columns={
        "vessel_id": "string",
        "vessel_name": "string",
        "kpi_date": "date",
        **KPI_MEASURES,
    },
    key=("vessel_id", "kpi_date"),
    bookkeeping={},
    period=PeriodPartitioning("kpi_date"),
    sql_name="mv_kpi_vessel_daily",
)


def get_entity(name: str) -> Table:
    """Return the entity with the given name, or raise `ValueError` if it is unknown."""
    for table in ENTITIES:
        if table.name == name:
            return table
    valid_names = ", ".join(table.name for table in ENTITIES)
    raise ValueError(f"unknown entity {name!r}; choose from {valid_names}")


def with_ancestors(tables: Iterable[Table]) -> tuple[Table, ...]:
    """Return the given entities and their transitive dependencies in topological order."""
    required_tables = set(tables)
    for table in reversed(ENTITIES):
        if table in required_tables:
            required_tables.update(
                foreign_key.parent for foreign_key in table.foreign_keys
            )
    return tuple(table for table in ENTITIES if table in required_tables)
