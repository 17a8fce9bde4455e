"""Schemas of the landed feeds: file columns and JSON payload fields.

Every feed row has a `seq` (arrival order; rows with the same value are duplicates), the
`fetched_at` timestamp of its run, the request context columns, and the raw record in `payload`.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class FieldType(Enum):
    """The type that a field's JSON value is parsed as; see `keelwatch.functions.values`."""

    TEXT = "text"
    ID = "id"
    NUMBER = "number"
    DATE = "date"
    TIME = "time"
    FLAG = "flag"


@dataclass(frozen=True)
class Field:
    """A payload field and its JSON key aliases, in priority order."""

    name: str
    kind: FieldType
    spellings: tuple[str, ...]


@dataclass(frozen=True)
class Feed:
    """A landed feed definition. `context` lists the string columns that hold request metadata."""

    name: str
    context: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def short_name(self) -> str:
        """The feed name without the `raw_` prefix, as used in responses and reports."""
        return self.name.removeprefix("raw_")

    @property
    def columns(self) -> list[str]:
        """The column names of the landed files."""
        return ["seq", "fetched_at", *self.context, "payload"]

    @property
    def schema(self) -> str:
        """The schema of the landed files as a DDL string."""
        context_ddl = "".join(f"{column} STRING, " for column in self.context)
        return f"seq BIGINT, fetched_at TIMESTAMP, {context_ddl}payload STRING"


def _make_field(name: str, field_type: FieldType, aliases: str) -> Field:
    return Field(name, field_type, tuple(aliases.split()))


# The aliases below are the JSON keys that the ship-management service uses for each field.
VESSELS = Feed(
    "raw_vessels",
    context=(),
    fields=(
        _make_field("vessel_id", FieldType.ID, "vesselId VesselId id Id Number number"),
        _make_field("name", FieldType.TEXT, "name Name vesselName VesselName"),
        _make_field(
            "imo_number", FieldType.TEXT, "imoNumber IMONumber imo Number number"
        ),
        _make_field("flag", FieldType.TEXT, "flag Flag flagState"),
    ),
)

COMPONENTS = Feed(
    "raw_components",
    context=("vessel_id",),
    fields=(
        _make_field("component_id", FieldType.ID, "componentId ComponentId id Id"),
        _make_field("name", FieldType.TEXT, "name Name componentName"),
        _make_field("code", FieldType.TEXT, "code Code componentCode"),
        _make_field("component_type", FieldType.TEXT, "type Type componentType"),
        _make_field("is_counter", FieldType.FLAG, "isCounter IsCounter hasCounter"),
    ),
)

RUNNING_HOURS = Feed(
    "raw_running_hours",
    context=("vessel_id",),
    fields=(
        _make_field("component_id", FieldType.ID, "componentId ComponentId"),
        _make_field(
            "recorded_at", FieldType.TIME, "date Date recordedAt RecordedAt timestamp"
        ),
        _make_field(
            "hours_value", FieldType.NUMBER, "hours Hours value Value runningHours"
        ),
    ),
)

JOBS = Feed(
    "raw_jobs",
    context=("vessel_id", "job_feed"),
    fields=(
        _make_field("job_id", FieldType.ID, "jobId JobId id Id"),
        _make_field("component_id", FieldType.ID, "componentId ComponentId"),
        _make_field("job_name", FieldType.TEXT, "name Name jobName description"),
        _make_field(
            "due_date", FieldType.DATE, "dueDate DueDate nextDueDate NextDueDate"
        ),
        _make_field(
            "closed_at", FieldType.TIME, "closedDate ClosedDate doneDate completedAt"
        ),
        _make_field("maintenance_type", FieldType.TEXT, "type Type maintenanceType"),
        _make_field("hours_at_due", FieldType.NUMBER, "hoursAtDue HoursAtDue"),
    ),
)

CERTIFICATES = Feed(
    "raw_certificates",
    context=("vessel_id",),
    fields=(
        _make_field("cert_id", FieldType.ID, "certificateId CertificateId id Id"),
        _make_field("crew_member_id", FieldType.ID, "crewMemberId CrewMemberId"),
        _make_field("cert_type", FieldType.TEXT, "type Type certificateType certType"),
        _make_field("cert_name", FieldType.TEXT, "name Name certificateName"),
        _make_field(
            "issued_at", FieldType.DATE, "issueDate IssueDate issuedDate validFrom"
        ),
        _make_field(
            "expires_at", FieldType.DATE, "expiryDate ExpiryDate expireDate validTo"
        ),
    ),
)

CREW = Feed(
    "raw_crew",
    context=(),
    fields=(
        _make_field("crew_member_id", FieldType.ID, "crewMemberId CrewMemberId id Id"),
        _make_field("vessel_id", FieldType.ID, "vesselId VesselId"),
        _make_field("first_name", FieldType.TEXT, "firstName FirstName"),
        _make_field("last_name", FieldType.TEXT, "lastName LastName"),
        _make_field("rank", FieldType.TEXT, "rank Rank rankName"),
        _make_field("nationality", FieldType.TEXT, "nationality Nationality"),
        _make_field("contract_start", FieldType.DATE, "contractStart"),
        _make_field("contract_end", FieldType.DATE, "contractEnd"),
    ),
)

CONTRACTS = Feed(
    "raw_contracts",
    context=("crew_member_id",),
    fields=(
        _make_field("contract_start", FieldType.DATE, "startDate StartDate"),
        _make_field("contract_end", FieldType.DATE, "endDate EndDate"),
    ),
)

REST_HOURS = Feed(
    "raw_rest_hours",
    context=("vessel_id",),
    fields=(
        _make_field("crew_member_id", FieldType.ID, "crewMemberId CrewMemberId"),
        _make_field("period_date", FieldType.DATE, "date Date period Period"),
        _make_field(
            "rest_hours_actual",
            FieldType.NUMBER,
            "restHours RestHours hoursRest actualRestHours",
        ),
    ),
)

VOYAGES = Feed(
    "raw_voyages",
    context=("vessel_id",),
    fields=(
        _make_field("voyage_id", FieldType.ID, "voyageId VoyageId id Id"),
        _make_field(
            "departure_port", FieldType.TEXT, "departurePort DeparturePort from"
        ),
        _make_field("arrival_port", FieldType.TEXT, "arrivalPort ArrivalPort to"),
        _make_field(
            "departure_date", FieldType.TIME, "departureDate DepartureDate startDate"
        ),
        _make_field("arrival_date", FieldType.TIME, "arrivalDate ArrivalDate endDate"),
        _make_field("voyage_type", FieldType.TEXT, "type Type voyageType"),
    ),
)

STOCK = Feed(
    "raw_stock",
    context=("vessel_id",),
    fields=(
        _make_field("part_id", FieldType.ID, "partId PartId id Id"),
        _make_field("part_name", FieldType.TEXT, "name Name partName"),
        _make_field("part_number", FieldType.TEXT, "partNumber PartNumber number"),
        _make_field(
            "quantity", FieldType.NUMBER, "quantity Quantity stockQuantity qty"
        ),
        _make_field(
            "min_quantity", FieldType.NUMBER, "minimumQuantity MinimumQuantity minStock"
        ),
        _make_field("unit", FieldType.TEXT, "unit Unit"),
    ),
)

QHSE = Feed(
    "raw_qhse",
    context=("vessel_id",),
    fields=(
        _make_field("report_id", FieldType.ID, "reportId ReportId id Id"),
        _make_field("report_type", FieldType.TEXT, "type Type reportType"),
        _make_field("title", FieldType.TEXT, "title Title name Name"),
        _make_field("due_date", FieldType.DATE, "dueDate DueDate"),
        _make_field("closed_at", FieldType.TIME, "closedDate ClosedDate completedAt"),
        _make_field("priority", FieldType.TEXT, "priority Priority"),
    ),
)

# A vessel's other feeds are only requested when its ID appears under one of these aliases.
REQUEST_ID_ALIASES = ("vesselId", "id", "VesselId")

ALL_FEEDS = (
    VESSELS,
    COMPONENTS,
    RUNNING_HOURS,
    JOBS,
    CERTIFICATES,
    CREW,
    CONTRACTS,
    REST_HOURS,
    VOYAGES,
    STOCK,
    QHSE,
)

# Single-entity runs land raw response bodies without unpacking them into the feeds.
RESPONSES_NAME = "raw_responses"
RESPONSES_SCHEMA = "seq BIGINT, fetched_at TIMESTAMP, feed STRING, vessel_id STRING, page_no INT, body STRING"
