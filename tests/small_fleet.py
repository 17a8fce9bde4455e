"""A synthetic two-vessel dataset, small enough to calculate expected results by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count

NOW = datetime(2026, 5, 30, 3)
_seq_counter = count(1)


def record(
    vessel_id: str | None = None, *, days_ago: int = 0, context=None, **payload
) -> dict:
    """Build a feed row with a higher `seq` than any previously built row."""
    return {
        "seq": next(_seq_counter),
        "fetched_at": NOW - timedelta(days=days_ago),
        "vessel_id": vessel_id,
        "job_feed": "active",
        "payload": payload,
        **(context or {}),
    }


ROWS = {
    "raw_vessels": [record(id="A", name="Albatross"), record(id="B", name="Bittern")],
    "raw_components": [
        record("A", id="engine", name="Engine"),
        record("A", id="pump", name="Pump"),
        record("B", id="winch", name="Winch"),
    ],
    "raw_running_hours": [
        record("A", componentId="engine", date="2026-05-28T08:00", hours=1000.5),
        record("A", componentId="engine", date="2026-05-29T08:00", hours=1024),
        record("A", componentId="pump", date="2026-05-28T08:00", hours=300),
        record("B", componentId="winch", date="2026-05-29T08:00", hours=80.75),
    ],
    "raw_jobs": [
        record("A", id="j1", name="Clean filter", dueDate="2026-06-15"),
        record("A", id="j2", name="Change oil", dueDate="2026-04-01"),
        record("B", id="j3", name="Grease drum", context={"job_feed": "history"}),
    ],
    "raw_certificates": [
        record("A", id="c1", name="Radio", expiryDate="2026-06-05"),
        record("A", id="c2", name="Hull", expiryDate="2027-06-01"),
        record("B", id="c3", name="Radio", expiryDate="2026-05-10"),
    ],
    "raw_crew": [
        record(id="m1", vesselId="A", firstName="Ana", lastName="Reef"),
        record(id="m2", vesselId="A", firstName="Bo", lastName="Tide"),
        record(id="m3", vesselId="B", firstName="Cy", lastName="Keel"),
    ],
    "raw_contracts": [
        record(context={"crew_member_id": "m1"}, endDate="2026-07-15"),
        record(context={"crew_member_id": "m2"}, endDate="2026-08-01"),
        record(context={"crew_member_id": "m3"}, endDate="2026-06-01"),
    ],
    "raw_rest_hours": [
        record("A", crewMemberId="m1", date="2026-05-27", restHours=11),
        record("A", crewMemberId="m1", date="2026-05-28", restHours=8.5),
        record("A", crewMemberId="m2", date="2026-05-28", restHours=9),
    ],
    "raw_voyages": [
        record("A", id="t1", startDate="2026-05-20T06:00", endDate="2026-05-22T14:00"),
        record("B", id="t2", startDate="2026-05-29T06:00"),
    ],
    "raw_stock": [
        record("A", id="p1", name="Filter", quantity=5, minStock=3),
        record("A", id="p2", name="Seal", quantity=1, minStock=3),
        record("A", id="p3", name="Belt", quantity=0),
    ],
    "raw_qhse": [
        record("A", id="q1", title="Loose rail", dueDate="2026-06-10"),
        record("A", id="q2", title="Wet deck", dueDate="2026-04-01"),
        record("B", id="q3", title="Drill", closedDate="2026-05-25"),
    ],
}
