"""Check query results against values calculated by hand from a small synthetic dataset."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from keelwatch import Mode
from keelwatch.queries import analysis, dashboard, inspection, kpis, stages
from tests.landing_files import write_landing
from tests.small_fleet import ROWS, record


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Provide a helper that runs a query on the small fleet dataset plus any extra rows.

    The helper returns the selected columns as a sorted list of tuples.
    """

    def run_query(query, columns, extra_rows=(), **options):
        rows = {
            name: [*base, *dict(extra_rows).get(name, [])]
            for name, base in ROWS.items()
        }
        result_df = query(
            spark, write_landing(tmp_path_factory.mktemp("feeds"), rows), **options
        )
        return sorted(map(tuple, result_df.select(columns.split()).collect()), key=repr)

    return run_query


def test_direct_queries_keep_duplicate_orphaned_and_undated_readings(answer):
    extra_rows = {
        "raw_running_hours": [
            record("A", componentId="pump", date="2026-05-01", hours=5000),
            record("A", componentId="pump", date="2026-05-02", hours=290),
            record("A", componentId="pump", date="2026-05-28T08:00", hours=301),
            record("B", componentId="ghost", hours=99),
        ],
        "raw_rest_hours": [
            record("A", crewMemberId="m1", date="2026-05-28", restHours=8.5),
            record("A", crewMemberId="stowaway", date="2026-05-28", restHours=2),
        ],
        "raw_certificates": [record("A", id="c1", expiryDate="2026-06-05")],
    }
    today = date(2026, 5, 30)
    assert answer(kpis.kpi_vessel_direct, "*", extra_rows) == [
        (
            "A",
            "Albatross",
            today,
            5000,
            Decimal("34.5"),
            1,
            1,
            1,
            2,
            2,
            0,
            3,
            2,
            2,
            0,
            1,
        ),
        ("B", "Bittern", today, 99, 0, 0, 0, 0, 0, 0, 1, 0, 1, 0, 0, 0),
    ]
    columns = "component_name hours_value delta_hours"
    assert set(answer(dashboard.direct_running_hours, columns, extra_rows)) == {
        *[("Engine", Decimal("1000.5"), None), ("Engine", 1024, Decimal("23.5"))],
        *[
            ("Pump", 5000, None),
            ("Pump", 290, -4710),
            ("Pump", 300, 10),
            ("Pump", 301, 1),
        ],
        *[("Winch", Decimal("80.75"), None), (None, 99, None)],
    }
    assert answer(
        dashboard.direct_rest_violations, "crew_name severity", extra_rows
    ) == [
        *[("Ana Reef", "major")] * 2,
        ("Bo Tide", "major"),
        (None, "critical"),
    ]


def test_direct_report_bundle_filters_by_vessel(answer):
    actual = answer(dashboard.direct_report_bundle, "*", vessel_name="Bittern")
    reports = ("certs", "crew", "hours", "kpi", "voyages")
    assert actual == [(report, "B", "Bittern", 1) for report in reports]


def test_full_mode_extraction_includes_earlier_runs(answer):
    extra_rows = {
        "raw_running_hours": [
            record("A", componentId="old", date="2025-01-01", days_ago=9)
        ]
    }
    assert ("old",) not in answer(
        stages.extract_running_hours, "component_id", extra_rows
    )
    assert ("old",) in answer(
        stages.extract_running_hours, "component_id", extra_rows, mode=Mode.FULL
    )


def test_port_stays_flag_overlaps_and_missing_legs(answer):
    def make_leg(voyage_id, ports, start, end):
        route = dict(zip(("from", "to"), ports.split()))
        times = {"startDate": f"2026-04-{start}", "endDate": end and f"2026-04-{end}"}
        return record("B", id=voyage_id, **times, **route)

    legs = [
        make_leg("a", "Oslo Kiel", "01", "03"),
        make_leg("b", "Kiel Riga", "04T12:00", "08"),
        make_leg("c", "Riga Hull", "07", "10"),
        make_leg("d", "Cork Oslo", "12", None),
    ]
    columns = "voyage_id port stay_hours finding"
    assert answer(analysis.port_stays, columns, {"raw_voyages": legs}) == [
        ("a", "Kiel", 36, None),
        ("b", "Riga", -24, "overlap"),
        ("c", "Hull", 48, "missing_leg"),
    ]


def test_job_postponements_count_only_changes_to_a_later_due_date(answer):
    due_dates = ["2026-06-01", "2026-06-01", None, "2026-05-31", "2026-06-10"]
    extra_rows = {"raw_jobs": [record("A", id="j2", dueDate=due) for due in due_dates]}
    columns = "job_id postponements days_postponed when_overdue"
    assert answer(analysis.job_postponements, columns, extra_rows) == [
        ("j2", 2, 61 + 10, 1)
    ]


def test_weekly_rest_shortfalls_use_latest_records_and_require_complete_weeks(answer):
    hours = [*enumerate([10.5] * 7, 1), (8, 16), (3, 9), (10, 1)]
    rows = [
        record("B", crewMemberId="m3", date=f"2026-05-{d:02}", restHours=h)
        for d, h in hours
    ]
    actual = answer(analysis.weekly_rest_shortfalls, "*", {"raw_rest_hours": rows})
    assert actual == [("m3", date(2026, 5, 7), 72, 1)]


def test_rows_missing_from_feed_are_stale_unless_closed(answer):
    extra_rows = {
        "raw_stock": [
            record("B", id="p1", days_ago=4),
            record("A", id="p1", days_ago=4),
        ],
        "raw_qhse": [
            record("A", id="q7", days_ago=2),
            record("A", id="q8", dueDate="2026-06-30", days_ago=2),
            record("A", id="q9", closedDate="2026-05-01", days_ago=2),
        ],
    }
    columns = "record_id vessel_id days_unseen vessel_answered"
    assert answer(inspection.check_stale_rows, columns, extra_rows) == [
        ("p1", "B", 4, False),
        ("q7", "A", 2, True),
    ]


def test_printed_report_filters_by_section_and_vessel(answer):
    extra_rows = {
        "raw_stock": [
            record("A", id="p2", name="Seal – " + "x" * 30, quantity=1, unit="")
        ]
    }
    columns = "key_id key_rest cell_2 cell_4 cell_5 cell_6 cell_7"
    options = {"names": ["rest", "stock", "voyages"], "vessel_name": "Albatross"}
    assert answer(dashboard.export_printed_report, columns, extra_rows, **options) == [
        ("m1", "2026-05-28", "Ana Reef", "2026-05-28", "8.5", "1.5", "major"),
        ("m2", "2026-05-28", "Bo Tide", "2026-05-28", "9.0", "1.0", "major"),
        ("p2", "A", "Seal - " + "x" * 21, "1", "2", "", None),
        ("p3", "A", "Belt", "0", "2", "pcs", None),
        ("t1", "", "-", "20/05/26 06:00", "22/05/26 14:00", "2.3j", "completed"),
    ]
