"""Tests that successive runs on one store never overwrite newer data or restore purged rows."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from keelwatch.cli import main
from keelwatch.plans import kpi
from keelwatch.plans.quarantine import read_quarantine
from keelwatch.schema import tables
from tests.landing_files import write_landing
from tests.small_fleet import NOW, ROWS, record
from tests.watched_store import SpyStore


def fetched_after(hours):
    return {"fetched_at": NOW + timedelta(hours=hours)}


def make_response(feed, body, hours, vessel_id=None, **envelope):
    page = {"feed": feed, "page_no": 1, "body": json.dumps(body)}
    return record(vessel_id, context={**page, **fetched_after(hours), **envelope})


def collect_ids(df):
    return sorted(row[0] for row in df.collect())


@pytest.fixture
def run(own_store, tmp_path_factory):
    """Land the given rows and run a CLI command on the small fleet's store, `hours` after NOW."""

    def run_command(command, hours, **rows):
        landing_args = (
            ["--landing", write_landing(tmp_path_factory.mktemp("day"), rows)]
            if rows
            else []
        )
        now = fetched_after(hours)["fetched_at"].isoformat()
        assert (
            main(
                [
                    *command.split(),
                    *landing_args,
                    "--store",
                    own_store.root.path,
                    "--now",
                    now,
                ]
            )
            == 0
        )

    return run_command


def test_malformed_vessel_list_purges_nothing(own_store, run):
    # The truncated record and the error response are both synthetic.
    malformed = [record(context={"payload": '{"id": "A'}), record(name="No id")]
    error = make_response("vessels", {"id": 500, "name": "Busy"}, 1)
    with pytest.raises(SystemExit, match="no usable vessels"):
        run("purge", 2, **{**ROWS, "raw_vessels": malformed, "raw_responses": [error]})
    run("refresh --entity vessels", 2, raw_responses=[error])
    assert collect_ids(own_store.read(tables.VESSELS)) == ["A", "B"]


def test_purged_rows_are_removed_from_snapshot_and_not_reloaded(own_store, run):
    next_day = {
        "raw_vessels": [record(id="A", name="Albatross", context=fetched_after(24))],
        "raw_components": [record("A", id="engine", context=fetched_after(24))],
        "raw_crew": [record(id="m1", vesselId="A", context=fetched_after(24))],
        "raw_running_hours": [
            record("A", componentId="engine", date="2026-01-01", hours=5)
        ],
    }
    landed = {name: [*rows, *next_day.get(name, [])] for name, rows in ROWS.items()}
    for command, reading_count in (("purge", 2), ("load --mode catch-up", 3)):
        run(command, 24, **landed)
        assert (
            collect_ids(kpi.read_snapshot(own_store))
            == collect_ids(own_store.read(tables.VESSELS))
            == ["A"]
        )
        assert collect_ids(own_store.read(tables.CREW_MEMBERS)) == ["m1"]
        assert (
            collect_ids(own_store.read(tables.RUNNING_HOURS))
            == ["engine"] * reading_count
        )


def test_retry_loads_records_of_late_arriving_parent_and_is_idempotent(
    spark, own_store, run
):
    landed = {
        "raw_components": [record("C", id="crane")],
        "raw_running_hours": [
            record(
                "C", componentId="crane", date="2026-05-29T01:02:03.456789", hours=7
            ),
            record("C", componentId="hoist", date="2026-05-29", hours=8),
        ],
        "raw_jobs": [
            record("C", id="j9", name="First"),
            record("A", id="j9", dueDate="2027-01-01"),
        ],
        "raw_responses": [
            make_response("certificates", [{"id": "c9"}], 1, "C"),
            make_response("vessels", [{"id": "C"}], 2),
        ],
    }
    for command in ("load", "refresh", "refresh --entity vessels"):
        run(command, 2, **landed)
    run("retry", 3)

    store = SpyStore(spark, own_store.root.path)
    job = store.read(tables.MAINTENANCE_JOBS).where("job_id = 'j9'").first()
    assert (job.vessel_id, job.job_name, job.due_date.year) == ("C", "First", 2027)
    (reading,) = store.read(tables.RUNNING_HOURS).where("vessel_id = 'C'").collect()
    assert reading.recorded_at.microsecond == 456789
    assert collect_ids(store.read(tables.CERTIFICATES).where("vessel_id = 'C'")) == [
        "c9"
    ]
    assert (
        kpi.read_snapshot(store).where("vessel_id = 'C'").first().engine_hours_total
        == 7
    )
    (quarantined,) = read_quarantine(store, "running_hours").collect()
    assert quarantined.reasons == ["component_id:unknown_parent"]

    versions = store.versions()
    run("retry", 3)
    assert store.versions() == versions
