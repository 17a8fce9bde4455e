"""Test that batch and streaming loads touch only affected partitions, regardless of table size."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from keelwatch import LoadFailed, LoadOptions, Store, run_load
from keelwatch.cli import SPECIAL_STREAMS, STORED_TABLES, main
from keelwatch.operators import meters
from keelwatch.plans import kpi
from keelwatch.schema.tables import CERTIFICATES, METER_STATE, RUNNING_HOURS
from keelwatch.streaming import compliance
from tests.small_fleet import ROWS, record
from tests.watched_store import SpyStore

READINGS_ONLY = LoadOptions(
    entities=("running_hours",), recompute_deltas=True, publish=False
)


def make_reading(day, hours):
    return record("A", componentId="pump", date=str(day), hours=hours)


def collect_pump_deltas(store):
    readings_df = store.read(RUNNING_HOURS).where("component_id = 'pump'")
    return dict(
        readings_df.selectExpr("string(date(recorded_at))", "delta_hours").collect()
    )


@pytest.fixture
def watched(spark, own_store):
    return SpyStore(spark, own_store.root.path)


@pytest.fixture
def add(land, settings):
    def load_readings(store, *rows):
        run_load(land(raw_running_hours=rows), store, settings, READINGS_ONLY)

    return load_readings


def test_loading_readings_touches_only_adjacent_partitions(watched, add, settings):
    add(
        watched,
        *[
            make_reading(date(2025, 5, 1) + timedelta(15 * n), 10 * n)
            for n in range(26)
        ],
    )

    watched.watch()
    add(watched, make_reading("2026-05-30", 304))
    assert watched.days_opened(RUNNING_HOURS) == set()
    assert watched.days_last_written(RUNNING_HOURS) == {"2026-05-30"}

    add(watched, make_reading("2025-05-20", 13))
    assert watched.days_opened(RUNNING_HOURS) == {"2025-05-16", "2025-05-31"}
    assert watched.days_last_written(RUNNING_HOURS) == {"2025-05-20", "2025-05-31"}

    watched.watch()
    kpi.publish(watched, settings)
    assert min(watched.days_opened(RUNNING_HOURS)) == "2026-05-28"
    deltas = collect_pump_deltas(watched)
    assert [deltas[day] for day in ("2025-05-20", "2025-05-31", "2026-05-30")] == [
        3,
        7,
        4,
    ]


def test_meter_state_encodes_all_reading_days_compactly(own_store, add):
    days = [
        date(2026, 5, 28) - timedelta(days_ago)
        for days_ago in (0, 1, 63, 64, 65, 21_000)
    ]
    add(own_store, *[make_reading(day, 1) for day in days])
    state_df = own_store.read(METER_STATE).where("component_id = 'pump'")
    assert (
        sorted(row.recorded_at for row in meters.get_reading_days(state_df).collect())
        == days[::-1]
    )
    (pump_state,) = state_df.collect()
    assert (pump_state.hours_value, len(pump_state.days)) == (300, 3)


def test_failed_partition_rewrite_leaves_table_unchanged(spark, own_store, add):
    class FailingStore(Store):
        def write(self, table, df, **options):
            assert [partition.period for partition in options["replaces"]] == [
                "2026-05-28"
            ]
            super().write(table, df, **{**options, "worth_keeping": self.fail})

        def fail(self, counts):
            raise OSError("a made-up fault")

    late_reading = make_reading("2026-05-01", 250)
    with pytest.raises(LoadFailed, match="a made-up fault"):
        add(FailingStore(spark, own_store.root.path), late_reading)
    assert collect_pump_deltas(own_store) == {"2026-05-28": None}
    add(own_store, late_reading)
    assert collect_pump_deltas(own_store) == {"2026-05-01": None, "2026-05-28": 50}


def test_compliance_recomputes_only_days_with_new_records(watched, land, settings):
    job = compliance.rest_compliance(watched, settings)
    job.handle(land(**ROWS))
    watched.watch()
    violation = record("A", crewMemberId="m2", date="2026-05-27", restHours=4)
    job.handle(land(raw_rest_hours=[violation]))
    assert watched.days_opened(compliance.MEMBER_DAYS) == {"2026-05-27"}
    assert watched.days_last_written(compliance.DAILY_COMPLIANCE) == {"2026-05-27"}
    counts = watched.read(compliance.DAILY_COMPLIANCE).orderBy("period_date").collect()
    assert [row[2:] for row in counts] == [(2, 1, 4), (2, 2, 8.5)]


def test_batch_replay_is_idempotent_and_compaction_covers_all_tables(
    watched, land, settings
):
    new_rows = {
        "raw_certificates": [
            record("A", id="c9", expiryDate="2026-01-01"),
            record("X", id="c8"),
        ],
        "raw_running_hours": [make_reading("2026-05-01", 250)],
    }
    batch = land(**{**ROWS, **new_rows})
    for make_job in SPECIAL_STREAMS.values():
        make_job(watched, settings).handle(batch)
        versions = watched.versions()
        make_job(watched, settings).handle(batch)
        assert watched.versions() == versions

    assert {str(path.parent) for path in versions} <= {
        (watched.root / table.name).path for table in STORED_TABLES
    }
    certificates = sorted(watched.read(CERTIFICATES).collect())
    assert main(["compact", "--store", watched.root.path]) == 0
    assert sorted(watched.read(CERTIFICATES).collect()) == certificates
    assert [path[-2:] for path in watched.superseded(CERTIFICATES)] == ["01"]
