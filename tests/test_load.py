"""Tests for loading: merges across runs, quarantine, load options and failure recovery."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from keelwatch import Landing, LoadFailed, LoadOptions, Mode, run_load
from keelwatch.plans import history, kpi, purge, refresh
from keelwatch.plans.quarantine import read_quarantine
from keelwatch.plans.readings import correct_stale_deltas
from keelwatch.schema import tables
from keelwatch.sources.landing import read_responses
from tests.landing_files import write_landing
from tests.small_fleet import NOW, ROWS, record


@pytest.fixture
def load(land, settings):
    """Provide a helper that loads entities from per-feed rows and returns the last one's audit."""

    def load_entities(store, entities, rows_by_feed, *, settings=settings, **kwargs):
        options = LoadOptions(entities=tuple(entities.split()), publish=False, **kwargs)
        return run_load(land(**rows_by_feed), store, settings, options).entities[-1]

    return load_entities


def collect_sorted_rows(store, table, *columns):
    return sorted(store.read(table, bookkeeping=True).select(*columns or "*").collect())


def make_reading(month_day, hours):
    return record("A", componentId="pump", date=f"2026-{month_day}", hours=hours)


def collect_pump_deltas(store):
    readings_df = store.read(tables.RUNNING_HOURS).where("component_id = 'pump'")
    return [row.delta_hours for row in readings_df.orderBy("recorded_at").collect()]


def test_small_fleet_kpis_match_hand_calculated_values(small_store):
    assert sorted(kpi.read_snapshot(small_store).drop("kpi_date").collect()) == [
        ("A", "Albatross", 1324, Decimal("23.5"), 1, 1, 1, 0, 1, 0, 2, 2, 2, 1, 1),
        ("B", "Bittern", Decimal("80.75"), 0, 0, 0, 0, 0, 0, 1, 0, 1, 0, 0, 0),
    ]


def test_upsert_preserves_insert_only_columns_and_overwrites_with_nulls(
    own_store, load
):
    batch = {
        "raw_jobs": [
            record("B", id="j2", name="Renamed"),
            record("B", id="j4", name="New"),
        ]
    }
    audit = load(own_store, "maintenance_jobs", batch)
    assert (audit.inserted, audit.updated) == (1, 1)
    columns = ("job_id", "vessel_id", "job_name", "due_date")
    jobs = collect_sorted_rows(own_store, tables.MAINTENANCE_JOBS, *columns)
    assert jobs[1] == ("j2", "A", "Change oil", None)
    assert len(jobs) == 4


def test_empty_and_replayed_batches_are_no_ops(own_store, load):
    entities = "maintenance_jobs running_hours"
    latest_batch = {
        "raw_jobs": [record("A", id="j2")],
        "raw_running_hours": [make_reading("05-29", 310)],
    }
    load(own_store, entities, latest_batch)
    expected = [
        collect_sorted_rows(own_store, tables.get_entity(name))
        for name in entities.split()
    ]
    for batch in ({}, latest_batch, ROWS):
        load(own_store, entities, batch)
        assert [
            collect_sorted_rows(own_store, tables.get_entity(name))
            for name in entities.split()
        ] == expected


def test_replay_does_not_revert_row_when_seq_and_fetch_time_disagree(own_store, load):
    fetched_later = record(id="C", name="Later")
    higher_seq = record(id="C", name="Earlier", days_ago=1)
    names = []
    for vessel_record in (higher_seq, fetched_later, higher_seq):
        load(
            own_store, "vessels", {"raw_vessels": [vessel_record]}, count_records=False
        )
        names.append(collect_sorted_rows(own_store, tables.VESSELS)[-1].name)
    assert names == ["Earlier", "Later", "Later"]


@pytest.mark.parametrize(("recompute", "last_delta"), [(False, 30), (True, 20)])
def test_late_reading_leaves_next_delta_stale_unless_recomputed(
    own_store, load, recompute, last_delta
):
    load(
        own_store, "running_hours", {"raw_running_hours": [make_reading("03-01", 270)]}
    )
    assert collect_pump_deltas(own_store) == [None, 30]
    late_batch = {
        "raw_running_hours": [make_reading("04-01", 280), make_reading("03-01", 1)]
    }
    load(own_store, "running_hours", late_batch, recompute_deltas=recompute)
    assert collect_pump_deltas(own_store) == [None, 10, last_delta]
    snapshot_ids = collect_sorted_rows(own_store, tables.RUNNING_HOURS, "snapshot_id")
    assert len(set(snapshot_ids)) == len(snapshot_ids) == 6


def test_stale_deltas_can_be_corrected_later(own_store, load):
    for batch in (
        [make_reading("03-01", 270), make_reading("06-01", 305)],
        [make_reading("04-01", 280)],
    ):
        load(own_store, "running_hours", {"raw_running_hours": batch})
    assert collect_pump_deltas(own_store) == [None, 10, 30, 5]
    assert correct_stale_deltas(own_store).revised_deltas == 1
    assert collect_pump_deltas(own_store) == [None, 10, 20, 5]


def test_deltas_remain_correct_in_month_without_new_readings(own_store, load):
    april_readings = [
        make_reading("04-01", 100),
        make_reading("04-02", 101),
        make_reading("04-03", 103),
    ]
    for batch in (
        april_readings,
        [make_reading("03-01", 90), make_reading("05-01", 110)],
    ):
        load(
            own_store,
            "running_hours",
            {"raw_running_hours": batch},
            recompute_deltas=True,
        )
    assert collect_pump_deltas(own_store) == [None, 10, 1, 2, 7, 190]


def test_in_order_readings_are_appended_without_rewriting_files(own_store, load):
    original_files = set(own_store.read(tables.RUNNING_HOURS).inputFiles())
    audit = load(
        own_store,
        "running_hours",
        {"raw_running_hours": [make_reading("05-29", 9_999_999)]},
    )
    assert original_files < set(own_store.read(tables.RUNNING_HOURS).inputFiles())
    assert (audit.inserted, audit.oversized_deltas) == (1, 1)


def test_delta_load_skips_records_older_than_lookback_window(own_store, load, settings):
    batch = {
        "raw_running_hours": [make_reading("05-26", 280), make_reading("05-27", 290)]
    }
    lookback_settings = replace(settings, delta_days=3)
    audit = load(
        own_store, "running_hours", batch, mode=Mode.DELTA, settings=lookback_settings
    )
    assert (audit.raw_records, audit.transformed, audit.inserted) == (2, 1, 1)


def test_thresholds_are_configurable(own_store, load, settings):
    custom_settings = replace(
        settings,
        cert_critical_days=40,
        cert_warning_days=90,
        rest_hours_required=12,
        default_min_quantity=9,
        qhse_due_days=2,
    )
    batch = {
        "raw_certificates": [record("A", id="z", expiryDate="2026-07-05")],
        "raw_rest_hours": [
            record("B", crewMemberId="m3", date="2026-05-01", restHours=11)
        ],
        "raw_stock": [record("A", id="z", quantity=8)],
        "raw_qhse": [record("A", id="z", dueDate="2026-06-02")],
    }
    load(
        own_store,
        "certificates rest_hours parts qhse_reports",
        batch,
        settings=custom_settings,
    )
    assert collect_sorted_rows(own_store, tables.CERTIFICATES)[-1].status == "critical"
    assert collect_sorted_rows(own_store, tables.REST_VIOLATIONS)[-1][2:6] == (
        11,
        12,
        1,
        "major",
    )
    assert collect_sorted_rows(own_store, tables.PARTS)[-1].below_minimum
    assert collect_sorted_rows(own_store, tables.QHSE_REPORTS)[-1].status == "open"


def test_rejected_records_are_quarantined_once_and_fail_strict_load(own_store, load):
    invalid_record = record("nowhere", id="p9", quantity=1e12)
    batch = {
        "raw_stock": [invalid_record, invalid_record, record("B", id="p1", quantity=1)]
    }
    with pytest.raises(LoadFailed, match="1 records were rejected"):
        load(own_store, "parts", batch, strict=True)
    assert len(collect_sorted_rows(own_store, tables.PARTS)) == 3

    assert load(own_store, "parts", batch).rejected == 1
    assert len(collect_sorted_rows(own_store, tables.PARTS)) == 4
    (entry,) = read_quarantine(own_store, "parts").collect()
    assert entry.reasons == ["quantity:out_of_range", "vessel_id:unknown_parent"]
    assert (entry.seq, json.loads(entry.record)["part_id"]) == (
        invalid_record["seq"],
        "p9",
    )


def test_dry_run_writes_nothing(store, land, settings):
    audit = run_load(land(**ROWS), store, settings, LoadOptions(dry_run=True))
    assert sum(entity.transformed for entity in audit.entities) == 28
    assert not Path(store.root.path).exists()


def test_unknown_entity_raises_value_error():
    with pytest.raises(ValueError, match="unknown entity 'boats'"):
        LoadOptions(entities=("boats",))


def test_entity_failure_is_isolated_and_rerun_completes(
    spark, store, settings, tmp_path
):
    options = LoadOptions(entities=("vessels", "certificates", "parts"))
    landing_dir = write_landing(tmp_path / "feeds", ROWS)
    # Deliberately corrupt the stock feed so that the parts load fails.
    Path(landing_dir, "raw_stock.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(LoadFailed) as exc_info:
        run_load(Landing.open(spark, landing_dir), store, settings, options)
    assert list(exc_info.value.audit.errors) == ["parts"]
    kpi_exprs = ["sum(certs_expired)", "sum(parts_below_min)"]
    assert kpi.read_snapshot(store).selectExpr(*kpi_exprs).first() == (1, 0)

    run_load(
        Landing.open(spark, write_landing(tmp_path / "again", ROWS)),
        store,
        settings,
        options,
    )
    assert kpi.read_snapshot(store).selectExpr(*kpi_exprs).first() == (1, 2)


def test_snapshot_refresh_failure_fails_load(own_store, land, settings):
    # Deliberately corrupt a stored file so that the snapshot refresh fails.
    next(Path(own_store.root.path, "parts").rglob("*.parquet")).write_bytes(
        b"not a Parquet file"
    )
    with pytest.raises(LoadFailed, match="kpi_snapshot"):
        run_load(land(), own_store, settings, LoadOptions(entities=("vessels",)))
    assert kpi.read_snapshot(own_store).count() == 2


def test_republish_overwrites_only_target_date(own_store, settings):
    next_month_settings = replace(settings, now=NOW + timedelta(days=30))
    kpi.publish(own_store, next_month_settings)
    kpi.publish(own_store, settings)
    assert own_store.read(tables.KPI_SNAPSHOTS).count() == 4
    latest_df = kpi.read_snapshot(own_store).selectExpr(
        "min(kpi_date)", "sum(rest_violations_30d)"
    )
    assert latest_df.first() == (next_month_settings.today, 0)


def test_backfill_overwrites_only_dates_in_range(own_store, land, settings):
    landing = land(raw_vessels=[record(id="C", days_ago=3)])
    yesterday_settings = replace(settings, now=NOW - timedelta(days=1))
    for num_days in (4, 1):
        history.backfill(landing, own_store, yesterday_settings, num_days)
    snapshots = collect_sorted_rows(
        own_store, tables.KPI_SNAPSHOTS, "kpi_date", "vessel_id"
    )
    assert [(kpi_date.day, vessel_id) for kpi_date, vessel_id in snapshots] == [
        *[(day, "C") for day in (27, 28, 29)],
        *[(30, vessel_id) for vessel_id in "AB"],
    ]


def test_refresh_from_responses_updates_entity_and_kpis(
    spark, own_store, settings, tmp_path
):
    def make_response(feed, body):
        return record("A", context={"feed": feed, "page_no": 1, "body": body})

    payloads = [
        make_reading("05-29", 310)["payload"],
        make_reading("05-30", 315)["payload"],
    ]
    responses = [
        make_response("certificates", '[{"id": "c1", "expiryDate": "2030-01-01"}]'),
        make_response("certificates", "<html>a made-up error page"),
        make_response("running_hours", json.dumps(payloads)),
    ]
    responses_df = read_responses(
        spark, write_landing(tmp_path / "feeds", {"raw_responses": responses})
    )
    kpi_exprs = ["sum(certs_valid)", "sum(engine_hours_last_7d)"]

    refresh.refresh_entity(responses_df, tables.CERTIFICATES, own_store, settings)
    assert kpi.read_snapshot(own_store).selectExpr(*kpi_exprs).first() == (
        2,
        Decimal("23.5"),
    )
    (entry,) = read_quarantine(own_store, "raw_responses").collect()
    assert json.loads(entry.record)["body"] == responses[1]["body"]

    refresh.refresh_entity(responses_df, tables.RUNNING_HOURS, own_store, settings)
    assert kpi.read_snapshot(own_store).selectExpr(*kpi_exprs).first() == (
        2,
        Decimal("38.5"),
    )
    assert (
        len(set(collect_sorted_rows(own_store, tables.RUNNING_HOURS, "snapshot_id")))
        == 6
    )


def test_vessel_delete_cascades_to_child_rows_but_only_unassigns_crew(spark, own_store):
    keys_to_delete = {tables.VESSELS: spark.sql("SELECT 'A' AS vessel_id")}
    purge_counts = {
        result.entity: (result.deleted, result.unassigned)
        for result in purge.delete(own_store, keys_to_delete)
    }
    assert purge_counts["running_hours"] == (3, 0)
    assert purge_counts["crew_members"] == (0, 2)
    assert purge_counts["rest_hours"] == (0, 0)
    crew = collect_sorted_rows(
        own_store, tables.CREW_MEMBERS, "crew_member_id", "vessel_id"
    )
    assert crew == [("m1", None), ("m2", None), ("m3", "B")]
    assert not any(
        result.deleted or result.unassigned
        for result in purge.delete(own_store, keys_to_delete)
    )
