"""Tests that an incrementally refreshed KPI snapshot matches a full recompute on any date."""

from __future__ import annotations

import re
import shutil
from dataclasses import replace
from datetime import timedelta

import pytest

from keelwatch import Layout, LoadOptions, Store, run_load
from keelwatch.plans import kpi, movements, purge
from keelwatch.schema import tables
from keelwatch.sources.store import TableVersion
from tests.small_fleet import NOW, record


def assert_matches_full_recompute(store, settings):
    expected_df = kpi.compute_vessel_kpis(store.read, settings)
    assert sorted(kpi.read_snapshot(store, settings.today).collect()) == sorted(
        expected_df.collect()
    )


@pytest.fixture
def no_recount(monkeypatch):
    monkeypatch.setattr(
        kpi, "publish", lambda *_: pytest.fail("everything was counted again")
    )


@pytest.fixture
def load(land, settings):
    def load_entities(store, entities, **rows_by_feed):
        options = LoadOptions(
            entities=tuple(entities.split()), count_records=False, publish=False
        )
        run_load(land(**rows_by_feed), store, settings, options)

    return load_entities


def test_incremental_refresh_handles_combined_vessel_crew_and_violation_changes(
    spark, own_store, load, settings, no_recount
):
    store = Store(spark, own_store.root.path, Layout(bucket_bytes=1000))
    load(
        store,
        "vessels crew_members rest_hours",
        raw_vessels=[record(id="A"), record(id="C", name="Curlew"), record(id="D")],
        raw_crew=[
            record(id="m1", vesselId="C"),
            record(id="m2"),
            record(id="m4", vesselId="B"),
        ],
        raw_rest_hours=[
            record("A", crewMemberId=member_id, date=day, restHours=3)
            for member_id in ("m1", "m3", "m4")
            for day in ("2026-04-29", "2026-04-30", "2026-05-28")
        ],
    )
    movements.refresh_snapshot(store, settings)
    assert_matches_full_recompute(store, settings)

    purge.delete(store, {tables.VESSELS: spark.sql("SELECT 'B' AS vessel_id")})
    movements.refresh_snapshot(store, settings)
    assert_matches_full_recompute(store, settings)


def test_incremental_refresh_shifts_rolling_windows_forward_and_backward(
    own_store, settings, no_recount
):
    # The only recent delta is from May 29th at 08:00, and the violations are from May 28th.
    for offset_hours in (6 * 24 + 5, 6 * 24 + 6, 29 * 24, 29 * 24 + 1, 28 * 24, 1):
        later_settings = replace(settings, now=NOW + timedelta(hours=offset_hours))
        movements.refresh_snapshot(own_store, later_settings)
        assert_matches_full_recompute(own_store, later_settings)
    short_window_settings = replace(
        later_settings, engine_hours_days=0, violation_days=1
    )
    movements.refresh_snapshot(own_store, short_window_settings)
    assert_matches_full_recompute(own_store, short_window_settings)


def test_falls_back_to_full_recompute_when_superseded_files_are_missing(
    spark, own_store, load, settings, tmp_path
):
    load(own_store, "certificates", raw_certificates=[record("B", id="c3")])
    superseded_paths = own_store.superseded(tables.CERTIFICATES)

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    store = Store(
        spark,
        shutil.copytree(
            own_store.root.path, tmp_path / "kept", ignore=ignore_superseded
        ),
    )
    assert kpi.SnapshotInputs.last_published(store) is None
    movements.refresh_snapshot(store, settings)
    assert_matches_full_recompute(store, settings)


def test_changed_readings_are_summed_per_vessel_with_hash_aggregate(
    small_store, settings
):
    new_inputs = kpi.SnapshotInputs.current(small_store, settings)
    old_inputs = replace(
        new_inputs, versions=dict.fromkeys(new_inputs.versions, TableVersion())
    )
    changes_df = movements.between(small_store, old_inputs, new_inputs)
    plan = changes_df._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"HashAggregate.*partial_sum\(engine_hours_last_7d", plan)
    actual_df = changes_df.select("vessel_id", "new_name", *tables.KPI_MEASURES)
    assert sorted(actual_df.collect()) == sorted(
        kpi.read_snapshot(small_store).drop("kpi_date").collect()
    )
