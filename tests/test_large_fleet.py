"""Tests that load and lookup costs scale with the affected data in a store with many buckets."""

from __future__ import annotations

import random
import shutil
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from keelwatch import Landing, LoadOptions, Store, run_load
from keelwatch.operators import merge, meters
from keelwatch.operators.bloom import bloom_semi_join
from keelwatch.plans import drilldown, kpi, movements, purge, readings, reports
from keelwatch.plans.extract import Mode
from keelwatch.plans.normalize import transformed
from keelwatch.schema import feeds, tables
from keelwatch.schema.tables import (
    KPI_SNAPSHOTS,
    MAINTENANCE_JOBS,
    REST_VIOLATIONS,
    RUNNING_HOURS,
)
from keelwatch.sources.partitions import find_compaction_candidates, total_bytes
from keelwatch.sources.pruning import read_by_bucket_keys
from tests.costs import measure_cost
from tests.large_fleet import DAYS, FINE_LAYOUT, PER_VESSEL, large_fleet
from tests.small_fleet import record
from tests.spark_options import options
from tests.test_movements import assert_matches_full_recompute
from tests.watched_store import SpyStore

NUM_VESSELS = 2000
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
METER_ENTITIES = ("vessels", "components", "running_hours")


def make_load_options(*entities, **kwargs):
    return LoadOptions(entities=entities, count_records=False, publish=False, **kwargs)


@pytest.fixture(scope="module")
def loaded(spark, settings, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("large"), FINE_LAYOUT)
    run_load(
        large_fleet(spark, NUM_VESSELS),
        store,
        settings,
        LoadOptions(count_records=False),
    )
    return store


@pytest.fixture
def fleet(spark, loaded, tmp_path):
    """Yield a copy of the loaded store with automatic broadcast joins disabled."""
    with options(spark, NO_BROADCASTS):
        yield SpyStore(
            spark, shutil.copytree(loaded.root.path, tmp_path / "own"), FINE_LAYOUT
        )


def test_upsert_of_scattered_keys_does_not_join_unaffected_rows(fleet, land, settings):
    batch = [
        record("V0", id=f"J{n}", dueDate="2026-01-01") for n in range(0, 21_000, 100)
    ]
    load_options = make_load_options("maintenance_jobs", small_batch=True)
    with measure_cost(fleet.spark) as cost:
        (audit,) = run_load(
            land(raw_jobs=batch), fleet, settings, load_options
        ).entities
    assert (audit.inserted, audit.updated) == (10, 200)
    assert (
        sum(row_count > 2 * len(batch) for row_count in cost.shuffled_by_stage.values())
        == 1
    )
    status_counts = dict(
        fleet.read(MAINTENANCE_JOBS).groupBy("status").count().collect()
    )
    assert status_counts == {"open": NUM_VESSELS * PER_VESSEL - 200, "overdue": 210}


def test_upsert_rewrites_only_buckets_with_updated_rows(fleet, land, settings):
    new_jobs = [record("V0", id=f"N{n}", dueDate="2026-01-01") for n in range(200)]
    postponed_job = record("V7", id="J70", dueDate="2028-01-01")
    partition_history = [fleet.open(MAINTENANCE_JOBS).partitions]
    counts = []
    for batch in (new_jobs, new_jobs, [*new_jobs, postponed_job]):
        (audit,) = run_load(
            land(raw_jobs=batch), fleet, settings, make_load_options("maintenance_jobs")
        ).entities
        partition_history.append(fleet.open(MAINTENANCE_JOBS).partitions)
        counts.append((audit.inserted, audit.updated))
    assert counts == [(200, 0), (0, 0), (0, 1)]

    initial, after_insert, after_replay, after_update = partition_history
    assert initial < after_insert == after_replay
    assert fleet.read(
        MAINTENANCE_JOBS, partitions=after_insert - initial
    ).count() == len(new_jobs)
    assert total_bytes(after_insert - after_update) < 2 * total_bytes(
        after_insert
    ) / len(initial)
    totals_df = fleet.read(MAINTENANCE_JOBS).selectExpr(
        "count(*)", "count(DISTINCT job_id)"
    )
    assert set(totals_df.first()) == {NUM_VESSELS * PER_VESSEL + len(new_jobs)}


def test_repeated_upserts_match_reference_dict_and_stay_compacted(
    fleet, land, settings
):
    rng = random.Random(5)
    initial_count = NUM_VESSELS * PER_VESSEL
    due_dates = {f"J{n}": date(2027, 1, 1) for n in range(initial_count)}
    for day, sample_size in enumerate([0, 0, 3, 0, 8], 1):
        job_ids = [f"N{day}-{n}" for n in range(150)]
        job_ids += rng.sample(
            list(due_dates)[:initial_count], sample_size
        ) + rng.sample(list(due_dates)[initial_count:], sample_size)
        due_dates |= dict.fromkeys(job_ids, date(2026, 1, day))
        batch = [
            record("V3", id=job_id, dueDate=f"2026-01-0{day}") for job_id in job_ids
        ]
        run_load(
            land(raw_jobs=batch), fleet, settings, make_load_options("maintenance_jobs")
        )
        assert not find_compaction_candidates(
            fleet.open(MAINTENANCE_JOBS).partitions, 5
        )
    actual = fleet.read(MAINTENANCE_JOBS).select("job_id", "due_date").collect()
    assert sorted(actual) == sorted(due_dates.items())


def test_small_delta_load_updates_snapshot_without_reading_unrelated_tables(
    fleet, land, settings
):
    delta_options = LoadOptions(Mode.DELTA, ("maintenance_jobs",), count_records=False)
    run_load(
        land(raw_jobs=[record("V7", id="J70", dueDate="2026-01-01")]),
        fleet,
        settings,
        delta_options,
    )
    assert set(fleet.partitions_opened()) == {
        "vessels",
        "maintenance_jobs",
        "kpi_vessel_daily",
    }
    assert kpi.read_snapshot(fleet).agg(F.sum("jobs_overdue")).first() == (1,)


def test_kpis_of_fully_reloaded_tables_are_recomputed_without_reading_old_rows(
    fleet, land, settings
):
    # Every vessel is renamed, ten are new, all jobs are overdue, and half the crew is reassigned.
    replacements = {
        "Ship ": "Barque ",
        "2027-01": "2026-01",
        '"vesselId":"V1': '"vesselId":"V',
    }
    larger_landing = large_fleet(fleet.spark, NUM_VESSELS + 10)
    feed_dfs = {}
    for feed in (feeds.VESSELS, feeds.CREW, feeds.CONTRACTS, feeds.JOBS):
        feed_dfs[feed] = larger_landing.read(feed).withColumn("seq", -F.col("seq"))
        for replacement in replacements.items():
            feed_dfs[feed] = feed_dfs[feed].withColumn(
                "payload", F.regexp_replace("payload", *replacement)
            )
    rest_violations = [
        record("V0", crewMemberId="M15000", date="2026-05-20", restHours=1)
    ]
    feed_dfs[feeds.REST_HOURS] = land(raw_rest_hours=rest_violations).read(
        feeds.REST_HOURS
    )
    reload_options = make_load_options(
        "vessels", "crew_members", "maintenance_jobs", "rest_hours"
    )
    run_load(
        Landing.of(fleet.spark, feed_dfs),
        Store(fleet.spark, fleet.root.path),
        settings,
        reload_options,
    )

    movements.refresh_snapshot(fleet, settings)
    assert set(fleet.partitions_opened()) == {
        "vessels",
        "rest_hours",
        "kpi_vessel_daily",
    }
    assert_matches_full_recompute(fleet, settings)

    fleet.watch()
    later_settings = replace(settings, now=settings.now + timedelta(days=9))
    movements.refresh_snapshot(fleet, later_settings)
    assert set(fleet.partitions_opened()) == {"kpi_vessel_daily"}
    assert_matches_full_recompute(fleet, later_settings)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(600_000).selectExpr(
        "string(id) AS key", "nullif(id % 7, 0) AS part"
    )
    match_counts_df = (
        bloom_semi_join(df, df.where("key % 2 = 0")).groupBy(F.expr("key % 2")).count()
    )
    counts = dict(match_counts_df.collect())
    assert counts[0] == 300_000 and counts.get(1, 0) < 300


def test_vessel_lookup_avoids_full_scan(loaded):
    total_rows = NUM_VESSELS * (4 + PER_VESSEL * (4 + 2 * DAYS))
    with measure_cost(loaded.spark) as cost:
        vessel_rows = drilldown.records(loaded, "V1234").collect()
    assert {row.vessel_id for row in vessel_rows} == {"V1234"}
    assert len(vessel_rows) == total_rows / NUM_VESSELS
    assert cost.rows_read < total_rows / 20
    assert (
        drilldown.records(loaded, "v1234").isEmpty()
        and drilldown.records(loaded).isEmpty()
    )


def test_vessel_reports_avoid_full_scan_and_resolve_reassigned_component_name(
    fleet, land, settings
):
    landing = land(raw_components=[record("V8", id="E70", name="Moved")])
    run_load(landing, fleet, settings, make_load_options("components"))
    with measure_cost(fleet.spark) as cost:
        bundle = reports.bundle(fleet, kpi.read_snapshot(fleet), settings, "Ship V7")
        report_rows = {
            name: bundle[name].collect() for name in ("jobs", "hours", "violations")
        }
    assert cost.rows_read < NUM_VESSELS * sum(map(len, report_rows.values())) / 10
    assert list(map(len, report_rows.values())) == [
        PER_VESSEL,
        *[PER_VESSEL * DAYS] * 2,
    ]
    assert {
        row.component_name for row in report_rows["hours"] if row.component_id == "E70"
    } == {"Moved"}


def test_key_lookup_falls_back_to_join_when_ids_exceed_scan_filter_limit(loaded):
    ids_df = loaded.spark.range(-50, 500).selectExpr("'M' || id AS crew_member_id")
    assert read_by_bucket_keys(loaded, REST_VIOLATIONS, ids_df).count() == 500 * DAYS


@pytest.fixture
def without_readings(spark, loaded, tmp_path):
    ignore_meter_tables = shutil.ignore_patterns(
        RUNNING_HOURS.name, tables.METER_STATE.name
    )
    with options(spark, NO_BROADCASTS):
        yield Store(
            spark,
            shutil.copytree(
                loaded.root.path, tmp_path / "own", ignore=ignore_meter_tables
            ),
        )


def make_readings_landing(spark, num_rows, component_expr, minute_expr):
    fields = f"'componentId', {component_expr}, 'date', timestamp_seconds(60 * minute), 'hours', minute"
    df = spark.range(0, num_rows, numPartitions=8).selectExpr(
        "id", f"{minute_expr} AS minute"
    )
    envelope = ["id AS seq", "now() AS fetched_at", "'V' || id % 500 AS vessel_id"]
    raw_df = df.selectExpr(*envelope, f"to_json(named_struct({fields})) AS payload")
    return Landing.of(spark, {feeds.RUNNING_HOURS: raw_df})


def test_load_shuffles_readings_three_times(spark, without_readings, settings):
    landing = make_readings_landing(spark, 50_000, "'E' || id % 500", "id DIV 500")
    with measure_cost(spark) as cost:
        run_load(
            landing, without_readings, settings, make_load_options("running_hours")
        )
    assert sum(row_count > 25_000 for row_count in cost.shuffled_by_stage.values()) == 3
    assert without_readings.read(RUNNING_HOURS).agg(F.sum("delta_hours")).first() == (
        500 * 99,
    )


def test_hot_key_and_heavy_duplicates_do_not_cause_task_skew(
    spark, without_readings, settings, monkeypatch
):
    monkeypatch.setattr(meters, "_DENSE_READINGS", 5000)
    monkeypatch.setattr(meters, "_SAMPLED_SHARE", 0.01)
    component_expr = (
        "CASE id % 3 WHEN 0 THEN 'E0' WHEN 1 THEN 'E1' ELSE 'E' || id % 300 END"
    )
    landing = make_readings_landing(
        spark, 60_000, component_expr, "IF(id % 3 = 1, 5, id)"
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with options(spark, shuffle_conf), measure_cost(spark) as cost:
        run_load(
            landing, without_readings, settings, make_load_options("running_hours")
        )
    assert cost.largest_task < 20_000 / 2
    delta_counts = dict(
        without_readings.read(RUNNING_HOURS).groupBy("delta_hours").count().collect()
    )
    assert delta_counts == {None: 102, 3: 19_999, 300: 19_900}


@pytest.mark.parametrize("dense", [[], ["0"]])
def test_non_skewed_meters_merge_with_stored_readings_in_one_shuffle(spark, dense):
    readings_df = spark.range(6000).selectExpr(
        "string(id % 50) AS component_id",
        "timestamp_seconds(300 * (id DIV 100)) AS recorded_at",
        "CAST(id AS DECIMAL(10, 2)) AS hours_value",
        "id AS seq",
    )
    stored_df = readings_df.where("seq % 3 = 0").selectExpr(
        "*", "CAST(1 AS DECIMAL(8, 2)) AS delta_hours"
    )
    input_dfs = readings_df.where("seq % 7 < 4"), stored_df
    with measure_cost(spark) as cost:
        actual = meters.compute_delta_changes(
            *input_dfs, recompute=True, dense=dense
        ).collect()
    assert sorted(actual) == sorted(
        meters.compute_delta_changes(*input_dfs, recompute=True).collect()
    )
    assert cost.shuffled_by_stage.total() < 6000


def test_late_reading_updates_meter_state_without_reprocessing_its_bucket(
    fleet, land, settings, monkeypatch
):
    original_summarize = meters.summarize
    input_counts = []

    def spy_summarize(added_df, previous_state_df):
        input_counts.append(added_df.count())
        return original_summarize(added_df, previous_state_df)

    monkeypatch.setattr(meters, "summarize", spy_summarize)
    late_reading = record("V8", componentId="E70", date="2026-05-20", hours=5)
    run_load(
        land(raw_running_hours=[late_reading]),
        fleet,
        settings,
        make_load_options("running_hours"),
    )
    assert input_counts == [2]
    expected_df = original_summarize(fleet.read(RUNNING_HOURS))
    assert sorted(fleet.read(tables.METER_STATE).collect()) == sorted(
        expected_df.collect()
    )


def test_skips_parent_pruning_when_batch_is_as_large_as_parent_tables(
    fleet, settings, monkeypatch
):
    monkeypatch.delattr("keelwatch.plans.load.with_own_parents")
    load_options = make_load_options("maintenance_jobs", small_batch=True)
    landing = large_fleet(fleet.spark, NUM_VESSELS + 1)
    (audit,) = run_load(landing, fleet, settings, load_options).entities
    assert (audit.inserted, audit.rejected) == (0, PER_VESSEL)


def test_delta_correction_shuffles_unchanged_readings_only_for_write(fleet):
    day_df = fleet.read(RUNNING_HOURS, bookkeeping=True, periods=["2026-05-28"])
    column_updates = {
        "delta_hours": F.lit(7),
        "change_hours": F.lit(7),
        "is_fresh": F.lit(False),
    }
    corrected_df = day_df.where("component_id = 'E70'").withColumns(column_updates)
    old_partitions = fleet.open(RUNNING_HOURS).partitions
    with pytest.MonkeyPatch.context() as patch, measure_cost(fleet.spark) as cost:
        patch.setattr(readings, "update_state", lambda *_: None)
        readings.apply_changes(fleet, corrected_df)
    written_df = fleet.read(
        RUNNING_HOURS, partitions=fleet.open(RUNNING_HOURS).partitions - old_partitions
    )
    assert cost.shuffled_by_stage.total() < 1.1 * written_df.count()
    delta_counts = dict(
        fleet.read(RUNNING_HOURS).groupBy("delta_hours").count().collect()
    )
    assert delta_counts == {
        None: NUM_VESSELS * PER_VESSEL,
        7: 1,
        20: 2 * NUM_VESSELS * PER_VESSEL - 1,
    }


def test_purge_preserves_state_of_unaffected_meters(fleet, land, settings, monkeypatch):
    keys_to_delete = {
        table: fleet.spark.range(1).select(F.lit(key_value).alias(*table.key))
        for table, key_value in ((tables.VESSELS, "V7"), (tables.COMPONENTS, "E80"))
    }
    reassigned_readings = [
        record("V9", componentId="E70", date="2026-05-30", hours=600)
    ]
    reassigned_readings += [
        record("V7", componentId="E90", date="2026-05-30", hours=600)
    ]
    run_load(
        land(raw_running_hours=reassigned_readings),
        fleet,
        settings,
        make_load_options("running_hours"),
    )
    with monkeypatch.context() as patch:
        patch.delattr(meters, "summarize")
        purge.delete(fleet, keys_to_delete)
    state_rows = sorted(fleet.read(tables.METER_STATE).collect())
    assert len(state_rows) == NUM_VESSELS * PER_VESSEL - PER_VESSEL - 1
    assert state_rows == sorted(meters.summarize(fleet.read(RUNNING_HOURS)).collect())
    assert readings.is_state_current(
        fleet.open(tables.METER_STATE), fleet.open(RUNNING_HOURS)
    )


def test_whole_row_deduplication_uses_one_min_by_and_one_max_by(loaded):
    jobs_df = loaded.read(MAINTENANCE_JOBS, bookkeeping=True).drop(
        *tables.FIRST_LINEAGE
    )
    nullable_name = F.when(F.col("seq") % 3 != 0, F.col("job_id"))
    batch_df = jobs_df.withColumns(
        {
            "job_id": jobs_df.vessel_id,
            "job_name": nullable_name,
            "maintenance_type": nullable_name,
        }
    )
    deduplicated_df = merge.deduplicate_batch(
        batch_df, MAINTENANCE_JOBS, whole_rows=True
    )
    plan = deduplicated_df._jdf.queryExecution().sparkPlan().toString()
    assert (plan.count("partial_min_by"), plan.count("partial_max_by")) == (1, 1)
    assert sorted(deduplicated_df.collect()) == sorted(
        merge.deduplicate_batch(batch_df, MAINTENANCE_JOBS).collect()
    )


@pytest.mark.parametrize("dense", [[], ["E0"]])
def test_readings_are_sorted_once_when_components_are_hash_joined(
    fleet, settings, dense
):
    landing = make_readings_landing(
        fleet.spark, 3000, "'E' || id % 50 * 500", "id DIV 100"
    )
    args = (
        transformed(landing, RUNNING_HOURS, settings).drop("fetched_at"),
        fleet.read,
        dense,
    )
    paired_df = readings.validate_and_pair(*args, hash_components=True)
    assert (
        paired_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Sort [component_id")
        == 1
    )
    assert sorted(paired_df.collect()) == sorted(
        readings.validate_and_pair(*args).collect()
    )


def test_feed_stats_estimate_hot_keys_and_row_count_in_one_scan(spark, monkeypatch):
    monkeypatch.setattr(meters, "_DENSE_READINGS", 5000)
    monkeypatch.setattr(meters, "_SAMPLED_SHARE", 0.01)
    component_expr = "CASE id % 3 WHEN 0 THEN 'E0' WHEN 1 THEN 'E' || id END"
    raw_df = make_readings_landing(spark, 60_000, component_expr, "id").read(
        feeds.RUNNING_HOURS
    )
    with measure_cost(spark) as cost:
        assert readings.estimate_feed_stats(raw_df) == (
            ["E0"],
            pytest.approx(60_000, rel=0.2),
        )
    assert cost.rows_read == 60_000
    assert readings.estimate_feed_stats(raw_df.limit(0)) == ([], 0)
