"""Queries that run the loads and scheduled jobs end to end, each starting from an empty store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.frames import union_all
from keelwatch.operators.merge import BATCH_WINS
from keelwatch.plans import catch_up, kpi, purge, refresh, retry, schedule
from keelwatch.plans.audit import create_counts_df, count_table_rows
from keelwatch.plans.extract import Mode
from keelwatch.plans.load import LoadOptions, run_load
from keelwatch.queries.run import QueryContext
from keelwatch.schema import tables
from keelwatch.sources.landing import read_responses

# Date of the initial historical load; nightly incremental loads ran from then on.
FIRST_LOAD_DATE = date(2026, 4, 26)

_NIGHTLY_OPTIONS = LoadOptions(Mode.DELTA, count_records=False)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all ten entities, publish the KPI snapshot, and return per-entity and total counts."""
    ctx = QueryContext(spark, folder)
    audit_df = run_load(ctx.landing, ctx.store, ctx.settings).to_frame(spark)
    count_columns = ("raw_records", "transformed", "rejected", "submitted", "stored")
    return (
        audit_df.join(count_table_rows(ctx.store, "stored"), "entity")
        .rollup("entity")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.bool_and("ok").alias("ok"),
        )
        .fillna("total", "entity")
    )


def nightly_delta_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the nightly batch (seven-day lookback) into the prior state and count the changes."""
    ctx = QueryContext(spark, folder)
    store = ctx.load(*tables.ENTITIES, before=ctx.settings.midnight())
    counts_before_df = count_table_rows(store, "stored_before")
    audit = run_load(ctx.tonight, store, ctx.settings, LoadOptions(Mode.DELTA))
    changes_df = audit.to_frame(spark).select(
        "entity", "rejected", "submitted", "inserted", "updated"
    )
    return counts_before_df.join(changes_df, "entity").join(
        count_table_rows(store, "stored_after"), "entity"
    )


def weekly_catchup_load(
    spark: SparkSession, folder: str, *, first_load: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Return the late-arriving readings and violations that only the weekly catch-up recovers."""
    ctx = QueryContext(spark, folder)
    catch_up.stage_series_feeds(ctx.landing)
    store = ctx.load(tables.COMPONENTS, tables.CREW_MEMBERS)
    catch_up.load_on_time_records(ctx.landing, store, ctx.settings, first_load)
    return catch_up.load_late_records(ctx.landing, store, ctx.settings)


def morning_certificate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the morning's responses and return the certificates with their merge outcomes."""
    ctx = QueryContext(spark, folder)
    store = ctx.load(tables.CERTIFICATES)
    return refresh.refresh_certificates(
        read_responses(spark, folder), store, ctx.settings
    )


def scheduled_run_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run five scheduled stages against one store and return the KPI snapshot after each.

    The stages are the nightly load, the morning certificate refresh plus a replay of the nightly
    load, single-entity refreshes of vessels and readings, the purge, and the weekly catch-up of
    both time series. No run reverts the changes made by a more recent one.
    """
    ctx = QueryContext(spark, folder)
    catch_up.stage_series_feeds(ctx.landing)
    store = ctx.load(*tables.ENTITIES, before=ctx.settings.midnight())
    settings = ctx.settings
    responses_df = read_responses(spark, folder)
    snapshots = {}

    run_load(ctx.tonight, store, settings, _NIGHTLY_OPTIONS)
    snapshots["night"] = kpi.read_snapshot(store)

    refresh.refresh_entity(
        responses_df, tables.CERTIFICATES, store, settings, BATCH_WINS
    )
    run_load(ctx.tonight, store, settings, _NIGHTLY_OPTIONS)
    snapshots["morning"] = kpi.read_snapshot(store)

    for table in (tables.VESSELS, tables.RUNNING_HOURS):
        refresh.refresh_entity(responses_df, table, store, settings, BATCH_WINS)
    snapshots["single"] = kpi.read_snapshot(store)

    schedule.purge_unlisted(
        store, schedule.get_listed_ids(ctx.landing, settings, responses_df), settings
    )
    snapshots["purge"] = kpi.read_snapshot(store)

    series_names = tuple(table.name for table in catch_up.SERIES_VALUE_COLUMNS)
    run_load(
        ctx.landing,
        store,
        settings,
        LoadOptions(Mode.CATCH_UP, series_names, count_records=False),
    )
    snapshots["weekly"] = kpi.read_snapshot(store)
    return union_all(
        df.select(F.lit(stage).alias("stage"), "*") for stage, df in snapshots.items()
    )


def retry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the day's vessel responses, retry quarantined records, and return their outcomes."""
    ctx = QueryContext(spark, folder)
    store = ctx.load(*tables.ENTITIES, before=ctx.settings.midnight())
    run_load(ctx.tonight, store, ctx.settings, _NIGHTLY_OPTIONS)
    refresh.refresh_entity(
        read_responses(spark, folder), tables.VESSELS, store, ctx.settings, BATCH_WINS
    )
    return retry.retry_quarantined(store, ctx.settings)


def dry_run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run all transforms without writing, and count records and invariant violations per entity."""
    ctx = QueryContext(spark, folder)
    audit = run_load(ctx.landing, ctx.store, ctx.settings, LoadOptions(dry_run=True))
    return audit.to_frame(spark).selectExpr(
        "entity", "raw_records", "transformed", "offending", "offending = 0 AS passed"
    )


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Purge vessels, components and crew missing from the nightly lists, and count deleted rows."""
    ctx = QueryContext(spark, folder)
    store = ctx.load(*tables.ENTITIES)
    counts_before_df = count_table_rows(store, "rows_before")
    retired_ids = purge.find_retired_ids(
        store, schedule.get_listed_ids(ctx.landing, ctx.settings)
    )
    purge_counts_df = create_counts_df(
        spark, purge.delete(store, retired_ids), purge.PurgeCounts
    )
    return counts_before_df.join(purge_counts_df, "entity").join(
        count_table_rows(store, "rows_after"), "entity"
    )


def load_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return vessels, keeping the latest record for each."""
    return _load_and_read(spark, folder, tables.VESSELS)


def load_components(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return components, each assigned to the vessel that most recently listed it."""
    return _load_and_read(spark, folder, tables.COMPONENTS)


def load_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return one reading per component and timestamp, with hours since the previous one."""
    return _load_and_read(spark, folder, tables.RUNNING_HOURS)


def load_maintenance_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return maintenance jobs from the active and history feeds, with their status."""
    return _load_and_read(spark, folder, tables.MAINTENANCE_JOBS)


def load_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return vessel and crew certificates, with status as of their latest fetch date."""
    return _load_and_read(spark, folder, tables.CERTIFICATES)


def load_crew_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return crew members with their latest assignment and its contract dates."""
    return _load_and_read(spark, folder, tables.CREW_MEMBERS)


def load_rest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return one rest violation per crew member and date, with deficit-based severity."""
    return _load_and_read(spark, folder, tables.REST_VIOLATIONS)


def load_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return voyages with their duration in days."""
    return _load_and_read(spark, folder, tables.VOYAGES)


def load_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return stock levels per part and vessel, flagging those below their minimum."""
    return _load_and_read(spark, folder, tables.PARTS)


def load_qhse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return quality, health, safety and environment (QHSE) reports with their status."""
    return _load_and_read(spark, folder, tables.QHSE_REPORTS)


def _load_and_read(spark: SparkSession, folder: str, table: tables.Table) -> DataFrame:
    return QueryContext(spark, folder).load(table).read(table)
