"""Queries for the KPI snapshot, its history, the direct-path KPIs and fleet-level reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keelwatch.concurrency import map_parallel
from keelwatch.plans import headlines, history, kpi, movements, reports
from keelwatch.plans.direct import DirectReports, reconcile_kpis
from keelwatch.plans.load import LoadOptions, run_load
from keelwatch.queries.run import QueryContext
from keelwatch.schema import feeds, tables
from keelwatch.sources.scratch import materialize


def kpi_vessel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables, then publish and return the daily snapshot of thirteen KPIs per vessel."""
    ctx = QueryContext(spark, folder)
    kpi.publish(ctx.load(*kpi.MEASURED_TABLES), ctx.settings)
    return kpi.read_snapshot(ctx.store)


def kpi_engine_hours_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the latest meter reading of each component per vessel."""
    return QueryContext(spark, folder).tables.kpis(["engine_hours_total"])


def kpi_engine_hours_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Sum running hours over the last seven days per vessel."""
    return QueryContext(spark, folder).tables.kpis(["engine_hours_last_7d"])


def kpi_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue maintenance jobs per vessel."""
    return QueryContext(spark, folder).tables.kpis(
        kpi.COUNT_CONDITIONS[tables.MAINTENANCE_JOBS]
    )


def kpi_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, expiring, critical and expired certificates per vessel."""
    return QueryContext(spark, folder).tables.kpis(
        kpi.COUNT_CONDITIONS[tables.CERTIFICATES]
    )


def kpi_rest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count rest violations in the last thirty days for each vessel's current crew."""
    return QueryContext(spark, folder).tables.kpis(["rest_violations_30d"])


def kpi_crew_onboard(spark: SparkSession, folder: str) -> DataFrame:
    """Count assigned crew members per vessel, regardless of contract dates."""
    return QueryContext(spark, folder).tables.kpis(["crew_onboard"])


def kpi_parts_below_min(spark: SparkSession, folder: str) -> DataFrame:
    """Count parts below their minimum stock level per vessel."""
    return QueryContext(spark, folder).tables.kpis(["parts_below_min"])


def kpi_qhse(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue QHSE reports per vessel."""
    return QueryContext(spark, folder).tables.kpis(
        kpi.COUNT_CONDITIONS[tables.QHSE_REPORTS]
    )


def kpi_vessel_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the thirteen KPIs per vessel from unmerged records, using direct-path definitions."""
    ctx = QueryContext(spark, folder)
    return DirectReports(ctx.landing, ctx.settings).kpis


def kpi_path_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vessels and measures that differ between the KPI snapshot and the direct path."""
    ctx = QueryContext(spark, folder)
    map_parallel(spark, ctx.landing.parse_once, [feeds.RUNNING_HOURS, feeds.REST_HOURS])
    return reconcile_kpis(
        ctx.tables.kpis(), DirectReports(ctx.landing, ctx.settings).kpis
    )


def kpi_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a week of daily snapshots, each using only the records fetched as of its date."""
    ctx = QueryContext(spark, folder)
    return history.backfill(ctx.landing, ctx.store, ctx.settings)


def kpi_overnight_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vessel's KPI changes due to the nightly batch and the run date advancing a day."""
    ctx = QueryContext(spark, folder)
    store = ctx.load(*kpi.MEASURED_TABLES, before=ctx.settings.midnight())
    previous_inputs = kpi.SnapshotInputs.current(
        store, replace(ctx.settings, now=ctx.settings.now - timedelta(1))
    )
    entity_names = tuple(
        table.name for table in tables.with_ancestors(kpi.MEASURED_TABLES)
    )
    options = LoadOptions(entities=entity_names, count_records=False, publish=False)
    run_load(ctx.tonight, store, ctx.settings, options)
    return movements.compute_measure_changes(
        store, previous_inputs, kpi.SnapshotInputs.current(store, ctx.settings)
    )


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's summary metrics, both fleet-wide and per vessel name."""
    return headlines.build_summary(
        _compute_headline_contributions(QueryContext(spark, folder))
    )


def fleet_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine fleet-wide KPI cards with their alert flags."""
    return headlines.build_scorecard(
        _compute_headline_contributions(QueryContext(spark, folder))
    )


def fleet_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main KPIs for every vessel, by vessel name."""
    return headlines.build_overview(QueryContext(spark, folder).tables.kpis())


def report_engine_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and seven-day engine hours per vessel, sorted by total descending."""
    return headlines.build_engine_hours_report(
        QueryContext(spark, folder).tables.kpis(kpi.ENGINE_MEASURES)
    )


def vessel_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all vessels by overdue jobs, then by expired certificates."""
    return headlines.rank_vessels_by_risk(
        materialize(QueryContext(spark, folder).tables.kpis(), "kpis")
    )


def kpi_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-risk vessels with all their KPIs."""
    return headlines.get_top_risk_vessels(QueryContext(spark, folder).tables.kpis())


def vessel_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selectable vessel names with their sort position and the fleet size."""
    return headlines.build_vessel_directory(
        QueryContext(spark, folder).tables.read(tables.VESSELS)
    )


def _compute_headline_contributions(ctx: QueryContext) -> DataFrame:
    contracts_df = reports.get_crew_contracts(ctx.tables, ctx.settings)
    return headlines.compute_metric_contributions(
        ctx.tables.kpis(), reports.voyages(ctx.tables), contracts_df, ctx.settings
    )
