"""Queries for the dashboard's reports, charts and exports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators import meters
from keelwatch.operators.frames import empty_frame, union_all
from keelwatch.plans import (
    breakdowns,
    drilldown,
    export,
    headlines,
    kpi,
    reports,
    views,
)
from keelwatch.plans.direct import DirectReports
from keelwatch.queries.run import QueryContext
from keelwatch.schema import tables
from keelwatch.sources.scratch import scratch_path


def stored_report_bundle(
    spark: SparkSession, folder: str, *, vessel_name: str | None = None
) -> DataFrame:
    """Build the nine result sets and SQL views from a loaded store; count rows per vessel name."""
    ctx = QueryContext(spark, folder)
    bundle = _build_stored_bundle(ctx, vessel_name)
    views.register_views(ctx.store, ctx.settings)
    return reports.index(bundle, ["vessel_name"])


def direct_report_bundle(
    spark: SparkSession, folder: str, *, vessel_name: str | None = None
) -> DataFrame:
    """Build the nine result sets directly from the feeds; count rows per vessel."""
    return reports.index(
        _build_direct_reports(spark, folder).bundle(vessel_name),
        ["vessel_id", "vessel_name"],
    )


def vessel_drilldown(
    spark: SparkSession, folder: str, *, vessel_ids: Collection[str] | None = None
) -> DataFrame:
    """Return all stored rows for the given vessels, defaulting to the ten at highest risk."""
    ctx = QueryContext(spark, folder)
    store = ctx.load(*tables.ENTITIES)
    if vessel_ids is None:
        kpi.publish(store, ctx.settings)
        top_risk_df = headlines.get_top_risk_vessels(kpi.read_snapshot(store), 10)
        vessel_ids = [row.vessel_id for row in top_risk_df.collect()]
    return drilldown.records(store, *vessel_ids)


def export_report_sections(
    spark: SparkSession,
    folder: str,
    *,
    names: Collection[str] = export.SECTIONS,
    vessel_name: str | None = None,
) -> DataFrame:
    """Export the fleet report as CSV files and return a manifest built by reading them back."""
    ctx = QueryContext(spark, folder)
    sections = export.build_sections(
        _build_stored_bundle(ctx, vessel_name), ctx.settings, names
    )
    exported_sections = export.write_export(
        spark, sections, scratch_path(spark, "export")
    )
    return export.build_manifest(spark, exported_sections)


def export_printed_report(
    spark: SparkSession,
    folder: str,
    *,
    names: Collection[str] = tuple(export.DETAIL_SECTIONS),
    vessel_name: str | None = None,
) -> DataFrame:
    """Export the detail sections as print-formatted text cells and read them back."""
    sections = export.build_printed_sections(
        _build_stored_bundle(QueryContext(spark, folder), vessel_name), names
    )
    exported_sections = export.write_export(
        spark, sections, scratch_path(spark, "printed"), "json"
    )
    empty_df = empty_frame(spark, dict.fromkeys(export.PRINTED_COLUMNS, "string"))
    return union_all([empty_df, *exported_sections.values()])


def format_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Format certificates and voyages with day-first dates, labels, day counts and short cells."""
    source = QueryContext(spark, folder).tables
    certificates_df = export.format_certificates(reports.get_certificates(source))
    return certificates_df.unionByName(export.format_voyages(reports.voyages(source)))


def report_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all certificates with their vessel name, earliest expiry first."""
    return reports.sort_report(
        "certs", reports.get_certificates(QueryContext(spark, folder).tables)
    )


def report_certificate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return expired and critical certificates for the owners' morning alert, most urgent first."""
    return reports.sort_report(
        "cert_alerts",
        reports.get_certificate_alerts(QueryContext(spark, folder).tables),
    )


def certificates_live(spark: SparkSession, folder: str) -> DataFrame:
    """Return certificates with both stored and run-date status, and register them as a view."""
    ctx = QueryContext(spark, folder)
    return views.register_live_certificates(ctx.tables, ctx.settings)


def certificate_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fleet's certificates by status, highest count first."""
    return breakdowns.certificate_status_counts(
        QueryContext(spark, folder).tables.read(tables.CERTIFICATES)
    )


def report_open_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return unfinished maintenance jobs with their vessel name, earliest due date first."""
    return reports.sort_report(
        "jobs", reports.get_open_jobs(QueryContext(spark, folder).tables)
    )


def report_open_qhse(spark: SparkSession, folder: str) -> DataFrame:
    """Return safety and quality reports that are not closed, earliest due date first."""
    return reports.sort_report(
        "qhse", reports.get_open_qhse(QueryContext(spark, folder).tables)
    )


def report_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all active and completed voyages, latest departure first."""
    return reports.sort_report(
        "voyages", reports.voyages(QueryContext(spark, folder).tables)
    )


def report_crew_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return crew contracts with days remaining and expiry band, earliest end date first."""
    ctx = QueryContext(spark, folder)
    return reports.sort_report(
        "crew", reports.get_crew_contracts(ctx.tables, ctx.settings)
    )


def report_low_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock lines below their minimum, marked `low` or `out`, smallest quantity first."""
    return reports.sort_report(
        "parts", reports.get_low_stock(QueryContext(spark, folder).tables)
    )


def stock_shortage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize low stock by part name and vessel name against a single fleet-wide threshold."""
    return breakdowns.stock_shortage_profile(
        reports.get_low_stock(QueryContext(spark, folder).tables)
    )


def report_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return all meter readings with vessel and component names, newest first."""
    return reports.sort_report(
        "hours", reports.running_hours(QueryContext(spark, folder).tables)
    )


def running_hours_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labeled time series for the engine-hours chart, oldest first."""
    return breakdowns.running_hours_series(
        reports.running_hours(QueryContext(spark, folder).tables)
    )


def latest_reading_per_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest meter reading per component and vessel."""
    return meters.get_latest_readings(
        QueryContext(spark, folder).tables.read(tables.RUNNING_HOURS)
    )


def latest_readings_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest meter values per vessel name and component name."""
    return breakdowns.latest_readings_by_name(
        reports.running_hours(QueryContext(spark, folder).tables)
    )


def report_rest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 days of rest violations with crew name, rank and vessel, newest first."""
    return reports.sort_report("violations", _violations(spark, folder))


def rest_deficit_by_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Sum recent rest deficit hours per crew name and vessel name, largest deficit first."""
    return breakdowns.rest_deficit_by_crew(_violations(spark, folder))


def rest_violation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Count recent rest violations per crew name and vessel name, including unnamed members."""
    return breakdowns.rest_violation_ranking(_violations(spark, folder))


def direct_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw readings with names and deltas, keeping orphaned, duplicate and undated rows."""
    return _build_direct_reports(spark, folder).running_hours


def direct_rest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 days of raw violations with names, keeping orphans and duplicates."""
    return _build_direct_reports(spark, folder).rest_violations


def _build_stored_bundle(
    ctx: QueryContext, vessel_name: str | None
) -> dict[str, DataFrame]:
    store = ctx.load(*tables.ENTITIES)
    kpi.publish(store, ctx.settings)
    return reports.bundle(store, kpi.read_snapshot(store), ctx.settings, vessel_name)


def _build_direct_reports(spark: SparkSession, folder: str) -> DirectReports:
    ctx = QueryContext(spark, folder)
    return DirectReports(ctx.landing, ctx.settings)


def _violations(spark: SparkSession, folder: str) -> DataFrame:
    ctx = QueryContext(spark, folder)
    return reports.rest_violations(ctx.tables, ctx.settings)
