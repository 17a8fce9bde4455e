"""Analytics and prediction queries for meters, maintenance, voyages, crew and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import (
    crew,
    fleet,
    maintenance,
    meter_repair,
    meters,
    rest,
    voyages,
)
from keelwatch.plans.extract import rest_records
from keelwatch.queries.run import QueryContext
from keelwatch.schema import feeds
from keelwatch.schema.tables import (
    CERTIFICATES,
    CREW_MEMBERS,
    MAINTENANCE_JOBS,
    PARTS,
    REST_VIOLATIONS,
    RUNNING_HOURS,
    VESSELS,
    VOYAGES,
)

# Each model's cutoff between training and prediction, in days before the run date.
JOB_HOLDOUT_DAYS = 20
VOYAGE_HOLDOUT_DAYS = 20
REST_HOLDOUT_DAYS = 10


def meter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect meter resets and impossible jumps, which distort the engine-hours KPIs."""
    return meters.detect_anomalies(
        QueryContext(spark, folder).tables.read(RUNNING_HOURS)
    )


def oversized_meter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose delta is too large to store and is thus missing from recent hours."""
    return meters.oversized_deltas(
        QueryContext(spark, folder).tables.read(RUNNING_HOURS)
    )


def repair_meter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild cumulative hours per component, separating entry and clock errors from resets."""
    return meter_repair.repair_readings(
        QueryContext(spark, folder).tables.read(RUNNING_HOURS, bookkeeping=True)
    )


def running_hours_delta_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deltas from nightly loads, flagging those made stale by late-arriving readings."""
    return meters.compute_stale_deltas(
        QueryContext(spark, folder).tables.read(RUNNING_HOURS, bookkeeping=True)
    )


def forecast_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each component's usage rate and forecast its meter value 30 days ahead."""
    ctx = QueryContext(spark, folder)
    return meters.forecast_usage(ctx.tables.read(RUNNING_HOURS), ctx.settings)


def jobs_due_by_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compare unfinished jobs with their component's meter to find work due by running hours."""
    ctx = QueryContext(spark, folder)
    jobs_df = ctx.tables.read(MAINTENANCE_JOBS)
    readings_df = ctx.tables.read(RUNNING_HOURS)
    return maintenance.compute_due_by_hours(jobs_df, readings_df, ctx.settings)


def service_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the meter value at each job's completion and the hours run since the previous job."""
    source = QueryContext(spark, folder).tables
    return maintenance.compute_service_intervals(
        source.read(MAINTENANCE_JOBS), source.read(RUNNING_HOURS)
    )


def job_postponements(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs whose due date was postponed, which excludes them from the overdue count."""
    return maintenance.find_postponed_jobs(
        QueryContext(spark, folder).tables.accepted(MAINTENANCE_JOBS)
    )


def predict_late_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the risk that each recent or upcoming maintenance job misses its due date."""
    ctx = QueryContext(spark, folder)
    cutoff = ctx.settings.day(-JOB_HOLDOUT_DAYS)
    return maintenance.predict_lateness_risk(
        ctx.tables.read(MAINTENANCE_JOBS), ctx.settings, cutoff
    )


def voyage_engine_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings, components and machinery hours per voyage."""
    ctx = QueryContext(spark, folder)
    voyages_df = ctx.tables.read(VOYAGES)
    readings_df = ctx.tables.read(RUNNING_HOURS)
    return voyages.compute_engine_hours(voyages_df, readings_df, ctx.settings)


def port_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time in port between consecutive voyages, flagging overlapping and missing legs."""
    return voyages.compute_port_stays(QueryContext(spark, folder).tables.read(VOYAGES))


def approx_route_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and slow voyage durations per route."""
    return voyages.compute_route_durations(
        QueryContext(spark, folder).tables.read(VOYAGES)
    )


def predict_voyage_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the duration of recent and active voyages from completed ones."""
    ctx = QueryContext(spark, folder)
    cutoff = ctx.settings.midnight(-VOYAGE_HOLDOUT_DAYS)
    return voyages.predict_durations(ctx.tables.read(VOYAGES), cutoff)


def rest_violation_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find crew members with rest violations on consecutive days."""
    return rest.find_violation_streaks(
        QueryContext(spark, folder).tables.read(REST_VIOLATIONS)
    )


def weekly_rest_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Find seven-day windows with under 77 hours of rest, which the daily rule alone misses."""
    ctx = QueryContext(spark, folder)
    return rest.find_weekly_shortfalls(rest_records(ctx.landing), ctx.settings)


def rest_violation_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the violations each vessel reported with those attributed to it in the KPIs."""
    ctx = QueryContext(spark, folder)
    violations_df = ctx.tables.read(REST_VIOLATIONS, bookkeeping=True)
    return rest.attribute_violations(
        violations_df, ctx.tables.read(CREW_MEMBERS), ctx.settings
    )


def rest_corrections_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rest violations that the source has since corrected or withdrawn."""
    ctx = QueryContext(spark, folder)
    ctx.landing.parse_once(feeds.REST_HOURS)
    violations_df = ctx.tables.read(REST_VIOLATIONS, bookkeeping=True)
    return rest.find_unapplied_corrections(
        violations_df, rest_records(ctx.landing), ctx.settings
    )


def predict_rest_violation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each crew member's daily rest violation risk, using only data known beforehand."""
    ctx = QueryContext(spark, folder)
    cutoff = ctx.settings.day(-REST_HOLDOUT_DAYS)
    return rest.predict_violation_risk(rest_records(ctx.landing), ctx.settings, cutoff)


def crew_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each crew member's vessel and rank history, which the crew table does not retain."""
    return crew.build_assignment_history(
        QueryContext(spark, folder).tables.accepted_listings(CREW_MEMBERS)
    )


def crew_certificate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal certificates that expire before the holder's contract ends."""
    ctx = QueryContext(spark, folder)
    certificates_df = ctx.tables.read(CERTIFICATES)
    members_df = ctx.tables.read(CREW_MEMBERS)
    return crew.find_certificate_gaps(certificates_df, members_df, ctx.settings)


def crew_rotation_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Group vessels that exchange crew; rest violations can only be reattributed within a group."""
    source = QueryContext(spark, folder).tables
    return crew.find_rotation_pools(
        source.accepted_listings(CREW_MEMBERS), source.read(VESSELS)
    )


def deadline_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Build a worklist per vessel from jobs, certificates, safety reports and crew contracts."""
    ctx = QueryContext(spark, folder)
    return fleet.build_worklist(ctx.tables, ctx.settings)


def fleet_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether other vessels can cover each spare part shortage."""
    return fleet.compute_stock_balance(QueryContext(spark, folder).tables.read(PARTS))


def vessel_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group vessel ids that refer to the same ship, linked by shared hull numbers."""
    return fleet.resolve_vessel_identities(QueryContext(spark, folder).records(VESSELS))
