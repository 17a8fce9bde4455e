"""Profiling, load window and data quality queries on the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import feed_health
from keelwatch.plans import profiles, quality, quarantine, refresh
from keelwatch.queries.run import QueryContext
from keelwatch.schema import tables
from keelwatch.sources import responses
from keelwatch.sources.landing import (
    Landing,
    summarize_landing,
    ingest_delivery,
    read_responses,
)
from keelwatch.sources.scratch import scratch_path


def scan_json_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Explode response bodies into records numbered in page order; quarantine invalid bodies."""
    parsed_df = refresh.stage_responses(
        read_responses(spark, folder), QueryContext(spark, folder).store
    )
    return responses.explode_numbered_records(parsed_df)


def file_landing_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest flat feeds into a landing zone partitioned by fetch date; summarize each partition."""
    landing_path = scratch_path(spark, "landing")
    ingest_delivery(spark, folder, landing_path)
    return summarize_landing(Landing.open(spark, landing_path))


def extract_load_window(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each record of the five dated feeds is in the nightly and weekly windows."""
    ctx = QueryContext(spark, folder)
    return quality.compute_window_membership(ctx.landing, ctx.settings)


def vessel_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per vessel and feed to find vessels that are never fetched or never listed."""
    ctx = QueryContext(spark, folder)
    return quality.compute_vessel_coverage(ctx.landing, ctx.tables.read(tables.VESSELS))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate natural keys in the landed feeds."""
    ctx = QueryContext(spark, folder)
    return quality.find_duplicate_keys(ctx.landing, ctx.settings)


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Find records and columns that violate a not-null, range or enum constraint."""
    ctx = QueryContext(spark, folder)
    return quality.find_row_rule_violations(ctx.landing, ctx.settings)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find records that reference a vessel, component or crew member that is not stored."""
    ctx = QueryContext(spark, folder)
    return quality.find_foreign_key_violations(ctx.landing, ctx.tables, ctx.settings)


def check_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Find records that violate a business invariant, such as a voyage ending before it starts."""
    ctx = QueryContext(spark, folder)
    return quality.find_invariant_violations(ctx.landing, ctx.settings)


def check_stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows that the source no longer sends but that still affect KPIs and reports."""
    ctx = QueryContext(spark, folder)
    return quality.find_stale_rows(ctx.landing, ctx.tables, ctx.settings)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the records quarantined by a full load, by entity and reason."""
    return quarantine.summarize_quarantine(
        QueryContext(spark, folder).load(*tables.ENTITIES)
    )


def field_spelling_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's field names and JSON types, flagging those that no job reads."""
    return profiles.spellings(QueryContext(spark, folder).landing)


def field_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing or invalid ids, numbers, dates and timestamps per field."""
    return profiles.values(QueryContext(spark, folder).landing)


def approx_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate reading and violation ingestion lag per run, to check the load overlap is enough."""
    ctx = QueryContext(spark, folder)
    return feed_health.compute_ingestion_lag(ctx.tables, ctx.settings)


def approx_reporting_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct vessels and components reporting each day, to detect feed gaps."""
    return feed_health.compute_reporting_coverage(
        QueryContext(spark, folder).records(tables.RUNNING_HOURS)
    )
