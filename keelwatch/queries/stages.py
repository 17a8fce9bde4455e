"""Inspect the intermediate stages of a load without writing to a store.

`extract_*` return the records requested from the service: the nightly delta by default, or records
from all runs in any other `mode`. They exclude vessels with no request ID, although a load still
ingests any data landed for those vessels. `normalize_*` and `merge_*` return the output of the
corresponding load stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators import constraints, merge
from keelwatch.plans.derived import DerivedTables
from keelwatch.plans.extract import Mode, extract_requested_records
from keelwatch.plans.normalize import transformed
from keelwatch.queries.run import QueryContext
from keelwatch.schema import tables
from keelwatch.schema.tables import Table


def extract_vessels(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly vessel list as typed columns."""
    return _extract_records(spark, folder, tables.VESSELS, mode)


def extract_components(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly component lists for vessels with a request ID."""
    return _extract_records(spark, folder, tables.COMPONENTS, mode)


def extract_running_hours(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly meter readings from the last week for vessels with a request ID."""
    return _extract_records(spark, folder, tables.RUNNING_HOURS, mode)


def extract_maintenance_jobs(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly active jobs and jobs closed in the last week, tagged by source feed."""
    return _extract_records(spark, folder, tables.MAINTENANCE_JOBS, mode)


def extract_certificates(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly certificate records for vessels with a request ID."""
    return _extract_records(spark, folder, tables.CERTIFICATES, mode)


def extract_qhse_reports(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly QHSE reports that have no due date or are due within thirty days."""
    return _extract_records(spark, folder, tables.QHSE_REPORTS, mode)


def extract_crew_members(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly fleet-wide crew list with each member's contract dates."""
    return _extract_records(spark, folder, tables.CREW_MEMBERS, mode)


def extract_rest_hours(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly rest records from the last week, including compliant ones."""
    return _extract_records(spark, folder, tables.REST_VIOLATIONS, mode)


def extract_voyages(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly voyage records that overlap the last week."""
    return _extract_records(spark, folder, tables.VOYAGES, mode)


def extract_parts(
    spark: SparkSession, folder: str, *, mode: Mode = Mode.DELTA
) -> DataFrame:
    """Extract the nightly stock records for vessels with a request ID."""
    return _extract_records(spark, folder, tables.PARTS, mode)


def normalize_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize vessel records that have an ID, adding the timestamp of their run."""
    return _normalize_records(spark, folder, tables.VESSELS)


def normalize_components(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize component records that have an ID, flagging those with an hour meter."""
    return _normalize_records(spark, folder, tables.COMPONENTS)


def normalize_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize readings that have a component and a value, rounding to two decimal places."""
    return _normalize_records(spark, folder, tables.RUNNING_HOURS)


def normalize_maintenance_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize job records, classifying each as done, overdue or open as of its fetch date."""
    return _normalize_records(spark, folder, tables.MAINTENANCE_JOBS)


def normalize_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize certificate records, adding days until expiry and status as of the fetch date."""
    return _normalize_records(spark, folder, tables.CERTIFICATES)


def normalize_crew_members(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize crew records, enriching each with the contract fetched in the same run."""
    return _normalize_records(spark, folder, tables.CREW_MEMBERS)


def normalize_rest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize rest records below the required hours, adding deficit and severity."""
    return _normalize_records(spark, folder, tables.REST_VIOLATIONS)


def normalize_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize voyage records, adding the duration in days."""
    return _normalize_records(spark, folder, tables.VOYAGES)


def normalize_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize stock records to integer quantities, flagging those below their minimum."""
    return _normalize_records(spark, folder, tables.PARTS)


def normalize_qhse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize QHSE records, adding the status as of the fetch date."""
    return _normalize_records(spark, folder, tables.QHSE_REPORTS)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the maintenance jobs after upserting the nightly delta, with each row's outcome."""
    table = tables.MAINTENANCE_JOBS
    existing_df, incoming_df = _get_existing_and_incoming(
        QueryContext(spark, folder), table
    )
    return merge.upsert(existing_df, incoming_df, table).select(
        *table.columns, "outcome"
    )


def merge_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the rest violations that the nightly delta would append, skipping existing keys."""
    table = tables.REST_VIOLATIONS
    existing_df, incoming_df = _get_existing_and_incoming(
        QueryContext(spark, folder), table
    )
    return merge.get_new_rows(existing_df, incoming_df, table).select(*table.columns)


def _extract_records(
    spark: SparkSession, folder: str, table: Table, mode: Mode
) -> DataFrame:
    ctx = QueryContext(spark, folder)
    return extract_requested_records(
        ctx.tonight if mode is Mode.DELTA else ctx.landing, table, ctx.settings, mode
    )


def _normalize_records(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return QueryContext(spark, folder).records(table).distinct()


def _get_existing_and_incoming(
    ctx: QueryContext, table: Table
) -> tuple[DataFrame, DataFrame]:
    previous_tables = DerivedTables(
        ctx.landing.fetched_before(ctx.settings.midnight()), ctx.settings
    )
    transformed_df = transformed(ctx.tonight, table, ctx.settings, Mode.DELTA)
    valid_df = constraints.accepted(transformed_df, table, ctx.tables.read)
    return previous_tables.read(table, bookkeeping=True), merge.deduplicate_batch(
        valid_df, table
    )
