"""Normalisation: skip unusable records, fill defaults, round measures and derive statuses.

Statuses are derived as of each record's fetch date, so replays are deterministic. Measures remain
doubles here and are cast to their storage types after range validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import rules
from keelwatch.functions.numbers import days_between, round_half_even, truncate
from keelwatch.operators.merge import RESPONSE_COLUMNS
from keelwatch.plans.extract import FEED_BY_TABLE, Mode, extract
from keelwatch.schema import tables
from keelwatch.schema.tables import Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.payloads import presence_column_name


def transformed(
    landing: Landing, table: Table, settings: Settings, mode: Mode = Mode.FULL
) -> DataFrame:
    """Extract and normalise an entity's records, without validating or merging them."""
    return normalize(extract(landing, table, settings, mode), table, settings)


def listed(landing: Landing, table: Table, settings: Settings) -> DataFrame:
    """Like `transformed`, but read only the entity's own feed, so crew have no contract data."""
    return normalize(landing.fields(FEED_BY_TABLE[table]), table, settings)


def normalize(records: DataFrame, table: Table, settings: Settings) -> DataFrame:
    """Map extracted records to the table's columns, dropping records without an id."""
    df = records.where(f"{table.key[0]} IS NOT NULL")
    if table in _NORMALIZERS:
        df = _NORMALIZERS[table](df, settings)
    available_columns = set(df.columns)
    default_exprs = {
        n: f"coalesce({n}, {default!r}) AS {n}" for n, default in table.defaults.items()
    }
    output_columns = [
        name
        for name in (*table.stored_columns, *RESPONSE_COLUMNS)
        if name in available_columns
    ]
    return df.selectExpr(*[default_exprs.get(name, name) for name in output_columns])


def _days_left(deadline: str) -> Column:
    return F.datediff(deadline, "fetched_at")


def _vessels(records: DataFrame, settings: Settings) -> DataFrame:
    return records.withColumn("synced_at", F.col("fetched_at"))


def _normalize_running_hours(records: DataFrame, settings: Settings) -> DataFrame:
    hours = F.col("hours_value")
    return records.where(hours.isNotNull()).withColumn(
        "hours_value", round_half_even(hours, 2)
    )


def _normalize_maintenance_jobs(records: DataFrame, settings: Settings) -> DataFrame:
    is_finished = (F.col("job_feed") == "history") | F.col("closed_at").isNotNull()
    due_hours = F.col("hours_at_due")
    return records.withColumns(
        {
            "status": rules.job_status(is_finished, _days_left("due_date")),
            # Zero means "not due by hours". The target is an entered value rather than a
            # measurement, so it is rounded half-up on its decimal representation.
            "hours_at_due": F.when(due_hours != 0, F.round(due_hours, 2)),
        }
    )


def _normalize_certificates(records: DataFrame, settings: Settings) -> DataFrame:
    days = _days_left("expires_at")
    status = rules.certificate_status(
        days, settings.cert_critical_days, settings.cert_warning_days
    )
    return records.withColumns({"status": status, "days_until_expiry": days})


def _normalize_rest_violations(records: DataFrame, settings: Settings) -> DataFrame:
    required = F.lit(float(settings.rest_hours_required))
    actual = F.col("rest_hours_actual")
    return records.where(actual < required).withColumns(
        {
            "rest_hours_actual": round_half_even(actual, 2),
            "rest_hours_required": required,
            "deficit_hours": round_half_even(required - actual, 2),
            "severity": rules.rest_severity(required - actual),
            "reporting_vessel_id": F.col("vessel_id"),
        }
    )


def _normalize_voyages(records: DataFrame, settings: Settings) -> DataFrame:
    days = days_between(F.col("departure_date"), F.col("arrival_date"))
    return records.withColumn("duration_days", days).withColumn(
        "duration_days", round_half_even(F.col("duration_days"), 1)
    )


def _parts(records: DataFrame, settings: Settings) -> DataFrame:
    def is_parsed_or_absent(name: str) -> Column:
        return F.col(name).isNotNull() | ~F.col(presence_column_name(name))

    # If either quantity fails to parse, discard both.
    quantities_valid = is_parsed_or_absent("quantity") & is_parsed_or_absent(
        "min_quantity"
    )
    quantity = F.when(quantities_valid, truncate(F.col("quantity")))
    reported_minimum = F.when(quantities_valid, truncate(F.col("min_quantity")))
    minimum = F.coalesce(reported_minimum, F.lit(float(settings.default_min_quantity)))
    return records.withColumns(
        {
            "quantity": quantity,
            "min_quantity": minimum,
            "below_minimum": rules.below_minimum(quantity, minimum),
        }
    )


def _normalize_qhse_reports(records: DataFrame, settings: Settings) -> DataFrame:
    is_closed = F.col("closed_at").isNotNull()
    status = rules.qhse_status(
        is_closed, _days_left("due_date"), settings.qhse_due_days
    )
    return records.withColumn("status", status)


_NORMALIZERS = {
    tables.VESSELS: _vessels,
    tables.RUNNING_HOURS: _normalize_running_hours,
    tables.MAINTENANCE_JOBS: _normalize_maintenance_jobs,
    tables.CERTIFICATES: _normalize_certificates,
    tables.REST_VIOLATIONS: _normalize_rest_violations,
    tables.VOYAGES: _normalize_voyages,
    tables.PARTS: _parts,
    tables.QHSE_REPORTS: _normalize_qhse_reports,
}
