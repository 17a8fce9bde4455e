"""Detail reports for the dashboard.

Reports are returned unsorted, so counting or combining them does not trigger a sort. Use
`sort_report` to apply the display order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import rules, text
from keelwatch.operators.frames import union_all
from keelwatch.operators.lookup import join_dimension
from keelwatch.plans import drilldown
from keelwatch.schema import tables
from keelwatch.settings import Settings
from keelwatch.sources.store import Store, TableSource

# Report name -> (sort direction, sort column, *tiebreaker columns).
_DISPLAY_ORDER = {
    "kpi": (F.asc_nulls_last, "vessel_name", "vessel_id"),
    "certs": (F.asc_nulls_last, "expires_at", "cert_id"),
    "cert_alerts": (F.asc_nulls_last, "days_until_expiry", "cert_id"),
    "jobs": (F.asc_nulls_last, "due_date", "job_id"),
    "hours": (F.desc_nulls_last, "recorded_at", "component_id"),
    "violations": (F.desc_nulls_last, "period_date", "crew_member_id"),
    "parts": (F.asc_nulls_last, "quantity", "part_id", "vessel_id"),
    "qhse": (F.asc_nulls_last, "due_date", "report_id"),
    "voyages": (F.desc_nulls_first, "departure_date", "voyage_id"),
    "crew": (F.asc_nulls_last, "contract_end", "crew_member_id"),
}


def bundle(
    source: TableSource,
    kpis_df: DataFrame,
    settings: Settings,
    vessel_name: str | None = None,
) -> dict[str, DataFrame]:
    """Build the nine dashboard result sets, optionally filtered by vessel name.

    If the source is a `Store`, the filter is pushed down so only those vessels' rows are read.
    """
    if vessel_name is not None and isinstance(source, Store):
        source = drilldown.filter_by_vessel_name(source, vessel_name)
    reports = {
        "kpi": kpis_df,
        "certs": get_certificates(source),
        "jobs": get_open_jobs(source),
        "hours": running_hours(source),
        "violations": rest_violations(source, settings),
        "parts": get_low_stock(source),
        "qhse": get_open_qhse(source),
        "voyages": voyages(source),
        "crew": get_crew_contracts(source, settings),
    }
    return {
        name: for_vessel(report_df, vessel_name) for name, report_df in reports.items()
    }


def sort_report(name: str, report_df: DataFrame) -> DataFrame:
    """Sort the named report into display order: most urgent or most recent first.

    Key columns break ties, which also avoids skew when many rows share a date.
    """
    direction, sort_column, *tiebreakers = _DISPLAY_ORDER[name]
    return report_df.orderBy(direction(sort_column), *tiebreakers)


def for_vessel(report_df: DataFrame, vessel_name: str | None) -> DataFrame:
    """Filter by exact vessel name; return all rows if the name is None or the column is absent."""
    if vessel_name is None or "vessel_name" not in report_df.columns:
        return report_df
    return report_df.where(F.col("vessel_name") == vessel_name)


def index(reports: Mapping[str, DataFrame], group_columns: Sequence[str]) -> DataFrame:
    """Count each report's rows, grouped by `group_columns`."""
    labeled_dfs = [
        report_df.select(F.lit(name).alias("report"), *group_columns)
        for name, report_df in reports.items()
    ]
    return (
        union_all(labeled_dfs)
        .groupBy("report", *group_columns)
        .agg(F.count("*").alias("row_count"))
    )


def add_vessel_name(df: DataFrame, vessels_df: DataFrame) -> DataFrame:
    """Add `vessel_name`, which is null if the vessel is missing or unknown."""
    return join_dimension(
        df, vessels_df.selectExpr("vessel_id", "name AS vessel_name"), "vessel_id"
    )


def add_component_name(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add `component_name`, which is null if the component is unknown."""
    names_df = components_df.selectExpr("component_id", "name AS component_name")
    return join_dimension(df, names_df, "component_id")


def contract_expiry_columns(settings: Settings) -> dict[str, Column]:
    """Return the `days_left` and `expiry_band` expressions derived from `contract_end`."""
    days_left = F.datediff("contract_end", F.lit(settings.today))
    expiry_band = rules.contract_band(
        days_left, settings.contract_warning_days, settings.contract_notice_days
    )
    return {"days_left": days_left, "expiry_band": expiry_band}


def get_certificates(source: TableSource) -> DataFrame:
    """Return all certificates with their vessel name."""
    return _named(source, tables.CERTIFICATES)


def get_certificate_alerts(source: TableSource) -> DataFrame:
    """Return certificates that were expired or critical as of their last load."""
    return (
        get_certificates(source)
        .where(F.col("status").isin(*rules.ALERT_CERTIFICATE_STATUSES))
        .select(
            "cert_id",
            "vessel_name",
            "cert_name",
            "expires_at",
            "status",
            "days_until_expiry",
        )
    )


def get_live_certificates(source: TableSource, settings: Settings) -> DataFrame:
    """Recompute certificate status as of the run date, using the standard thresholds.

    The stored status reflects the day the certificate was last received, so it may be stale.
    """
    days_left = F.datediff("expires_at", F.lit(settings.today))
    return source.read(tables.CERTIFICATES).withColumns(
        {
            "days_left_live": days_left,
            "live_status": rules.certificate_status(days_left),
        }
    )


def get_open_jobs(source: TableSource) -> DataFrame:
    """Return unfinished maintenance jobs."""
    return _named(source, tables.MAINTENANCE_JOBS).where("status <> 'done'")


def get_open_qhse(source: TableSource) -> DataFrame:
    """Return safety and quality reports that are not closed."""
    return _named(source, tables.QHSE_REPORTS).where("status <> 'closed'")


def running_hours(source: TableSource) -> DataFrame:
    """Return all meter readings with the names of the component and the recording vessel."""
    return add_component_name(
        _named(source, tables.RUNNING_HOURS), source.read(tables.COMPONENTS)
    )


def rest_violations(source: TableSource, settings: Settings) -> DataFrame:
    """Return recent violations of assigned crew, attributed to each member's current vessel."""
    members_df = (
        _named(source, tables.CREW_MEMBERS)
        .where("vessel_id IS NOT NULL")
        .select(
            "crew_member_id", _crew_name().alias("crew_name"), "rank", "vessel_name"
        )
    )
    recent_df = get_recent_violations(source.read(tables.REST_VIOLATIONS), settings)
    return recent_df.join(members_df, "crew_member_id")


def get_recent_violations(violations_df: DataFrame, settings: Settings) -> DataFrame:
    """Return violations from the last `violation_days` days. The window has no upper bound."""
    return violations_df.where(
        F.col("period_date") >= settings.day(-settings.violation_days)
    )


def get_low_stock(source: TableSource) -> DataFrame:
    """Return stock lines below their minimum, with an `alert_level` of `low` or `out`."""
    low_stock_df = _named(source, tables.PARTS).where("below_minimum")
    return low_stock_df.withColumn(
        "alert_level", rules.stock_alert_level(F.col("quantity"))
    )


def voyages(source: TableSource) -> DataFrame:
    """Return all voyages with a `status` of `active` or `completed`."""
    status = rules.voyage_status(F.col("arrival_date"))
    return _named(source, tables.VOYAGES).withColumn("status", status)


def get_crew_contracts(source: TableSource, settings: Settings) -> DataFrame:
    """Return crew with a contract end date, including those ashore, and the days remaining."""
    return (
        _named(source, tables.CREW_MEMBERS)
        .where("contract_end IS NOT NULL")
        .withColumns({"crew_name": _crew_name(), **contract_expiry_columns(settings)})
    )


def _named(source: TableSource, table: tables.Table) -> DataFrame:
    return add_vessel_name(source.read(table), source.read(tables.VESSELS))


def _crew_name() -> Column:
    return text.format_full_name(F.col("first_name"), F.col("last_name"))
