"""The direct path: build the dashboard from the feeds without validation, merging or storage.

Intended for fleets that have no store. Readings and rest records come from all runs; everything
else comes from the run date's fetch. Orphaned records and duplicate keys are retained, so the
figures can differ from the stored ones. `reconcile_kpis` reports the differences.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import rules, text
from keelwatch.functions.numbers import to_wide_decimal
from keelwatch.operators import merge
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import Ordering, add_previous_row
from keelwatch.plans import kpi, reports
from keelwatch.plans.normalize import listed, transformed
from keelwatch.schema import tables
from keelwatch.schema.tables import KPI_MEASURES, LINEAGE, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing

# Readings of this magnitude or more are dropped so values and deltas fit the report's decimal types.
_MAX_READING_HOURS = 1e15

# Unlike the stored KPIs, the two expiry counts overlap and due-soon reports do not count as open.
_COUNT_CONDITIONS = {
    **kpi.COUNT_CONDITIONS,
    tables.CERTIFICATES: {
        "certs_valid": "status = 'valid'",
        "certs_expiring_30d": "days_until_expiry BETWEEN 0 AND 30",
        "certs_expiring_7d": "days_until_expiry BETWEEN 0 AND 7",
        "certs_expired": "status = 'expired'",
    },
    tables.QHSE_REPORTS: {
        "qhse_open": "status = 'open'",
        "qhse_overdue": "status = 'overdue'",
    },
}


class DirectReports:
    """The dashboard's nine result sets as lazy plans over the landed feeds."""

    def __init__(self, landing: Landing, settings: Settings) -> None:
        self._all_runs = landing
        since_midnight = landing.fetched_since(settings.midnight())
        self._today = since_midnight.fetched_before(settings.midnight(1))
        self._settings = settings

    def bundle(self, vessel_name: str | None = None) -> dict[str, DataFrame]:
        """Return all nine result sets, optionally filtered by vessel name."""
        crew_columns = {
            "crew_name": _crew_name(),
            **reports.contract_expiry_columns(self._settings),
        }
        stock_columns = {
            "quantity": F.col("quantity").try_cast("bigint"),
            "min_quantity": F.col("min_quantity").try_cast("bigint"),
            "alert_level": rules.stock_alert_level(F.col("quantity")),
        }
        voyage_status = rules.voyage_status(F.col("arrival_date"))
        contracted_crew_df = self._named(tables.CREW_MEMBERS).where(
            "contract_end IS NOT NULL"
        )
        results = {
            "kpi": self.kpis,
            "certs": self._named(tables.CERTIFICATES),
            "jobs": self._named(tables.MAINTENANCE_JOBS).where("status <> 'done'"),
            "hours": self.running_hours,
            "violations": self.rest_violations,
            "parts": self._named(tables.PARTS)
            .where("below_minimum")
            .withColumns(stock_columns),
            "qhse": self._named(tables.QHSE_REPORTS).where("status <> 'closed'"),
            "voyages": self._named(tables.VOYAGES).withColumn("status", voyage_status),
            "crew": contracted_crew_df.withColumns(crew_columns),
        }
        return {
            name: reports.for_vessel(df, vessel_name) for name, df in results.items()
        }

    @cached_property
    def running_hours(self) -> DataFrame:
        """All readings with vessel name, component name and delta.

        A reading resent with the same value has a delta of 0.
        """
        enriched_df = reports.add_vessel_name(
            _add_deltas(self._readings.distinct()), self._vessels
        )
        return reports.add_component_name(
            enriched_df, self._latest(tables.COMPONENTS, "name")
        ).select(
            "seq",
            "component_id",
            "vessel_id",
            "vessel_name",
            "component_name",
            "recorded_at",
            "hours_value",
            "delta_hours",
        )

    @cached_property
    def rest_violations(self) -> DataFrame:
        """All recent violations, enriched with crew member and vessel details from today's fetch."""
        return reports.add_vessel_name(self._violations, self._vessels)

    @cached_property
    def kpis(self) -> DataFrame:
        """The thirteen KPIs for each vessel in today's fetch, without deduplicating by key.

        Total engine hours is the maximum single reading, and only crew with a contract end count.
        """
        crew_conditions = {"crew_onboard": "contract_end IS NOT NULL"}
        count_inputs = [
            (self._violations, {"rest_violations_30d": "true"}),
            (self._current(tables.CREW_MEMBERS), crew_conditions),
            *[
                (self._current(table), conditions)
                for table, conditions in _COUNT_CONDITIONS.items()
            ],
        ]
        contributions = [
            kpi.counted(self._dated(df), conditions) for df, conditions in count_inputs
        ]
        contributions.append(self._dated(self._engine_hours()))
        return kpi.sum_contributions(
            self._dated(self._vessels), contributions, KPI_MEASURES
        )

    @cached_property
    def _readings(self) -> DataFrame:
        return (
            transformed(self._all_runs, tables.RUNNING_HOURS, self._settings)
            .where(F.abs("hours_value") < _MAX_READING_HOURS)
            .withColumn("hours_value", to_wide_decimal(F.col("hours_value")))
            .drop("fetched_at")
        )

    def _engine_hours(self) -> DataFrame:
        """Compute engine hours per vessel.

        Older readings are pre-aggregated to their maximum and latest values before the sort.
        """
        cutoff = self._settings.midnight(-self._settings.engine_hours_days)
        is_recent = F.col("recorded_at") >= cutoff
        pruned_df = (
            self._readings.groupBy(
                "component_id", "vessel_id", F.when(is_recent, F.col("seq"))
            )
            .agg(
                F.max("hours_value").alias("largest"),
                F.max(F.struct("recorded_at", "seq", "hours_value")).alias("last"),
            )
            .select("component_id", "vessel_id", "largest", "last.*")
        )
        return (
            _add_deltas(pruned_df)
            .groupBy("vessel_id")
            .agg(
                F.max("largest").alias("engine_hours_total"),
                F.sum(F.when(is_recent, F.col("delta_hours"))).alias(
                    "engine_hours_last_7d"
                ),
            )
        )

    @cached_property
    def _violations(self) -> DataFrame:
        violations_df = transformed(
            self._all_runs, tables.REST_VIOLATIONS, self._settings
        )
        recent_df = reports.get_recent_violations(violations_df, self._settings).select(
            "seq",
            "crew_member_id",
            "period_date",
            "rest_hours_actual",
            "deficit_hours",
            "severity",
        )
        crew_df = self._latest(
            tables.CREW_MEMBERS, "first_name", "last_name", "rank", "vessel_id"
        )
        crew_name = _crew_name().alias("crew_name")
        crew_lookup_df = crew_df.select(
            "crew_member_id", crew_name, "rank", "vessel_id"
        )
        return join_dimension(recent_df.distinct(), crew_lookup_df, "crew_member_id")

    @cached_property
    def _vessels(self) -> DataFrame:
        return self._latest(tables.VESSELS, "name")

    def _current(self, table: Table) -> DataFrame:
        """Return today's records for an entity, deduplicated by `seq`."""
        records_df = transformed(self._today, table, self._settings)
        return records_df.dropDuplicates(["seq"]).drop(*LINEAGE)

    def _latest(self, table: Table, *columns: str) -> DataFrame:
        return merge.get_latest_records(
            listed(self._today, table, self._settings), table.key, columns
        )

    def _named(self, table: Table) -> DataFrame:
        return reports.add_vessel_name(self._current(table), self._vessels)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("kpi_date", F.lit(self._settings.today))


def reconcile_kpis(stored_df: DataFrame, direct_df: DataFrame) -> DataFrame:
    """Return one row per vessel and measure where the stored and direct KPIs differ."""
    measure_structs = [
        f"struct('{name}' AS measure, CAST(stored.{name} AS DECIMAL(20,2)) AS stored_value, "
        f"CAST(direct.{name} AS DECIMAL(20,2)) AS direct_value)"
        for name in KPI_MEASURES
    ]
    return (
        stored_df.alias("stored")
        .join(direct_df.alias("direct"), "vessel_id", "full")
        .selectExpr("vessel_id", f"inline(array({', '.join(measure_structs)}))")
        .where("stored_value IS DISTINCT FROM direct_value")
        .withColumn("difference", F.col("direct_value") - F.col("stored_value"))
    )


def _add_deltas(readings_df: DataFrame) -> DataFrame:
    # Null timestamps sort last, so they never precede a timestamped reading. A timestamp can have
    # any number of duplicates, which rules out slicing by time.
    ordering = Ordering(["component_id"], [F.asc_nulls_last("recorded_at"), "seq"])
    delta = (F.col("hours_value") - F.col("previous.hours_value")).cast("decimal(18,2)")
    return (
        add_previous_row(readings_df, ordering, ["hours_value"])
        .withColumn("delta_hours", F.when(F.col("recorded_at").isNotNull(), delta))
        .drop("previous")
    )


def _crew_name() -> Column:
    return text.format_partial_name(F.col("first_name"), F.col("last_name"))
