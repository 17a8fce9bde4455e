"""Fleet-level views of the KPI snapshot: headline metrics, scorecards and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import text
from keelwatch.operators.frames import union_all
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import (
    SUM,
    Ordering,
    add_row_number,
    add_running_aggregates,
)
from keelwatch.schema.tables import KPI_MEASURES
from keelwatch.settings import Settings

# Metric name -> SQL expression for one KPI row's contribution to that metric.
_KPI_METRICS = {
    "vessels": "1",
    "engine_hours": "engine_hours_total",
    "jobs_overdue": "jobs_overdue",
    "certs_expired": "certs_expired",
    "certs_critical": "certs_expiring_7d + certs_expired",
    "rest_violations_30d": "rest_violations_30d",
    "qhse_overdue": "qhse_overdue",
    "parts_below_min": "parts_below_min",
    "crew_onboard": "crew_onboard",
}
METRICS = (*_KPI_METRICS, "voyages_active", "contracts_expiring")

# Dashboard cards in display order, mapped to whether a positive value triggers an alert.
CARD_ALERT_FLAGS = {
    "engine_hours": False,
    "jobs_overdue": True,
    "certs_critical": True,
    "rest_violations_30d": True,
    "qhse_overdue": True,
    "parts_below_min": True,
    "crew_onboard": False,
    "voyages_active": False,
    "contracts_expiring": True,
}

_OVERVIEW_EXCLUDED_MEASURES = ("certs_expiring_30d", "crew_onboard", "qhse_open")
_RANKING_MEASURES = (
    "engine_hours_total",
    "jobs_open",
    "jobs_overdue",
    "certs_expired",
    "certs_expiring_7d",
    "certs_expiring_30d",
    "rest_violations_30d",
    "crew_onboard",
    "parts_below_min",
    "qhse_overdue",
)
_RISK_SORT_COLUMNS = ("jobs_overdue", "certs_expired")


def compute_metric_contributions(
    kpis: DataFrame, voyages: DataFrame, crew: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the metric contributions of each KPI row, active voyage and expiring contract.

    `voyages` and `crew` are the reports with those names.
    """
    is_expiring = F.col("days_left") <= settings.contract_warning_days
    return union_all(
        [
            kpis.selectExpr(
                "vessel_name", *[f"{sql} AS {n}" for n, sql in _KPI_METRICS.items()]
            ),
            voyages.where("status = 'active'").selectExpr(
                "vessel_name", "1 AS voyages_active"
            ),
            crew.where(is_expiring).selectExpr(
                "vessel_name", "1 AS contracts_expiring"
            ),
        ]
    )


def build_summary(contributions: DataFrame) -> DataFrame:
    """Roll up metrics for the fleet and by vessel name. Vessels sharing a name are combined."""
    # An all-null placeholder row ensures the rollup emits a fleet total even with no vessels.
    placeholder_df = contributions.sparkSession.range(1, numPartitions=1).drop("id")
    scope = F.when(F.grouping("vessel_name") == 1, "fleet").otherwise("vessel")
    return (
        union_all([contributions, placeholder_df])
        .rollup("vessel_name")
        .agg(scope.alias("scope"), *_sum_metrics())
        .where("scope = 'fleet' OR vessel_name IS NOT NULL")
        .select("scope", "vessel_name", *METRICS)
    )


def build_scorecard(contributions: DataFrame) -> DataFrame:
    """Build the nine dashboard cards: metric, position, value, alert flag and display text."""

    def build_card(position: int, metric: str) -> Column:
        value = F.col(metric)
        value_text = (
            text.format_thousands(value)
            if metric == "engine_hours"
            else value.cast("string")
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.lit(position).alias("card_no"),
            value.alias("value"),
            ((value > 0) & CARD_ALERT_FLAGS[metric]).alias("alert"),
            value_text.alias("value_text"),
        )

    cards = [
        build_card(position, metric)
        for position, metric in enumerate(CARD_ALERT_FLAGS, start=1)
    ]
    return contributions.agg(*_sum_metrics()).select(F.inline(F.array(*cards)))


def build_overview(kpis: DataFrame) -> DataFrame:
    """Build the dashboard's table of all vessels, shown regardless of the selected vessel."""
    measures = [
        name for name in KPI_MEASURES if name not in _OVERVIEW_EXCLUDED_MEASURES
    ]
    sorted_kpis = kpis.orderBy(F.asc_nulls_last("vessel_name"), "vessel_id")
    return sorted_kpis.select("vessel_name", *measures)


def build_engine_hours_report(kpis: DataFrame) -> DataFrame:
    """Return total and recent engine hours per vessel, sorted by total descending."""
    hours = kpis.select(
        "vessel_id", "vessel_name", "engine_hours_total", "engine_hours_last_7d"
    )
    return hours.orderBy(F.desc("engine_hours_total"), "vessel_id")


def rank_vessels_by_risk(kpis: DataFrame) -> DataFrame:
    """Rank vessels by overdue jobs, then expired certificates, with SQL `RANK` semantics for ties.

    Most vessels tie for the lowest score, so the distinct scores are ranked and joined back.
    `kpis` is scanned twice and should be a stored snapshot.
    """
    score_counts = kpis.groupBy(*_RISK_SORT_COLUMNS).agg(F.count("*").alias("tied"))
    risk_ordering = Ordering([], [F.desc(name) for name in _RISK_SORT_COLUMNS])
    ranks = add_running_aggregates(
        score_counts, risk_ordering, {"so_far": (SUM, F.col("tied"))}
    ).select(
        *_RISK_SORT_COLUMNS, (F.col("so_far") - F.col("tied") + 1).alias("risk_rank")
    )
    return (
        join_dimension(kpis, ranks, _RISK_SORT_COLUMNS)
        .select("vessel_id", "vessel_name", "risk_rank", *_RANKING_MEASURES)
        .orderBy("risk_rank", "vessel_id")
    )


def get_top_risk_vessels(kpis: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` highest-risk vessels with all their KPIs."""
    return kpis.orderBy(*map(F.desc, _RISK_SORT_COLUMNS), "vessel_id").limit(count)


def build_vessel_directory(vessels: DataFrame) -> DataFrame:
    """List the selectable vessels with their position in name order and the fleet size."""
    vessel_names = vessels.selectExpr("vessel_id", "name AS vessel_name")
    name_ordering = Ordering([], [F.asc_nulls_last("vessel_name"), "vessel_id"])
    return (
        add_row_number(vessel_names, name_ordering, "position")
        .withColumn("fleet_size", vessels.select(F.count("*")).scalar())
        .orderBy("position")
    )


def _sum_metrics() -> list[Column]:
    """Return an integer sum per metric. Engine hours are truncated toward zero after summing."""
    return [
        F.expr(f"CAST(coalesce(sum({name}), 0) AS BIGINT) AS {name}")
        for name in METRICS
    ]
