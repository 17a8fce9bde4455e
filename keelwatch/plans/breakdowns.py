"""Datasets for the dashboard's charts and side tables, each derived from one detail report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import text
from keelwatch.operators.frames import labels, union_all
from keelwatch.sources.scratch import materialize

_ALWAYS_SHOWN_STATUSES = ("valid", "expiring_soon", "critical", "expired")
_CREW_GROUP_KEYS = ["crew_name", "vessel_name"]
_METER_GROUP_KEYS = ["vessel_name", "component_name"]


def certificate_status_counts(certificates_df: DataFrame) -> DataFrame:
    """Count certificates per status, descending. Only `unknown` is omitted when its count is 0."""
    statuses_df = labels(certificates_df.sparkSession, "status", _ALWAYS_SHOWN_STATUSES)
    return (
        union_all(
            [
                certificates_df.selectExpr("status", "true AS is_certificate"),
                statuses_df,
            ]
        )
        .groupBy("status")
        .agg(F.count("is_certificate").alias("certificates"))
        .orderBy(F.desc("certificates"), "status")
    )


def rest_deficit_by_crew(violations_df: DataFrame) -> DataFrame:
    """Sum rest deficit hours per crew name and vessel name, descending. Null names are dropped."""
    totals_df = _aggregate_violations_by_name(
        violations_df.dropna(subset=_CREW_GROUP_KEYS)
    )
    return totals_df.orderBy(F.desc("total_deficit"), *_CREW_GROUP_KEYS)


def rest_violation_ranking(violations_df: DataFrame) -> DataFrame:
    """Count violations per crew name and vessel name, descending. Null names form their own group."""
    return _aggregate_violations_by_name(violations_df).orderBy(
        F.desc("violations"), *_CREW_GROUP_KEYS
    )


def stock_shortage_profile(low_stock_df: DataFrame) -> DataFrame:
    """Aggregate low stock per part name and vessel name.

    `threshold` is the highest `min_quantity` across all low-stock rows.
    """
    shortages_df = low_stock_df.groupBy("part_name", "vessel_name").agg(
        F.count("*").alias("stock_lines"),
        F.sum("quantity").alias("quantity"),
        F.max("min_quantity").alias("threshold"),
    )
    shortages_df = materialize(shortages_df, "shortages")
    return shortages_df.withColumn(
        "threshold", shortages_df.select(F.max("threshold")).scalar()
    )


def latest_readings_by_name(readings_df: DataFrame) -> DataFrame:
    """Return each column's latest non-null value, independently, per vessel and component name."""

    def latest_non_null(column: str) -> Column:
        sort_key = F.when(
            F.col(column).isNotNull(), F.struct("recorded_at", "component_id")
        )
        return F.max_by(column, sort_key).alias(column)

    return (
        readings_df.dropna(subset=_METER_GROUP_KEYS)
        .groupBy(_METER_GROUP_KEYS)
        .agg(
            F.max("recorded_at").alias("recorded_at"),
            latest_non_null("hours_value"),
            latest_non_null("delta_hours"),
        )
    )


def running_hours_series(readings_df: DataFrame) -> DataFrame:
    """Return every reading as a labelled point for the engine-hours chart, oldest first."""
    label = text.format_series_label(F.col("vessel_name"), F.col("component_name"))
    sorted_df = readings_df.orderBy("recorded_at", "component_id")
    return sorted_df.select(label.alias("label"), "recorded_at", "hours_value")


def _aggregate_violations_by_name(violations_df: DataFrame) -> DataFrame:
    return violations_df.groupBy(_CREW_GROUP_KEYS).agg(
        F.count("*").alias("violations"), F.sum("deficit_hours").alias("total_deficit")
    )
