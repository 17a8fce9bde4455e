"""Timeliness and completeness metrics for the two time series, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numbers import hours_between
from keelwatch.operators.frames import union_all
from keelwatch.plans.catch_up import SERIES_VALUE_COLUMNS, days_late
from keelwatch.settings import Settings
from keelwatch.sources.store import TableSource

# 2^15 registers give a standard error of about 0.6 percent in at most 32 KB.
_HLL_LG_CONFIG_K = 15
_TRAILING_DAYS = 7


def compute_ingestion_lag(source: TableSource, settings: Settings) -> DataFrame:
    """Compute new row counts, late row counts and lag percentiles per series and fetch day.

    Late rows are those outside the nightly run's lookback window. Lag is measured in hours from
    event time to fetch time, and its percentiles are approximate.
    """
    arrivals = union_all(
        source.read(table, bookkeeping=True).select(
            F.lit(table.name).alias("entity"),
            F.to_date("fetched_at").alias("fetch_day"),
            days_late(table).alias("days_late"),
            hours_between(
                F.to_timestamp(table.period.column), F.col("fetched_at")
            ).alias("lag"),
        )
        for table in SERIES_VALUE_COLUMNS
    )
    percentiles = F.percentile_approx("lag", [0.5, 0.9, 0.99])
    return arrivals.groupBy("entity", "fetch_day").agg(
        F.count("*").alias("new_rows"),
        F.count_if(F.col("days_late") > settings.delta_days).alias("beyond_window"),
        *[
            percentiles[i].alias(name)
            for i, name in enumerate(["lag_p50", "lag_p90", "lag_p99"])
        ],
    )


def compute_reporting_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct vessels and components per day, and components over the trailing week.

    Each daily sketch is reused for the following six days, so the readings are scanned only once.
    """

    def build_hll_sketch(column: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K)

    daily_sketches = (
        readings.where("recorded_at IS NOT NULL")
        .groupBy(F.to_date("recorded_at").alias("day"))
        .agg(
            build_hll_sketch("vessel_id").alias("vessels"),
            build_hll_sketch("component_id").alias("components"),
        )
    )
    daily_estimates = [
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate(name))).alias(name)
        for name in ("vessels", "components")
    ]
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(_TRAILING_DAYS)))))
        .groupBy(F.date_add("day", "age").alias("reading_date"))
        .agg(
            *daily_estimates,
            F.hll_sketch_estimate(F.hll_union_agg("components")).alias("components_7d"),
        )
        .where("vessels IS NOT NULL")
    )
