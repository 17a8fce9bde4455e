"""Backfill point-in-time KPI snapshots from the records fetched as of each snapshot date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators import merge, meters
from keelwatch.plans import kpi
from keelwatch.plans.derived import DerivedTables
from keelwatch.schema.tables import KPI_SNAPSHOTS, RUNNING_HOURS, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.store import Store


def backfill(
    landing: Landing, store: Store, settings: Settings, days: int = 7
) -> DataFrame:
    """Publish and return the snapshots for the last `days` days, including the run date.

    Those date partitions are overwritten in a single write; all others are left unchanged.
    """
    periods = [settings.day(-days_ago).isoformat() for days_ago in range(days)]
    store.write(
        KPI_SNAPSHOTS,
        compute_historical_kpis(landing, settings, days),
        replaces=periods,
    )
    return store.read(KPI_SNAPSHOTS, periods=periods)


def compute_historical_kpis(
    landing: Landing, settings: Settings, days: int
) -> DataFrame:
    """Compute the KPIs for the last `days` days in a single pass over the feeds.

    Records are validated against the full parent tables, regardless of the snapshot date.
    """
    if days < 1:
        raise ValueError("a backfill needs at least one day")
    source = DerivedTables(landing, settings)
    start_date = settings.day(1 - days)

    def read_daily(table: Table) -> DataFrame:
        records = (
            source.accepted(table)
            .withColumn(
                "known_from", F.greatest(F.to_date("fetched_at"), F.lit(start_date))
            )
            .where(F.col("known_from") <= settings.today)
        )
        if table is RUNNING_HOURS:
            return _build_daily_readings(records, start_date, settings)
        deduplicated = merge.deduplicate_batch(records, table, within=["known_from"])
        daily_records = deduplicated.withColumn(
            "kpi_date", _explode_days_until(F.lit(settings.today))
        )
        return merge.deduplicate_batch(daily_records, table, within=["kpi_date"])

    return kpi.compute_daily_kpis(read_daily, settings)


def _build_daily_readings(
    records: DataFrame, start_date: date, settings: Settings
) -> DataFrame:
    """Build readings and deltas as of each day, without replicating the full history per day."""
    # Each version of a reading is effective from `known_from` until one with a lower seq arrives.
    key_window = Window.partitionBy(*RUNNING_HOURS.key).orderBy("known_from")
    next_known_from = F.lead("known_from").over(key_window)
    reading_versions = (
        merge.deduplicate_batch(records, RUNNING_HOURS, within=["known_from"])
        .withColumn("lowest_seq", F.min("seq").over(key_window))
        .where("seq = lowest_seq")
        .withColumn(
            "known_until",
            F.coalesce(F.date_sub(next_known_from, 1), F.lit(settings.today)),
        )
    )
    cutoff = settings.recent_since - (settings.today - start_date)
    pruned_readings = meters.prune_history(
        reading_versions, cutoff, within=["known_from", "known_until"]
    )
    daily_readings = pruned_readings.withColumn(
        "kpi_date", _explode_days_until(F.col("known_until"))
    )
    return meters.add_deltas(daily_readings, within=["kpi_date"])


def _explode_days_until(end_date: Column) -> Column:
    return F.explode(F.sequence("known_from", end_date))
