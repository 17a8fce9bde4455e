"""Expose the stored tables as temp views for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelwatch.plans import kpi, reports
from keelwatch.schema.tables import (
    ENTITIES,
    FIRST_LINEAGE,
    KPI_SNAPSHOTS,
    UPSERT_LINEAGE,
)
from keelwatch.settings import Settings
from keelwatch.sources.store import Store, TableSource

LIVE_CERTIFICATES_VIEW = "v_certificates_live"


def register_views(store: Store, settings: Settings) -> None:
    """Register the ten tables, the latest KPI snapshot and the live certificates as temp views.

    The views reflect the store at registration time. Register them again after a load.
    """
    for table in ENTITIES:
        df = store.read(table, bookkeeping=True).drop(*UPSERT_LINEAGE, *FIRST_LINEAGE)
        df.createOrReplaceTempView(table.sql_name or table.name)
    kpi.read_snapshot(store).createOrReplaceTempView(KPI_SNAPSHOTS.sql_name)
    register_live_certificates(store, settings)


def register_live_certificates(source: TableSource, settings: Settings) -> DataFrame:
    """Register and return a temp view of certificates with their status as of the run date."""
    live_df = reports.get_live_certificates(source, settings)
    live_df.createOrReplaceTempView(LIVE_CERTIFICATES_VIEW)
    return live_df
