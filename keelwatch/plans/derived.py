"""Entity tables as lazy plans over the landed feeds, for queries that do not need a store."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, cached_property

from pyspark.sql import DataFrame

from keelwatch.operators import constraints, merge, meters
from keelwatch.plans import kpi, readings
from keelwatch.plans.normalize import listed, transformed
from keelwatch.schema import feeds
from keelwatch.schema.tables import KPI_MEASURES, RUNNING_HOURS, VESSELS, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.scratch import materialize


class DerivedTables:
    """The tables that a full load into an empty store would produce, computed without a store.

    Has the same read interface as `Store`, so every report and analysis runs on either.
    """

    def __init__(self, landing: Landing, settings: Settings) -> None:
        self.spark = landing.spark
        self._landing = landing
        self._settings = settings
        self._merged = cache(self._plan_merged)
        self._keys = cache(self._plan_keys)

    def accepted(self, table: Table) -> DataFrame:
        """Return the entity's valid records, cast to the table schema but not yet deduplicated."""
        records_df = transformed(self._landing, table, self._settings)
        return constraints.accepted(records_df, table, self._keys)

    def accepted_listings(self, table: Table) -> DataFrame:
        """Return the `accepted` records without crew contracts, which do not affect validity."""
        return constraints.accepted(
            listed(self._landing, table, self._settings), table, self._keys
        )

    def read(self, table: Table, *, bookkeeping: bool = False) -> DataFrame:
        """Return the entity's deduplicated rows, optionally with its bookkeeping columns."""
        df = self._merged(table)
        if table is RUNNING_HOURS:
            df = meters.add_deltas(df, dense=self._dense_components)
        return df.selectExpr(*(table.stored_columns if bookkeeping else table.columns))

    def kpis(self, measures: Collection[str] = KPI_MEASURES) -> DataFrame:
        """Return the KPI snapshot a full load would publish, computing only the deltas it needs."""

        def read_table(table: Table) -> DataFrame:
            df = self._merged(table)
            if table is RUNNING_HOURS:
                pruned_df = meters.prune_history(df, self._settings.recent_since)
                return meters.add_deltas(pruned_df, dense=self._dense_components)
            return df

        return kpi.compute_vessel_kpis(read_table, self._settings, measures)

    @cached_property
    def _dense_components(self) -> list[str]:
        return readings.estimate_feed_stats(self._landing.read(feeds.RUNNING_HOURS))[0]

    def _plan_merged(self, table: Table) -> DataFrame:
        deduped_df = merge.deduplicate_batch(self.accepted(table), table)
        # Every other table is validated against vessels, so materialize it to avoid recomputation.
        return materialize(deduped_df, table.name) if table is VESSELS else deduped_df

    def _plan_keys(self, table: Table) -> DataFrame:
        if table is VESSELS:
            return self._merged(table)
        return self.accepted_listings(table).selectExpr(*table.key).distinct()
