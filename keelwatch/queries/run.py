"""Per-query context: settings, landed feeds and, for queries that write, a new store."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keelwatch.plans.derived import DerivedTables
from keelwatch.plans.load import LoadOptions, run_load
from keelwatch.plans.normalize import transformed
from keelwatch.schema.tables import Table, with_ancestors
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.scratch import scratch_path
from keelwatch.sources.store import Store

# A fixed as-of timestamp keeps queries reproducible. Override it with `spark.keelwatch.now`.
DEFAULT_NOW = datetime(2026, 5, 30, 3, tzinfo=timezone.utc)


class QueryContext:
    """Context for one query over a directory of landed feeds. No state is shared between runs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.settings = Settings.from_conf(spark, DEFAULT_NOW)
        self.landing = Landing.open(spark, folder)
        self.tables = DerivedTables(self.landing, self.settings)

    @property
    def tonight(self) -> Landing:
        """The nightly batch: records fetched on or after the run date."""
        return self.landing.fetched_since(self.settings.midnight())

    @cached_property
    def store(self) -> Store:
        """An initially empty store in scratch space."""
        return Store(self.spark, scratch_path(self.spark, "store"))

    def load(self, *entities: Table, before: datetime | None = None) -> Store:
        """Load entities and their ancestors into the store, with an optional fetch-time cutoff."""
        landing = self.landing.fetched_before(before) if before else self.landing
        entity_names = tuple(table.name for table in with_ancestors(entities))
        options = LoadOptions(entities=entity_names, count_records=False, publish=False)
        run_load(landing, self.store, self.settings, options)
        return self.store

    def records(self, table: Table) -> DataFrame:
        """Return all transformed records for an entity, before validation and merging."""
        return transformed(self.landing, table, self.settings)
