"""Input scoping and purge steps for the scheduled runs that keep a store up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel
from keelwatch.plans import kpi, purge, refresh
from keelwatch.plans.catch_up import SERIES_VALUE_COLUMNS
from keelwatch.plans.extract import FEED_BY_TABLE, Mode
from keelwatch.schema.tables import VESSELS, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.scratch import materialize
from keelwatch.sources.store import Store


def scope_landing(landing: Landing, settings: Settings, mode: Mode) -> Landing:
    """Restrict the landing zone to the records that a scheduled load should read.

    A full load reads all runs, and a nightly load only the current run. The weekly catch-up reads
    history for the two time series only: old snapshots of the other feeds would restore purged rows.
    """
    if mode is Mode.FULL:
        return landing
    current_landing = landing.fetched_since(settings.midnight())
    replayed_feeds = (
        [FEED_BY_TABLE[table] for table in SERIES_VALUE_COLUMNS]
        if mode is Mode.CATCH_UP
        else []
    )
    landing_by_feed = dict.fromkeys(replayed_feeds, landing)
    return Landing(
        landing.spark,
        lambda feed, *days: landing_by_feed.get(feed, current_landing).scan(
            feed, *days
        ),
    )


def filter_current_responses(responses_df: DataFrame, settings: Settings) -> DataFrame:
    """Return responses fetched on or after the run date."""
    return responses_df.where(F.col("fetched_at") >= settings.midnight())


def get_listed_ids(
    landing: Landing, settings: Settings, responses_df: DataFrame | None = None
) -> dict[Table, DataFrame]:
    """Return the vessel, component and crew ids present in the run date's feeds.

    Vessel ids from `responses_df` are included if it is given.
    """
    current_landing = landing.fetched_since(settings.midnight())

    def get_table_ids(table: Table) -> DataFrame:
        ids_df = (
            current_landing.fields(FEED_BY_TABLE[table]).select(*table.key).dropna()
        )
        if table is VESSELS and responses_df is not None:
            ids_df = ids_df.union(
                refresh.parse_entity_records(responses_df, table, settings).select(
                    *table.key
                )
            )
        return materialize(ids_df.distinct(), "listed")

    return map_parallel(landing.spark, get_table_ids, purge.PARENT_TABLES)


def purge_unlisted(
    store: Store, listed_ids: dict[Table, DataFrame], settings: Settings
) -> list[purge.PurgeCounts]:
    """Delete entities missing from `listed_ids` (see `get_listed_ids`) and republish the KPIs.

    Nothing is deleted if there are no usable vessel ids, since that indicates a failed vessel feed
    rather than an empty fleet.
    """
    purge_counts = (
        []
        if listed_ids[VESSELS].isEmpty()
        else purge.delete(store, purge.find_retired_ids(store, listed_ids))
    )
    kpi.publish(store, settings)
    return purge_counts
