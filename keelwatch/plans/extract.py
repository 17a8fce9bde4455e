"""Extraction: parse an entity's feed into typed fields and filter it to the run's date window."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators import merge
from keelwatch.operators.lookup import join_dimension
from keelwatch.schema import feeds, tables
from keelwatch.schema.feeds import Feed, Field, FieldType
from keelwatch.schema.tables import Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.payloads import read_fields, presence_column_name

FEED_BY_TABLE = {
    tables.VESSELS: feeds.VESSELS,
    tables.COMPONENTS: feeds.COMPONENTS,
    tables.CREW_MEMBERS: feeds.CREW,
    tables.RUNNING_HOURS: feeds.RUNNING_HOURS,
    tables.MAINTENANCE_JOBS: feeds.JOBS,
    tables.CERTIFICATES: feeds.CERTIFICATES,
    tables.REST_VIOLATIONS: feeds.REST_HOURS,
    tables.VOYAGES: feeds.VOYAGES,
    tables.PARTS: feeds.STOCK,
    tables.QHSE_REPORTS: feeds.QHSE,
}

DATED_FEEDS = (
    feeds.RUNNING_HOURS,
    feeds.JOBS,
    feeds.REST_HOURS,
    feeds.VOYAGES,
    feeds.QHSE,
)

CONTRACT_KEY = ("crew_member_id", "fetched_at")
CONTRACT_DATES = ("contract_start", "contract_end")


class Mode(Enum):
    """The extraction window for dated feeds. Other feeds are always extracted in full."""

    FULL = "full"  # all records, with no date filter
    CATCH_UP = "catch-up"  # from the start of history to the run date
    DELTA = "delta"  # the last `delta_days` up to the run date


def extract(
    landing: Landing, table: Table, settings: Settings, mode: Mode = Mode.FULL
) -> DataFrame:
    """Extract an entity's records for a run. Crew records are joined with their contracts."""
    feed = FEED_BY_TABLE[table]
    records = landing.fields(feed).where(in_window(feed, settings, mode))
    if feed is feeds.CREW:
        return join_contracts(records, landing.fields(feeds.CONTRACTS))
    return records


def extract_requested_records(
    landing: Landing, table: Table, settings: Settings, mode: Mode
) -> DataFrame:
    """Extract and deduplicate records, excluding those of vessels that are never requested."""
    feed = FEED_BY_TABLE[table]
    records = extract(landing, table, settings, mode)
    if "vessel_id" in feed.context:
        records = join_dimension(
            records, get_requestable_vessels(landing), "vessel_id", "left_semi"
        )
    field_names = [field.name for field in feed.fields]
    return records.select("seq", "fetched_at", *feed.context, *field_names).distinct()


def in_window(feed: Feed, settings: Settings, mode: Mode) -> Column:
    """Build the date window filter. Bounds are inclusive; a null date never excludes a record."""
    if mode is Mode.FULL or feed not in DATED_FEEDS:
        return F.lit(True)
    start_date = (
        settings.day(-settings.delta_days)
        if mode is Mode.DELTA
        else settings.history_start
    )
    end_date = settings.today

    def as_date(name: str) -> Column:
        return F.col(name).cast("date")

    if feed is feeds.RUNNING_HOURS:
        condition = as_date("recorded_at").between(start_date, end_date)
    elif feed is feeds.REST_HOURS:
        condition = as_date("period_date").between(start_date, end_date)
    elif feed is feeds.JOBS:
        condition = (F.col("job_feed") != "history") | as_date("closed_at").between(
            start_date, end_date
        )
    elif feed is feeds.VOYAGES:
        condition = (as_date("departure_date") <= end_date) & (
            as_date("arrival_date") >= start_date
        )
    else:
        condition = as_date("due_date") <= settings.day(settings.qhse_due_days)
    return F.coalesce(condition, F.lit(True))


def join_contracts(members: DataFrame, contracts: DataFrame) -> DataFrame:
    """Enrich each crew record with the dates of its latest contract fetched in the same run.

    A date that is absent from the contract falls back to the crew record's value. A date that is
    present but cannot be parsed becomes null.
    """
    contract_struct = F.struct(
        *CONTRACT_DATES, *map(presence_column_name, CONTRACT_DATES)
    )
    contract_records = contracts.withColumn("contract", contract_struct)
    contract = F.col("contract")
    dates = {
        name: F.when(contract[presence_column_name(name)], contract[name]).otherwise(
            F.col(name)
        )
        for name in CONTRACT_DATES
    }
    latest_contracts = merge.get_latest_records(
        contract_records, CONTRACT_KEY, ["contract"]
    )
    return (
        join_dimension(members, latest_contracts, CONTRACT_KEY)
        .withColumns(dates)
        .drop("contract")
    )


def rest_records(landing: Landing) -> DataFrame:
    """Extract all rest records with a crew member, date and hours, including non-violations."""
    required_columns = [field.name for field in feeds.REST_HOURS.fields]
    records = landing.fields(feeds.REST_HOURS).dropna(subset=required_columns)
    return records.select("seq", "fetched_at", "vessel_id", *required_columns)


def get_requestable_vessels(landing: Landing) -> DataFrame:
    """Return the distinct `vessel_id` values that per-vessel feeds are requested for.

    Requests resolve the ID by their own rule: the first alias with a non-empty value. As a result,
    a vessel identified only by its hull number is stored but never requested.
    """
    candidates = [
        Field(f"candidate_{priority}", FieldType.ID, (alias,))
        for priority, alias in enumerate(feeds.REQUEST_ID_ALIASES)
    ]
    return (
        read_fields(landing.read(feeds.VESSELS), candidates)
        .select(F.coalesce(*[field.name for field in candidates]).alias("vessel_id"))
        .dropna()
        .distinct()
    )
